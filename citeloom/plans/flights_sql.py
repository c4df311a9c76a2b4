"""DuckDB SQL equivalents of the flight reports and feature encodings."""

from citeloom.operators.flights import ALL_FEATURES
from citeloom.sources.schemas import FLIGHT_SCHEDULE_COLUMNS

COMPLETE_FLIGHTS = f"""(
SELECT * REPLACE (coalesce(cancellation_code, '0') AS cancellation_code), flights.cancellation_code AS stated_code,
       try_cast(coalesce(cancelled, '0') AS DOUBLE) AS number
FROM flights WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_SCHEDULE_COLUMNS)})"""

LABELLED_FLIGHTS = (
    f"(SELECT *, number::INT AS label FROM {COMPLETE_FLIGHTS} WHERE number IN (0, 1))"
)

_CATEGORIES = f"(FROM {LABELLED_FLIGHTS} UNPIVOT (category FOR column_name IN ({', '.join(ALL_FEATURES)})))"

TOP_CARRIERS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, op_carrier))::INT AS rank, op_carrier, count(*) AS flight_count
FROM {COMPLETE_FLIGHTS} GROUP BY op_carrier QUALIFY rank <= 10"""

CANCELLATION_REASONS = f"""
SELECT cancellation_code, count(*) AS flight_count,
       floor(1000 * count(*) / sum(count(*)) OVER () + 0.5) / 10 AS percentage
FROM {COMPLETE_FLIGHTS} GROUP BY cancellation_code"""

CARRIER_CANCELLATIONS = f"""
WITH dated AS (SELECT *, fl_date[:4] AS year FROM {LABELLED_FLIGHTS}),
reasons AS (
    SELECT op_carrier, year, stated_code AS top_reason FROM dated WHERE label = 1 AND stated_code IS NOT NULL
    GROUP BY op_carrier, year, stated_code
    QUALIFY row_number() OVER (PARTITION BY op_carrier, year ORDER BY count(*) DESC, stated_code) = 1)
SELECT op_carrier, year, count(*) AS flight_count, sum(label)::BIGINT AS cancelled_count,
       avg(label) AS cancelled_share, top_reason
FROM dated LEFT JOIN reasons USING (op_carrier, year) GROUP BY ALL"""

CLASS_FRACTIONS = f"""
SELECT label, count(*) AS flight_count, (sum(count(*)) OVER () // 2)::BIGINT AS target,
       least(1, target / flight_count) AS fraction
FROM {LABELLED_FLIGHTS} GROUP BY label"""

INDEX_CATEGORIES = f"""
SELECT column_name, category, count(*) AS flight_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS category_index
FROM {_CATEGORIES} GROUP BY column_name, category"""

ENCODE_FLIGHT_FEATURES = f"""
WITH places AS (
    SELECT column_name, category,
           (row_number() OVER (ORDER BY list_position({list(ALL_FEATURES)}, column_name), category_index) - 1) AS place
    FROM (FROM ({INDEX_CATEGORIES}) QUALIFY category_index < max(category_index) OVER (PARTITION BY column_name)))
SELECT flight_id, label, (SELECT count(*)::INT FROM places) AS width,
       coalesce(list(place::INT ORDER BY place) FILTER (place IS NOT NULL), []) AS active
FROM {_CATEGORIES} LEFT JOIN places USING (column_name, category) GROUP BY flight_id, label"""
