"""DuckDB SQL queries for the warehouse tables."""

from citeloom.plans.common_sql import FEED_LINES, authorships
from citeloom.plans.ingestion_sql import DUMP_RECORDS

WAREHOUSE_LOAD = f"""
SELECT _id, author_rank, author._id AS author_id, title, year, n_citation, venue.raw AS venue_raw,
       len(authors)::INT AS author_count
FROM {authorships()}"""

DIM_AUTHOR = (
    f"SELECT DISTINCT author._id AS author_id, author_rank FROM {authorships()}"
)

DIM_KEYWORD = f"SELECT DISTINCT unnest(keywords) AS keyword FROM {authorships()}"

DIM_FIELD_OF_STUDY = (
    f"SELECT DISTINCT unnest(fos) AS field_of_study FROM {authorships()}"
)

RAW_FILES_TO_WAREHOUSE = rf"""
WITH records AS MATERIALIZED {DUMP_RECORDS},
publication_feed AS MATERIALIZED (
    SELECT row_number() OVER () AS line_id, NULL AS arrived_at, NULL AS changed_at, *
    FROM (SELECT regexp_replace(payload, '[\r\n]', ' ', 'g') AS payload, true AS fed FROM main.publication_feed
          WHERE regexp_matches(payload, '\S')
          UNION ALL SELECT text, false FROM records)),
lines AS MATERIALIZED (FROM {FEED_LINES} JOIN publication_feed USING (line_id)),
fact AS MATERIALIZED (FROM {authorships("(SELECT record.* FROM lines WHERE accepted)")})
SELECT 'fact' AS table_name, _id, author_rank, author._id AS value FROM fact
UNION ALL SELECT DISTINCT 'author', NULL, author_rank, author._id FROM fact
UNION ALL SELECT DISTINCT 'keyword', NULL, NULL, unnest(keywords) FROM fact
UNION ALL SELECT DISTINCT 'field_of_study', NULL, NULL, unnest(fos) FROM fact
UNION ALL SELECT 'quarantine', NULL, NULL, CASE WHEN fed THEN payload END FROM lines WHERE NOT accepted"""
