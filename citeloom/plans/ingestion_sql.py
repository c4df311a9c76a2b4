"""DuckDB SQL equivalents of the dump, feed and CSV ingestion plans."""

from citeloom.plans.common_sql import FEED_LINES
from citeloom.sources.schemas import FLIGHT_SCHEDULE_COLUMNS

# The repaired JSON ``text`` of each dump record, or null if the record has no closing brace.
DUMP_RECORDS = r"""(
WITH numbered AS (
    SELECT *, count(*) FILTER (line_text[1] = '{') OVER (PARTITION BY dump_name ORDER BY line_id) AS piece
    FROM dump_lines),
closed AS (
    SELECT *, min(line_id) FILTER (line_text[1] = '}') OVER (PARTITION BY dump_name, piece) AS last_line
    FROM numbered WHERE piece > 0)
SELECT regexp_replace(
    regexp_replace(string_agg(line_text, chr(10) ORDER BY line_id) FILTER (line_id <= last_line), ',\s*$', ''),
    '("(?:[^"\\]|\\.)*")|NumberInt\((-?[0-9]+)\)', '\1\2', 'g') AS text
FROM closed GROUP BY dump_name, piece)"""

DUMP_TO_JSON_LINES = f"""
WITH valid AS MATERIALIZED (SELECT text AS doc FROM {DUMP_RECORDS} WHERE json_valid(text))
SELECT doc ->> '$._id' AS _id, doc ->> '$.title' AS title, doc ->> '$.year' AS year,
       doc ->> '$.n_citation' AS n_citation, doc ->> '$.venue.type' AS venue_type,
       CASE json_type(doc, '$.authors') WHEN 'ARRAY' THEN json_array_length(doc, '$.authors')::INT END AS author_count,
       CASE json_type(doc, '$.references') WHEN 'ARRAY' THEN json_array_length(doc, '$.references')::INT
       END AS reference_count
FROM valid"""

READ_FEED_TYPED = f"""
SELECT line_id, accepted, record._id, record.title, record.year, record.n_citation,
       record.venue.name_d AS venue_name_d, record.venue.type AS venue_type, record.authors[1].name AS first_author,
       len(record.authors)::INT AS author_count
FROM {FEED_LINES}"""


def _field(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name.upper()}')], '')"


FLIGHT_CSV_LOAD = f"""
WITH lines AS (
    SELECT string_split(first_line, ',') AS header, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM (SELECT *, arg_min(line_text, line_id) OVER (PARTITION BY file_name) AS first_line FROM flight_lines)
    WHERE line_text NOT IN ('', first_line))
SELECT {", ".join(f"{_field(name)} AS {name}" for name in FLIGHT_SCHEDULE_COLUMNS)},
       try_cast(trunc(try_cast(coalesce({_field("cancelled")}, '0') AS DOUBLE)) AS INT) AS cancelled,
       coalesce({_field("cancellation_code")}, '0') AS cancellation_code
FROM lines WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_SCHEDULE_COLUMNS)}"""
