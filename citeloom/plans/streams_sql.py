"""DuckDB SQL batch queries for the final state of the streaming tables."""

from citeloom.plans.common_sql import (
    CITATION_COUNT,
    DOCUMENT_TEXT,
    authorships,
    embedded,
    h_index,
    tokenized,
)
from citeloom.plans.maintenance_sql import (
    ALL_VERSIONS,
    CURRENT_VERSIONS,
    LAST_ARRIVAL_FIRST,
    PUBLICATION_HISTORY,
)

_IDENTIFIED = f"(FROM {CURRENT_VERSIONS} WHERE _id IS NOT NULL)"
_FED_IN_ENGLISH = f"(FROM {_IDENTIFIED} WHERE line_id IS NOT NULL AND lang = 'en')"

WAREHOUSE_STREAM_UPSERT = f"""
SELECT _id, title, n_citation, lang, len(authors)::INT AS author_count, line_id FROM {CURRENT_VERSIONS}"""

STREAM_UPSERT_BY_CHANGE_TIME = f"""
SELECT _id, title, n_citation, len(authors)::INT AS author_count, changed_at, line_id
FROM {ALL_VERSIONS} WHERE _id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY changed_at DESC NULLS LAST, {LAST_ARRIVAL_FIRST}) = 1"""

STREAM_PUBLICATION_HISTORY = PUBLICATION_HISTORY

STREAM_AUTHORSHIP_FACT = f"""
SELECT _id, author_rank, author._id AS author_id, author.name AS author_name, n_citation
FROM {authorships(_IDENTIFIED)}"""

STREAM_DIMENSIONS = f"""
WITH authored AS (FROM {ALL_VERSIONS} WHERE len(authors) > 0)
SELECT dimension, member, CASE WHEN count(arrived_at) = count(*) THEN min(arrived_at) END AS first_arrival
FROM (SELECT 'author' AS dimension, unnest(list_transform(authors, lambda a: a._id)) AS member, arrived_at FROM authored
      UNION ALL SELECT 'keyword', unnest(keywords), arrived_at FROM authored
      UNION ALL SELECT 'field_of_study', unnest(fos), arrived_at FROM authored)
WHERE member IS NOT NULL GROUP BY dimension, member"""

STREAM_H_INDEX = f"""
SELECT author_id, count(*) AS counted_papers, sum(cited)::BIGINT AS total_citations, {h_index("cited")} AS h_index
FROM (SELECT DISTINCT _id, author._id AS author_id, {CITATION_COUNT} AS cited FROM {authorships(_IDENTIFIED)})
WHERE author_id IS NOT NULL AND cited IS NOT NULL GROUP BY author_id"""

STREAM_EMBED_FEED = f"""
SELECT _id, line_id, len(tokens)::INT AS token_count, features
FROM {embedded(tokenized(_FED_IN_ENGLISH, DOCUMENT_TEXT))} WHERE len(tokens) > 0"""
