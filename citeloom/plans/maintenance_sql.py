"""DuckDB SQL equivalents of the publication upsert and SCD Type 2 history."""

from citeloom.plans.common_sql import DISTINCT_PUBLICATIONS, FEED_RECORDS

# Union of the initial publications and the feed records in a common schema.
ALL_VERSIONS = f"""(
SELECT _id, title, abstract, n_citation, lang, keywords, fos,
       list_transform(authors, lambda a: {{'_id': a._id, 'name': a.name}}) AS authors FROM {DISTINCT_PUBLICATIONS}
UNION ALL BY NAME FROM {FEED_RECORDS})"""

LAST_ARRIVAL_FIRST = "arrived_at DESC NULLS LAST, line_id DESC"

CURRENT_VERSIONS = f"""(
FROM {ALL_VERSIONS} QUALIFY _id IS NULL OR row_number() OVER (PARTITION BY _id ORDER BY {LAST_ARRIVAL_FIRST}) = 1)"""

UPSERT_PUBLICATIONS = f"""
SELECT _id, CASE WHEN line_id IS NULL THEN 'kept' WHEN _id IN (SELECT _id FROM publications) THEN 'updated'
                 ELSE 'inserted' END AS action, title, n_citation, len(keywords)::INT AS keyword_count
FROM {CURRENT_VERSIONS}"""

PUBLICATION_HISTORY = f"""
SELECT _id, (row_number() OVER timeline)::INT AS version, changed_at AS valid_from,
       lead(changed_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current, title, n_citation
FROM (FROM {ALL_VERSIONS} WHERE _id IS NOT NULL AND (line_id IS NULL OR changed_at IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY _id, changed_at ORDER BY {LAST_ARRIVAL_FIRST}) = 1)
WINDOW timeline AS (PARTITION BY _id ORDER BY changed_at NULLS FIRST)"""
