"""DuckDB reference SQL for the exact-match catalog lookup."""

from citeloom.plans.common_sql import DISTINCT_PUBLICATIONS, HAS_NAMELESS_AUTHOR

_NORMALIZED_TITLE = (
    r"nullif(trim(regexp_replace(lower(title), '[^\p{L}\p{Nd}]+', ' ', 'g')), '')"
)

CATALOG_AUTHOR_LOOKUP = f"""
SELECT _id, count(entry_id) AS entry_count,
       list_filter(flatten(list(coalesce(names, []) ORDER BY entry_id)), lambda name: name IS NOT NULL) AS author_names
FROM (SELECT _id, {_NORMALIZED_TITLE} AS key FROM {DISTINCT_PUBLICATIONS} WHERE {HAS_NAMELESS_AUTHOR})
LEFT JOIN (SELECT entry_id, authors AS names, {_NORMALIZED_TITLE} AS key FROM catalog_entries) USING (key)
GROUP BY _id"""
