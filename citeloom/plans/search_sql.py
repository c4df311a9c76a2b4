"""Brute-force DuckDB SQL equivalents of the exact similarity searches."""

from citeloom.plans.common_sql import embedded, finite_vector, tokenized


def _is_usable_vector(column: str) -> str:
    return f"({finite_vector(column)} AND len(list_filter({column}, lambda x: x <> 0)) > 0)"


_ARTICLES = f"(SELECT *, CASE WHEN {_is_usable_vector('features')} THEN features END AS vector FROM article_vectors)"

SEARCH_ARTICLES = f"""
WITH articles AS MATERIALIZED (FROM {_ARTICLES}),
requests AS MATERIALIZED (
    SELECT request_id, top_n, CASE WHEN {_is_usable_vector("features")} THEN features END AS wanted
    FROM {embedded(tokenized("search_requests", "query_text"))})
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY cosim DESC, _id))::INT AS rank,
       _id, title, abstract, cosim
FROM (SELECT *, coalesce(list_cosine_similarity(wanted, vector), -100000) AS cosim FROM requests, articles)
QUALIFY rank <= top_n"""

TOP_SIMILAR_ARTICLES = f"""
WITH articles AS MATERIALIZED (SELECT DISTINCT ON (_id) * FROM {_ARTICLES}),
given AS (SELECT _id AS given_id, vector AS wanted FROM articles WHERE vector IS NOT NULL ORDER BY _id LIMIT 1)
SELECT (row_number() OVER (ORDER BY cosim DESC, _id))::INT AS rank, _id, title, cosim
FROM (SELECT *, coalesce(list_cosine_similarity(wanted, vector), -100000) AS cosim FROM articles, given)
WHERE _id <> given_id QUALIFY rank <= 5"""
