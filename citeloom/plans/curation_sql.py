"""DuckDB reference SQL for the curation queries, except those that parse XML."""

from citeloom.plans.common_sql import (
    DISTINCT_PUBLICATIONS,
    DOC_TYPE,
    FOUR_DIGIT_YEAR,
    HAS_NAMELESS_AUTHOR,
    HAS_VOLUME_AND_ISSUE,
    NUMERIC_ISSN,
    VALID_PUBLICATIONS,
    authorships,
)

CLEAN_PUBLICATIONS = f"""
SELECT _id, title, issn, regexp_replace(volume, '[^0-9.]', '', 'g') AS volume,
       regexp_replace(issue, '[^0-9.]', '', 'g') AS issue
FROM {VALID_PUBLICATIONS} WHERE {NUMERIC_ISSN} AND {HAS_VOLUME_AND_ISSUE}"""

CLASSIFY_DOC_TYPE = f"SELECT _id, {DOC_TYPE} AS doc_type FROM {VALID_PUBLICATIONS}"

PARSE_LOOKUP_RESPONSES = """
SELECT kind, query_text, response_id,
       CASE WHEN kind = 'gender' THEN json_extract_string(doc, '$.gender')
            WHEN json_extract_string(doc, '$.result.hits."@total"') <> '0'
            THEN json_extract_string(doc, '$.result.hits.hit[0].info.venue') END AS answer
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM lookup_responses
      WHERE http_status = 200 AND kind IN ('venue', 'gender')
      QUALIFY row_number() OVER (PARTITION BY kind, query_text ORDER BY fetched_at DESC, response_id DESC) = 1)"""


def _authorships_with_gender(source: str) -> str:
    return f"""(
SELECT _id, year, author_rank, split_part(author.name, ' ', 1) AS first_name, answer AS gender
FROM {authorships(source)}
LEFT JOIN (FROM ({PARSE_LOOKUP_RESPONSES}) WHERE kind = 'gender') ON query_text = split_part(author.name, ' ', 1)
WHERE author.name IS NOT NULL)"""


AUTHOR_GENDERS = f"""
SELECT _id, coalesce(names, '') AS author_first_names, coalesce(genders, []) AS genders
FROM {VALID_PUBLICATIONS} LEFT JOIN (
    SELECT _id, string_agg(first_name, ',' ORDER BY author_rank) AS names, list(gender ORDER BY author_rank) AS genders
    FROM {_authorships_with_gender(VALID_PUBLICATIONS)} GROUP BY _id) USING (_id)"""

GENDER_SHARE_BY_YEAR = f"""
SELECT year, gender, count(*) AS authorships, count(*) / sum(count(*)) OVER (PARTITION BY year) AS year_share
FROM (SELECT {FOUR_DIGIT_YEAR} AS year, coalesce(gender, 'unknown') AS gender FROM {_authorships_with_gender(DISTINCT_PUBLICATIONS)})
WHERE year IS NOT NULL GROUP BY year, gender"""

PENDING_LOOKUPS = f"""
WITH needs AS (
    SELECT _id, 'title' AS kind, title AS query_text FROM {VALID_PUBLICATIONS}
    WHERE venue.name_d IS NULL OR {HAS_NAMELESS_AUTHOR}
    UNION SELECT _id, 'venue', venue.name_d FROM {VALID_PUBLICATIONS}
    UNION SELECT _id, 'gender', split_part(author.name, ' ', 1) FROM {authorships(VALID_PUBLICATIONS)}),
calls AS (
    SELECT kind, query_text, count(*) AS calls, bool_or(http_status = 200) AS answered
    FROM (SELECT 'title' AS kind, query_title AS query_text, http_status FROM title_searches
          UNION ALL SELECT kind, query_text, http_status FROM lookup_responses WHERE kind <> 'title') GROUP BY ALL)
SELECT kind, query_text, count(*) AS publication_count, coalesce(max(calls), 0) AS failed_calls
FROM needs LEFT JOIN calls USING (kind, query_text) WHERE query_text <> '' AND answered IS NOT TRUE GROUP BY ALL"""
