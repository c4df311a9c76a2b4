"""DuckDB SQL equivalents of the citation impact reports."""

from citeloom.plans.common_sql import (
    CITATION_COUNT,
    DOC_TYPE,
    VALID_PUBLICATIONS,
    authorships,
    h_index,
)

AUTHOR_H_INDEX = f"""
SELECT author_name, list(cited ORDER BY cited DESC) AS citations, {h_index("cited")} AS h_index
FROM (SELECT author.name AS author_name, {CITATION_COUNT} AS cited FROM {authorships(VALID_PUBLICATIONS)})
WHERE author_name IS NOT NULL AND cited IS NOT NULL GROUP BY author_name"""

H_INDEX_BY_AUTHOR_ID = f"""
SELECT author_id, count(*) AS papers, count(cited) AS counted_papers, sum(cited)::BIGINT AS total_citations,
       {h_index("cited")} AS h_index
FROM (SELECT DISTINCT _id, author._id AS author_id, {CITATION_COUNT} AS cited FROM {authorships()})
WHERE author_id IS NOT NULL GROUP BY author_id HAVING count(cited) > 0"""

VENUE_IMPACT = f"""
SELECT venue_id, doc_type, count(*) AS papers, coalesce(sum(cited), 0)::BIGINT AS total_citations,
       {h_index("cited")} AS h_index
FROM (SELECT venue._id AS venue_id, {DOC_TYPE} AS doc_type, {CITATION_COUNT} AS cited FROM {VALID_PUBLICATIONS})
WHERE venue_id IS NOT NULL GROUP BY venue_id, doc_type"""

TOP_KEYWORDS_BY_FIELD = f"""
SELECT field_of_study, (row_number() OVER (PARTITION BY field_of_study ORDER BY papers DESC, keyword))::INT AS rank,
       keyword, papers, author_count
FROM (SELECT field_of_study, keyword, count(DISTINCT _id) AS papers, count(DISTINCT author_id) AS author_count
      FROM (SELECT *, unnest(keywords) AS keyword
            FROM (SELECT _id, author._id AS author_id, keywords, unnest(fos) AS field_of_study FROM {authorships()}))
      WHERE field_of_study IS NOT NULL AND keyword IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10"""
