"""DuckDB reference SQL for the exploration queries that return exact results."""

from citeloom.plans.common_sql import (
    CITATION_COUNT,
    HAS_NAMELESS_AUTHOR,
    HAS_VOLUME_AND_ISSUE,
    NUMERIC_ISSN,
    VALID_PUBLICATIONS,
)

PROFILE_PUBLICATIONS = r"""
SELECT column_name, count(text) AS non_null, count(number) AS numeric_values, avg(number) AS mean,
       stddev_samp(number) AS stddev, min(text) AS min_value, max(text) AS max_value
FROM (SELECT *, CASE WHEN regexp_full_match(text, ' *-?[0-9]+(\.[0-9]+)? *') THEN trim(text)::DOUBLE END AS number
      FROM (SELECT * EXCLUDE (authors, venue, fos, keywords, "references", url) FROM publications)
      UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*))))
GROUP BY column_name"""

CLEANING_COUNTS = f"""
SELECT (SELECT count(*) FROM publications) AS total_rows,
       (SELECT count(*) FROM publications WHERE lang = 'en') AS english_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM publications)) AS distinct_rows,
       count(*) AS valid_rows,
       count(*) FILTER ({HAS_NAMELESS_AUTHOR}) AS missing_name_rows,
       count(*) FILTER ({NUMERIC_ISSN}) AS numeric_issn_rows,
       count(*) FILTER ({NUMERIC_ISSN} AND {HAS_VOLUME_AND_ISSUE}) AS complete_rows
FROM {VALID_PUBLICATIONS}"""

FLATTEN_PUBLICATIONS = """
SELECT _id, venue._id AS venue_id, venue.name_d AS venue_name_d, venue.raw AS venue_raw,
       venue.publisher AS venue_publisher, venue.type AS venue_type,
       list_transform(authors, lambda a: a._id) AS author_ids, fos[1] AS primary_domain
FROM publications"""

NUMBER_REPEATED_IDS = """
SELECT _id, (row_number() OVER (PARTITION BY _id))::INT AS copy_number,
       count(*) OVER (PARTITION BY _id) AS copies, title
FROM publications"""

CITATION_HISTOGRAM = f"""
WITH counts AS (FROM (SELECT {CITATION_COUNT} AS x FROM publications) WHERE x IS NOT NULL),
shape AS (
    SELECT low, span, CASE WHEN span = 0 THEN 1 WHEN iqr = 0 THEN ceil(log2(n) + 1)
                           ELSE ceil(greatest(log2(n) + 1, span * cbrt(n) / (2 * iqr))) END::BIGINT AS bin_total
    FROM (SELECT count(*) AS n, min(x) AS low, max(x) - min(x) AS span,
                 quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM counts HAVING count(*) > 0))
SELECT bin, bin_total, CASE WHEN span = 0 THEN low - 0.5 ELSE low + bin * span / bin_total END AS lo,
       CASE WHEN span = 0 THEN low + 0.5 ELSE low + (bin + 1) * span / bin_total END AS hi, count(*) AS frequency
FROM (SELECT *, least((x - low)::HUGEINT * bin_total // greatest(span, 1), bin_total - 1)::BIGINT AS bin
      FROM counts, shape)
GROUP BY bin, bin_total, low, span"""

PREVIEW_PUBLICATIONS = """
SELECT row_number() OVER (ORDER BY _id)::INT AS position, _id, title, abstract,
       list_transform(authors, lambda a: a.name) AS author_names, venue.raw AS venue_raw, year, n_citation, lang,
       volume, issue, page_start, page_end, issn, isbn, doi, pdf, fos, keywords, "references", url
FROM (FROM publications ORDER BY _id LIMIT 5)"""
