"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

DISTINCT_PUBLICATIONS = "(SELECT DISTINCT ON (_id) * FROM publications)"
VALID_PUBLICATIONS = f"(SELECT * FROM {DISTINCT_PUBLICATIONS} WHERE authors IS NOT NULL AND contains(title, ' '))"
NUMERIC_ISSN = "regexp_full_match(issn, '[0-9]+')"
HAS_VOLUME_AND_ISSUE = "volume NOT IN ('', 'null') AND issue NOT IN ('', 'null')"
HAS_NAMELESS_AUTHOR = "len(list_filter(authors, lambda a: a.name IS NULL)) > 0"
CITATION_COUNT = (
    "CASE WHEN regexp_full_match(n_citation, '[0-9]{1,9}') THEN n_citation::BIGINT END"
)
FOUR_DIGIT_YEAR = "CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN year::INT END"
DOC_TYPE = """CASE WHEN contains(venue.raw, '@') THEN 'workshop'
                   WHEN volume <> '' OR issue <> '' THEN 'journal' ELSE 'conference' END"""


def authorships(source: str = "publications") -> str:
    """Return a subquery that unnests ``source`` to one row per ``author``, with ``author_rank``."""
    return f"(SELECT *, unnest(authors) AS author, generate_subscripts(authors, 1)::INT AS author_rank FROM {source})"


def h_index(count_expr: str = CITATION_COUNT) -> str:
    """Return an aggregate expression for the h-index of the non-null values of ``count_expr``."""
    return f"len(list_filter(list({count_expr} ORDER BY {count_expr} DESC NULLS LAST), lambda n, place: n >= place))"


def tokenized(source: str, text_expr: str) -> str:
    """Return a subquery adding the ``folded`` and ``expanded`` forms and ``tokens`` of ``text_expr`` to ``source``."""
    return f"""(
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, *, {text_expr} AS raw_text FROM {source}),
letters AS (
    SELECT row_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
    FROM (SELECT row_id, regexp_extract_all(raw_text, '(?s).') AS parts FROM numbered)),
folded AS MATERIALIZED (
    SELECT row_id, string_agg(coalesce(replacement, part), '' ORDER BY place) AS folded
    FROM letters LEFT JOIN (FROM lexicon WHERE kind = 'letter') ON form = part GROUP BY row_id),
runs AS (
    SELECT row_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
    FROM (SELECT row_id, regexp_extract_all(
              translate(folded, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[a-z0-9'']+|[^a-z0-9'']+') AS parts FROM folded)),
expanded AS MATERIALIZED (
    SELECT row_id, string_agg(coalesce(replacement, part), '' ORDER BY place) AS expanded
    FROM runs LEFT JOIN (FROM lexicon WHERE kind = 'contraction') ON form = part GROUP BY row_id),
words AS (
    SELECT row_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
    FROM (SELECT row_id, regexp_extract_all(expanded, '[a-z0-9]+') AS parts FROM expanded)),
lemmas AS (
    SELECT row_id, list(CASE WHEN kind = 'lemma' THEN replacement ELSE part END ORDER BY place) AS tokens
    FROM words LEFT JOIN lexicon ON form = part
    WHERE regexp_full_match(part, '[a-z][a-z]+') AND kind IS DISTINCT FROM 'stop' GROUP BY row_id)
SELECT numbered.*, folded.folded, expanded.expanded, coalesce(tokens, []) AS tokens
FROM numbered LEFT JOIN folded USING (row_id) LEFT JOIN expanded USING (row_id) LEFT JOIN lemmas USING (row_id))"""


def finite_vector(column: str) -> str:
    """Return a predicate that checks whether ``column`` is a list of exactly 100 finite numbers."""
    return f"(len({column}) = 100 AND len(list_filter({column}, lambda x: isfinite(x))) = 100)"


def embedded(tokenized_rows: str) -> str:
    """Return a subquery adding ``known_count`` and ``features`` (mean stored word vector) to :func:`tokenized` rows."""
    return f"""(
WITH texts AS MATERIALIZED (FROM {tokenized_rows}),
known AS (
    SELECT row_id, count(*) AS known_count, list(weights::DOUBLE[]) AS vectors
    FROM (SELECT row_id, unnest(tokens) AS word FROM texts) JOIN word_vectors USING (word)
    WHERE {finite_vector("weights")} GROUP BY row_id),
sums AS (
    SELECT row_id, list(total ORDER BY axis) AS totals
    FROM (SELECT row_id, axis, sum(weight) AS total
          FROM (SELECT row_id, unnest(v) AS weight, generate_subscripts(v, 1) AS axis
                FROM (SELECT row_id, unnest(vectors) AS v FROM known)) GROUP BY row_id, axis) GROUP BY row_id)
SELECT texts.*, coalesce(known_count, 0)::INT AS known_count,
       list_transform(range(1, 101), lambda axis: coalesce(totals[axis] / len(tokens), 0)) AS features
FROM texts LEFT JOIN known USING (row_id) LEFT JOIN sums USING (row_id))"""


DOCUMENT_TEXT = "coalesce(title, '') || ' ' || coalesce(abstract, '')"

# Feed lines with an ``accepted`` validation flag and, for accepted lines, the parsed ``record``.
FEED_LINES = """(
SELECT line_id, arrived_at, changed_at, accepted, CASE WHEN accepted THEN json_transform(doc, '{
    "_id": "VARCHAR", "title": "VARCHAR", "abstract": "VARCHAR", "year": "VARCHAR", "n_citation": "VARCHAR",
    "lang": "VARCHAR", "authors": [{"_id": "VARCHAR", "name": "VARCHAR"}], "keywords": ["VARCHAR"],
    "fos": ["VARCHAR"], "venue": {"name_d": "VARCHAR", "type": "BIGINT"}}') END AS record
FROM (
    SELECT *, coalesce(json_type(doc) = 'OBJECT'
        AND list_bool_and(list_transform(['authors', 'fos', 'keywords', 'references', 'url'],
                lambda key: coalesce(json_type(doc, '$.' || key), 'NULL') IN ('NULL', 'ARRAY')))
        AND len(list_filter(json_type(doc, '$.authors[*]'), lambda shape: shape NOT IN ('NULL', 'OBJECT'))) = 0
        AND coalesce(json_type(doc, '$.venue'), 'NULL') IN ('NULL', 'OBJECT')
        AND coalesce(json_type(doc, '$.venue.type'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT'), false) AS accepted
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM publication_feed)))"""

FEED_RECORDS = f"(SELECT line_id, arrived_at, changed_at, record.* FROM {FEED_LINES} WHERE accepted)"
