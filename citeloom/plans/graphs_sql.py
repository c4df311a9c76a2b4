"""DuckDB SQL equivalents of the graph queries and rankings."""

from citeloom.operators.graph import GRAPH_ENDS
from citeloom.plans.common_sql import (
    DISTINCT_PUBLICATIONS,
    FOUR_DIGIT_YEAR,
    authorships,
)

_EDGE_ENDPOINTS = {
    "authorship": ("author._id", "_id"),
    "affiliation": ("author._id", "author.org"),
    "domain": ("author._id", "fos[1]"),
    "citation_count": ("_id", "n_citation"),
}

_CITATIONS = """
SELECT DISTINCT src, dst FROM (SELECT _id AS src, unnest("references") AS dst FROM publications)
WHERE dst IN (SELECT _id FROM publications)"""

_DISTINCT_AUTHORSHIPS = f"""(
SELECT DISTINCT _id, author._id AS author_id, {FOUR_DIGIT_YEAR} AS year FROM {authorships()}
WHERE author._id IS NOT NULL)"""


def _edges(graph: str, attributes: str = "") -> str:
    src, dst = _EDGE_ENDPOINTS[graph]
    return f"""
SELECT {src} AS src, {dst} AS dst {attributes} FROM {authorships()} WHERE src IS NOT NULL AND dst IS NOT NULL"""


def _vertices(graph: str) -> str:
    src, dst = _EDGE_ENDPOINTS[graph]
    return f"SELECT DISTINCT id FROM (SELECT unnest([{src}, {dst}]) AS id FROM {authorships()}) WHERE id IS NOT NULL"


def _pagerank(vertices_sql: str, edges_sql: str, iterations: int = 20) -> str:
    iteration_ctes = ",".join(
        f"""
step{i + 1} AS MATERIALIZED (
    SELECT id, 0.15 + 0.85 * coalesce(inflow, 0) AS rank FROM vertices LEFT JOIN (
        SELECT dst AS id, sum(rank / degree) AS inflow
        FROM edges JOIN step{i} ON id = src GROUP BY dst) USING (id))"""
        for i in range(iterations)
    )
    return f"""
WITH vertices AS MATERIALIZED ({vertices_sql}),
edges AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY src) AS degree FROM ({edges_sql})),
step0 AS (SELECT id, 1::DOUBLE AS rank FROM vertices), {iteration_ctes}
SELECT id, rank / avg(rank) OVER () AS pagerank FROM step{iterations}"""


_PAPER_RANKS = _pagerank("SELECT DISTINCT _id AS id FROM publications", _CITATIONS)

_COAUTHOR_EDGES = f"""
SELECT a.author_id AS src, b.author_id AS dst, a.year FROM {_DISTINCT_AUTHORSHIPS} a JOIN {_DISTINCT_AUTHORSHIPS} b USING (_id)
WHERE a.author_id <> b.author_id"""

BUILD_PUBLICATION_GRAPHS = " UNION ALL ".join(
    f"""
SELECT '{graph}' AS graph, (SELECT count(*) FROM ({_vertices(graph)})) AS vertex_count, count(*) AS edge_count,
       count(DISTINCT (src, dst)) AS distinct_edges FROM ({_edges(graph)})"""
    for graph in _EDGE_ENDPOINTS
)

AUTHORSHIP_GRAPH = _edges(
    "authorship", ", author.name AS author_name, author.org AS author_org, title, lang"
)

AFFILIATION_GRAPH = _edges("affiliation", ", _id, year")

DOMAIN_GRAPH = _edges("domain", ", _id, year")

CITATION_GRAPH = f"""
SELECT *, count(*) OVER (PARTITION BY src) AS src_out_degree, count(*) OVER (PARTITION BY dst) AS dst_in_degree
FROM ({_CITATIONS})"""

GRAPH_VERTICES = " UNION ".join(f"""
SELECT id, min(type) AS type
FROM (SELECT unnest([{", ".join(_EDGE_ENDPOINTS[graph])}]) AS id, unnest({list(vertex_types)}) AS type FROM {authorships()})
WHERE id IS NOT NULL GROUP BY id""" for graph, vertex_types in GRAPH_ENDS.items())

AUTHOR_OUT_DEGREES = (
    f"SELECT src AS id, count(*) AS out_degree FROM ({AUTHORSHIP_GRAPH}) GROUP BY src"
)

ENGLISH_AUTHORSHIP_TRIPLETS = f"""
SELECT * EXCLUDE (lang) FROM (
    SELECT src AS a_id, min(author_name) OVER (PARTITION BY src) AS a_name, author_org AS edge_org, dst AS b_id,
           title AS b_title, lang FROM ({AUTHORSHIP_GRAPH}))
WHERE lang = 'en'"""

TOP_AUTHORS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, src))::INT AS rank, src AS author_id, count(*) AS out_degree
FROM ({AUTHORSHIP_GRAPH}) GROUP BY src QUALIFY rank <= 5"""

COAUTHOR_PAIRS = f"""
SELECT src AS author_a, dst AS author_b, count(*) AS joint_papers, min(year) AS first_year, max(year) AS last_year
FROM ({_COAUTHOR_EDGES}) WHERE src < dst GROUP BY ALL"""

ORGANISATION_DOMAINS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY org) AS staff
    FROM (SELECT DISTINCT src, dst AS org FROM ({AFFILIATION_GRAPH})))
SELECT org, domain, count(*) AS author_count, count(*) / staff AS author_share
FROM members JOIN (SELECT DISTINCT src, dst AS domain FROM ({DOMAIN_GRAPH})) USING (src) GROUP BY org, domain, staff"""

AUTHORSHIP_PAGERANK = _pagerank(_vertices("authorship"), _edges("authorship"))

CITATION_COUNT_PAGERANK = _pagerank(
    _vertices("citation_count"), _edges("citation_count")
)

INFLUENTIAL_PAPERS = f"""
SELECT _id, title, coalesce(cited_by, 0) AS cited_by, pagerank
FROM {DISTINCT_PUBLICATIONS} JOIN ({_PAPER_RANKS}) ON id = _id
LEFT JOIN (SELECT dst, count(*) AS cited_by FROM ({_CITATIONS}) GROUP BY dst) ON dst = _id"""

INFLUENTIAL_AUTHORS = f"""
SELECT author_id, count(*) AS papers, sum(pagerank / team) AS influence
FROM (SELECT *, count(*) OVER (PARTITION BY _id) AS team FROM {_DISTINCT_AUTHORSHIPS}) JOIN ({_PAPER_RANKS}) ON id = _id
GROUP BY author_id"""

COAUTHOR_PAGERANK = f"""
SELECT id AS author_id, coalesce(out_degree, 0) AS out_degree, pagerank
FROM ({_pagerank(f"SELECT DISTINCT author_id AS id FROM {_DISTINCT_AUTHORSHIPS}", _COAUTHOR_EDGES)})
LEFT JOIN (SELECT src AS id, count(*) AS out_degree FROM ({_COAUTHOR_EDGES}) GROUP BY src) USING (id)"""

CITATION_COUNT_GRAPH = _edges(
    "citation_count", ", author._id AS author_id, author.name AS author_name, title"
)

COLLABORATION_GROUPS = f"""
WITH RECURSIVE seats AS MATERIALIZED (FROM {_DISTINCT_AUTHORSHIPS}),
links AS MATERIALIZED (SELECT DISTINCT a.author_id AS src, b.author_id AS dst FROM seats a JOIN seats b USING (_id)),
reached(author_id, root) AS (
    SELECT src, src FROM links GROUP BY src HAVING min(dst) = src
    UNION SELECT dst, root FROM reached JOIN links ON src = author_id WHERE root < dst),
members AS (SELECT author_id, min(root) AS group_id FROM reached GROUP BY author_id),
sizes AS (
    SELECT group_id, count(DISTINCT author_id) AS group_authors, count(DISTINCT _id) AS group_papers
    FROM members JOIN seats USING (author_id) GROUP BY group_id)
SELECT author_id, group_id, group_authors, group_papers FROM members JOIN sizes USING (group_id)"""
