"""Build and query directed multigraphs over publications, represented as vertex and edge DataFrames.

An *authorship* is one element of a record's ``authors``. The builders do not clean their input: duplicate records or
authors produce duplicate edges. An edge requires both endpoints, but if one is null the other is still a vertex.
Names and titles are vertex attributes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_prepend,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from citeloom.functions.publications import (
    distinct_values,
    four_digit_year,
    primary_domain,
)
from citeloom.operators.components import connected_components
from citeloom.operators.relational import union_all
from citeloom.operators.scaling import deal_out, salted_join, skew_join, top_rows
from citeloom.operators.warehouse import explode_authors
from citeloom.workspace import Scratch

LONG_BYLINE = 32

# Source and destination vertex types for each graph.
GRAPH_ENDS = {
    "authorship": ("author", "publication"),
    "affiliation": ("author", "organisation"),
    "domain": ("author", "domain"),
    "citation_count": ("publication", "citation_count"),
}
_IDENTIFIED_BY = {
    "author": "author_id",
    "publication": "_id",
    "organisation": "author_org",
    "citation_count": "n_citation",
}
_ATTRIBUTES = {"author": {"name": "author_name"}, "publication": {"title": "title"}}


@dataclass(frozen=True)
class Graph:
    """A graph whose ``vertices`` have a unique non-null ``id`` and a ``type``; ``edges`` go from ``src`` to ``dst``."""

    vertices: DataFrame
    edges: DataFrame


def _vertex_id(vertex_type: str) -> Column:
    return (
        primary_domain(col("fos"))
        if vertex_type == "domain"
        else col(_IDENTIFIED_BY[vertex_type])
    )


def _build_vertices(df: DataFrame, *vertex_types: str) -> DataFrame:
    """Return one row per non-null id, resolving conflicting attribute values by taking the minimum."""

    def project(vertex_type: str) -> DataFrame:
        attributes = _ATTRIBUTES.get(vertex_type, {})
        attribute_cols = [
            col(source).alias(name)
            for name, source in attributes.items()
            if source in df.columns
        ]
        return df.select(
            _vertex_id(vertex_type).alias("id"),
            lit(vertex_type).alias("type"),
            *attribute_cols
        )

    vertices = union_all(
        [project(vertex_type) for vertex_type in vertex_types], by_name=True
    ).dropna(subset=["id"])
    return vertices.groupBy("id").agg(
        *(F.min(name).alias(name) for name in vertices.columns[1:])
    )


def build_graph(authorships: DataFrame, name: str) -> Graph:
    """Build the named graph in ``GRAPH_ENDS``. Each edge is a row of :func:`explode_authors`, with all its columns."""
    src, dst = map(_vertex_id, GRAPH_ENDS[name])
    edges = authorships.select(src.alias("src"), dst.alias("dst"), "*").filter(
        "src IS NOT NULL AND dst IS NOT NULL"
    )
    return Graph(_build_vertices(authorships, *GRAPH_ENDS[name]), edges)


def authorship_graph(publications: DataFrame) -> Graph:
    """Build a graph linking authors to their publications."""
    return build_graph(explode_authors(publications), "authorship")


def affiliation_graph(publications: DataFrame) -> Graph:
    """Build a graph linking authors to their affiliated organisations, with one edge per authorship."""
    return build_graph(explode_authors(publications), "affiliation")


def domain_graph(publications: DataFrame) -> Graph:
    """Build a graph linking authors to the primary field of study of each of their publications."""
    return build_graph(explode_authors(publications), "domain")


def citation_count_graph(publications: DataFrame) -> Graph:
    """Build a graph linking publications to their raw ``n_citation`` string, with one edge per authorship."""
    return build_graph(explode_authors(publications), "citation_count")


def citation_graph(publications: DataFrame, with_degrees: bool = False) -> Graph:
    """Build a graph linking each publication to the known publications it cites, once per pair, keeping self-citations.

    ``with_degrees`` adds ``src_out_degree`` and ``dst_in_degree`` to the edges. In-degrees are aggregated before the
    join to known publications. A source's edges all come from one record, which bounds its window partition size.
    """
    records = publications.select(
        "_id", distinct_values(col("references")).alias("cited")
    ).distinct()
    citations = records.select(col("_id").alias("src"), explode("cited").alias("dst"))
    vertices = _build_vertices(publications, "publication")
    if not with_degrees:
        return Graph(
            vertices,
            skew_join(citations, vertices.select("id").toDF("dst"), "dst").select(
                "src", "dst"
            ),
        )
    exploded_ids = records.select(
        posexplode(array_prepend(coalesce("cited", array()), col("_id")))
    )
    in_degrees = exploded_ids.groupBy(col("col").alias("dst")).agg(
        F.min("pos").alias("first"), count_if(col("pos") > 0).alias("dst_in_degree")
    )
    edges = skew_join(citations, in_degrees.filter(col("first") == 0), "dst")
    out_degree = count("*").over(Window.partitionBy("src"))
    return Graph(
        vertices,
        edges.select("src", "dst", out_degree.alias("src_out_degree"), "dst_in_degree"),
    )


def out_degrees(graph: Graph) -> DataFrame:
    """Return ``id`` and ``out_degree`` for every vertex with an outgoing edge, counting duplicate edges."""
    return graph.edges.groupBy(col("src").alias("id")).agg(
        count("*").alias("out_degree")
    )


def top_authors(graph: Graph, k: int = 5) -> DataFrame:
    """Rank the top ``k`` authors by out-degree, breaking ties by lowest id. Source vertices must be authors."""
    return top_rows(
        out_degrees(graph).toDF("author_id", "out_degree"),
        [desc("out_degree"), "author_id"],
        k,
    )


def find_triplets(graph: Graph, condition: Column | str) -> DataFrame:
    """Return the motif ``(a)-[e]->(b)`` as three struct columns, filtered by a condition such as ``e.lang = 'en'``.

    Edge predicates are pushed down below the joins, and joins to vertices the caller does not use are pruned.
    """
    triplets = graph.edges.select("src", "dst", struct("*").alias("e"))
    for join_key, alias in (("src", "a"), ("dst", "b")):
        endpoints = graph.vertices.select(
            col("id").alias(join_key), struct("*").alias(alias)
        )
        triplets = skew_join(triplets, endpoints, join_key, "left")
    return triplets.select("a", "e", "b").filter(condition)


def graph_size(graph: Graph) -> DataFrame:
    """Return a single row with ``vertex_count``, ``edge_count`` (including duplicates) and ``distinct_edges``."""
    pairs = graph.edges.groupBy("src", "dst").count()
    edge_counts = pairs.agg(
        zeroifnull(F.sum("count")).alias("edge_count"),
        count("*").alias("distinct_edges"),
    )
    return edge_counts.select(
        graph.vertices.select(count("*")).scalar().alias("vertex_count"), "*"
    )


def coauthor_pairs(
    publications: DataFrame, team_size_threshold: int = LONG_BYLINE
) -> DataFrame:
    """Return each pair of co-authors in ``publications``, with ``joint_papers``, ``first_year`` and ``last_year``.

    Only pairs that appear in the result are generated, without a self-join. Identical author lists are aggregated
    first, so a large team's pairs are generated once regardless of its publication count. Large teams are split across
    partitions before their pairs are exploded, so no single task expands an entire long author list.
    """
    team = col("team")
    year = four_digit_year(col("year")).cast("int")
    teams = publications.groupBy(
        sort_array(distinct_values(col("authors._id"))).alias("team")
    ).agg(
        count("*").alias("joint_papers"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
    )
    size = F.size(team)
    small_teams = teams.filter(size.between(2, team_size_threshold)).withColumn(
        "places", sequence(lit(1), size - 1)
    )
    large_teams = (
        teams.filter(size > team_size_threshold)
        .withColumn("step", ceil(size / team_size_threshold).cast("int"))
        .withColumn("start", explode(sequence(lit(1), "step")))
        .transform(deal_out)
        .select(*teams.columns, sequence("start", size, "step").alias("places"))
    )
    position = col("place")
    return (
        small_teams.unionByName(large_teams)
        .withColumn("place", explode("places"))
        .withColumn("author_a", element_at(team, position))
        .withColumn("author_b", explode(F.slice(team, position + 1, size - position)))
        .groupBy("author_a", "author_b")
        .agg(
            F.sum("joint_papers").alias("joint_papers"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )


def collaboration_groups(publications: DataFrame) -> DataFrame:
    """Return each ``author_id`` with the minimum id and size of its connected component in the co-authorship graph.

    Each author list is linked as a star graph centred on its minimum id, so the edge count is linear in its length.
    """
    author = col("author_id")
    group = coalesce("component", "author_id").alias("group_id")
    teams = publications.select(distinct_values(col("authors._id")).alias("team"))
    with Scratch(publications.sparkSession, "collaboration-groups") as scratch:
        edges = scratch.store(
            teams.select(
                array_min("team").alias("first"), explode("team").alias("author_id")
            )
        )
        components = connected_components(
            edges.toDF("src", "dst"), scratch
        ).withColumnRenamed("id", "author_id")
        authors = edges.groupBy(author).agg(
            count_if(author == col("first")).alias("papers")
        )
        members = authors.join(components, "author_id", "left").select(
            author, group, "papers"
        )
        aggregates = count("*").alias("group_authors"), F.sum("papers").alias(
            "group_papers"
        )
        group_sizes = members.groupBy("group_id").agg(*aggregates)
        return scratch.keep(
            skew_join(members, group_sizes, "group_id").select(
                author, *group_sizes.columns
            )
        )


def organisation_domains(affiliations: Graph, domains: Graph) -> DataFrame:
    """Return ``author_count`` per ``org`` and ``domain``, with ``author_share`` as a fraction of the org's authors."""
    members = affiliations.edges.select("src", col("dst").alias("org")).distinct()
    author_domains = domains.edges.select("src", col("dst").alias("domain")).distinct()
    counts = (
        salted_join(members, author_domains, "src")
        .groupBy("org", "domain")
        .agg(count("*").alias("author_count"))
    )
    return skew_join(counts, members.groupBy("org").count(), "org").select(
        "org",
        "domain",
        "author_count",
        (col("author_count") / col("count")).alias("author_share"),
    )
