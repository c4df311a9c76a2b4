"""PageRank with a fixed number of iterations.

Ranks start at 1. Each iteration sets a vertex's rank to ``reset_prob + (1 - reset_prob) * inflow``, where *inflow* is
the sum, over its incoming edges, of the source's previous rank divided by the source's out-degree. The rank of dangling
vertices (those without outgoing edges) is not redistributed, and the final ranks are normalised to sum to the number
of vertices.

The loop uses numeric vertex ids. Edges stay partitioned by source, so each step shuffles only partial sums. State is
checkpointed to shared storage every few steps, which limits recomputation after an executor is lost.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    try_divide,
    when,
    zeroifnull,
)

from citeloom.functions.publications import distinct_values
from citeloom.operators.graph import Graph
from citeloom.operators.relational import union_all
from citeloom.operators.scaling import collect_bounded, skew_join
from citeloom.sources.files import sink_parquet
from citeloom.workspace import Scratch, cached, create_isolated_session

RESET = 0.15
ITERATIONS = 20
HOPS_PER_CHECKPOINT = 10
MIN_LINKS_PER_PARTITION = 20_000
MAX_LINKS_PER_PARTITION = 4_000_000

# Partitioning is fixed before the loop starts, so AQE is unnecessary and all steps can reuse the same generated code.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


def pagerank(
    graph: Graph, reset_prob: float = RESET, max_iter: int = ITERATIONS
) -> DataFrame:
    """Return ``id``, ``in_degree``, ``out_degree`` and ``pagerank`` for every vertex, counting duplicate edges.

    Before the last iteration, only *relay* vertices (those with both incoming and outgoing edges) need updating. The
    loop therefore processes only edges into relays, and is skipped for a graph with none, such as a bipartite one.
    """
    _validate_max_iter(max_iter)
    with Scratch(graph.edges.sparkSession, "pagerank") as scratch:
        edges = scratch.store(graph.edges.select("src", "dst"))
        vertices = _with_unique_id(_with_degrees(graph.vertices, edges), scratch)
        has_out_edges = col("out_degree") > 0
        has_in_edges = col("in_degree") > 0
        src_vertices = (
            vertices.filter(has_out_edges)
            .select("id", "number", 1 / col("out_degree"))
            .toDF("src", "sender", "weight")
        )
        weighted_edges = skew_join(edges, src_vertices, "src")

        if max_iter == 1 or vertices.filter(has_out_edges & has_in_edges).isEmpty():
            inflow_agg = F.sum("weight") * (1.0 if max_iter == 1 else reset_prob)
            inflow = weighted_edges.groupBy(col("dst").alias("id")).agg(
                inflow_agg.alias("inflow")
            )
            return _normalize_ranks(vertices, inflow, reset_prob, scratch)

        dst_vertices = (
            vertices.filter(has_in_edges)
            .select("id", "number", has_out_edges)
            .toDF("dst", "receiver", "relayed")
        )
        links = skew_join(weighted_edges, dst_vertices, "dst").select(
            "sender", "receiver", "weight", "relayed"
        )
        with _IterationContext(links, scratch) as context:
            return _normalize_ranks(
                vertices,
                context.run_over_relays(max_iter, reset_prob),
                reset_prob,
                scratch,
            )


def citation_pagerank(
    publications: DataFrame, reset_prob: float = RESET, max_iter: int = ITERATIONS
) -> DataFrame:
    """Return the distinct publications with ``references`` replaced by ``cited_by`` and ``pagerank``.

    Equivalent to running :func:`pagerank` on the citation graph. Each record already lists its outgoing edges, so
    assigning numeric ids first means citations are shuffled on their long string ids once instead of four times.
    """
    _validate_max_iter(max_iter)
    references = col("references")
    with Scratch(publications.sparkSession, "pagerank") as scratch:
        papers = _with_unique_id(
            publications.withColumn(
                "references", distinct_values(references)
            ).distinct(),
            scratch,
        )
        citations = papers.select("number", explode(references)).toDF("sender", "_id")
        dst_vertices = papers.select("_id", "number", size(references) > 0).toDF(
            "_id", "receiver", "relayed"
        )
        # All edges of a source come from one record, which bounds the size of each window partition.
        weight = 1 / count("*").over(Window.partitionBy("sender"))
        with _IterationContext(
            skew_join(citations, dst_vertices, "_id")
            .drop("_id")
            .withColumn("weight", weight),
            scratch,
        ) as context:
            inflow = context.run_over_relays(max_iter, reset_prob)
        citation_counts = context.stored_links.groupBy(
            col("receiver").alias("number")
        ).agg(count("*").alias("cited_by"))
        papers_with_counts = (
            papers.drop("references")
            .join(citation_counts, "number", "left")
            .fillna({"cited_by": 0})
        )
        return _normalize_ranks(papers_with_counts, inflow, reset_prob, scratch)


def rank_by_influence(graph: Graph, vertex_type: str | None = None) -> DataFrame:
    """Return vertices with their attributes, degrees and ``pagerank``, highest first, optionally filtered by type."""
    ranked = pagerank(graph).join(graph.vertices, "id", "left")
    if vertex_type is not None:
        ranked = ranked.filter(col("type") == vertex_type)
    return ranked.orderBy(desc("pagerank"), "id")


def compute_author_influence(publications: DataFrame, ranks: DataFrame) -> DataFrame:
    """Compute each author's ``papers`` count and ``influence``, splitting ``pagerank`` equally among co-authors."""
    ranked_papers = _get_author_lists(publications).join(
        ranks.select("_id", "pagerank"), "_id"
    )
    shares = ranked_papers.withColumn("share", try_divide("pagerank", size("team")))
    by_author = shares.select(explode("team").alias("author_id"), "share").groupBy(
        "author_id"
    )
    return by_author.agg(count("*").alias("papers"), F.sum("share").alias("influence"))


def coauthor_pagerank(
    publications: DataFrame, reset_prob: float = RESET, max_iter: int = ITERATIONS
) -> DataFrame:
    """Return ``id``, ``out_degree`` and ``pagerank`` for every author in the co-authorship graph.

    Each publication connects every pair of its authors, but the pairs are never materialised. Rank propagates from
    authors to their publications and back to all of their authors, and one extra path per author cancels the author's
    own contribution. The cost is linear in the number of authorships, regardless of author list length.
    """
    _validate_max_iter(max_iter)
    with Scratch(publications.sparkSession, "pagerank") as scratch:
        papers = _with_unique_id(
            _get_author_lists(publications).select("team"), scratch
        )
        authorships = papers.select(explode("team"), "number", size("team") - 1).toDF(
            "id", "via", "partners"
        )
        has_coauthors = col("partners") > 0
        degrees = authorships.groupBy("id").agg(
            F.sum("partners").alias("out_degree"),
            count_if(has_coauthors).alias("joint"),
        )
        authors = _with_unique_id(degrees, scratch)

        connected_authors = authors.filter(col("out_degree") > 0).withColumn(
            "outward", 1 / col("out_degree")
        )
        coauthorships = skew_join(
            authorships.filter(has_coauthors), connected_authors, "id"
        )
        paper_edges = coauthorships.select("number", "via", "outward", lit(1.0))
        correction_edges = connected_authors.select(
            "number", -1 - col("number"), "outward", -col("joint")
        )
        with _IterationContext(
            paper_edges.union(correction_edges).toDF(
                "author", "via", "outward", "homeward"
            ),
            scratch,
        ) as context:
            edges_by_direction = [
                context.links.select("author", "via", "outward"),
                context.links.select("via", "author", "homeward"),
            ]
            hops = [
                context.hop(edges.toDF("sender", "receiver", "weight"))
                for edges in edges_by_direction
            ]
            return _normalize_ranks(
                authors.drop("joint"),
                context.run([hops] * max_iter, reset_prob),
                reset_prob,
                scratch,
            )


def _validate_max_iter(max_iter: int) -> None:
    if max_iter < 1:
        raise ValueError("PageRank needs at least one iteration")


def _get_author_lists(publications: DataFrame) -> DataFrame:
    return publications.select(
        "_id", distinct_values(col("authors._id")).alias("team")
    ).distinct()


def _with_unique_id(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add a unique ``number`` column and materialise the result so the ids stay stable across task retries."""
    return scratch.store(df.withColumn("number", monotonically_increasing_id()))


def _with_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "id"))
    occurrences = union_all([vertices.select("id"), endpoints], by_name=True)
    return occurrences.groupBy("id").agg(
        count_if(col("end") == 1).alias("in_degree"),
        count_if(col("end") == 0).alias("out_degree"),
    )


def _rank_from_inflow(reset_prob: float) -> Column:
    return reset_prob + (1 - reset_prob) * zeroifnull("inflow")


def _normalize_ranks(
    vertices: DataFrame, inflow: DataFrame, reset_prob: float, scratch: Scratch
) -> DataFrame:
    """Add the normalised ``pagerank`` to ``vertices``, using the first column of ``inflow`` as the join key."""
    ranks = vertices.join(inflow, inflow.columns[0], "left").withColumn(
        "pagerank", _rank_from_inflow(reset_prob)
    )
    ranks = scratch.keep(ranks.drop("inflow", "number"))
    return ranks.withColumn(
        "pagerank", col("pagerank") / ranks.select(avg("pagerank")).first()[0]
    )


class _PartitionedEdges:
    """Edges (``sender``, ``receiver``, ``weight``), partitioned and sorted by source.

    Hot keys, meaning sources with more edges than an average partition, are salted across all partitions, and their
    values are replicated for each salt. There are always fewer hot keys than partitions.
    """

    def __init__(
        self, edges: DataFrame, edges_per_partition: float, partitions: int
    ) -> None:
        hot_key_counts = (
            edges.groupBy("sender").count().filter(col("count") > edges_per_partition)
        )
        hot_keys = (
            [row.sender for row in collect_bounded(hot_key_counts, partitions, "hubs")]
            if partitions > 1
            else []
        )
        self.keys, self.copies = ["sender"], []
        if hot_keys:
            num_salts = when(col("sender").isin(hot_keys), partitions).otherwise(1)
            edges = edges.withColumn("piece", pmod(F.hash("receiver"), num_salts))
            self.keys = ["sender", "piece"]
            self.copies = [explode(sequence(lit(0), num_salts - 1)).alias("piece")]
        self.links = edges.repartition(partitions, *self.keys).sortWithinPartitions(
            *self.keys
        )

    def send(self, inflow: DataFrame | None, inflow_agg: Column) -> DataFrame:
        """Compute each destination's inflow with ``inflow_agg``, a sum over ``weight`` and the source's ``inflow``."""
        edges = self.links
        if inflow is not None:
            edges = edges.join(
                inflow.toDF("sender", "inflow").select("*", *self.copies),
                self.keys,
                "left",
            )
        return edges.groupBy("receiver").agg(inflow_agg)


class _IterationContext(ExitStack):
    """Materialises edges, reads them as ``links`` in a session tuned for iteration, and caches hops until exit."""

    def __init__(self, edges: DataFrame, scratch: Scratch) -> None:
        super().__init__()
        self.caller = edges.sparkSession
        self.scratch = scratch
        path = scratch.new_path()
        self.stored_links = sink_parquet(edges, path)
        self.link_count = self.stored_links.count()
        parallelism = min(
            self.caller.sparkContext.defaultParallelism,
            self.link_count // MIN_LINKS_PER_PARTITION,
        )
        self.partitions = max(
            1, parallelism, self.link_count // MAX_LINKS_PER_PARTITION
        )
        session = create_isolated_session(
            self.caller,
            {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(self.partitions)},
        )
        self.links = session.read.schema(edges.schema).parquet(path)

    def hop(self, edges: DataFrame, reused: bool = True) -> _PartitionedEdges:
        hop = _PartitionedEdges(
            edges.select("sender", "receiver", "weight"),
            self.link_count / self.partitions,
            self.partitions,
        )
        if reused:
            self.enter_context(cached(hop.links))
        return hop

    def run_over_relays(self, num_iterations: int, reset_prob: float) -> DataFrame:
        """Call :meth:`run` with only the ``relayed`` edges, except in the last iteration, which uses all edges."""
        relay_hop = self.hop(self.links.filter("relayed"))
        final_hop = self.hop(self.links, reused=False)
        return self.run(
            [[relay_hop]] * (num_iterations - 1) + [[final_hop]], reset_prob
        )

    def run(
        self, iterations: Sequence[Sequence[_PartitionedEdges]], reset_prob: float
    ) -> DataFrame:
        """Propagate rank through each iteration's hops in order and return ``number`` and the final ``inflow``."""
        source_values = (lit(1.0), _rank_from_inflow(reset_prob), col("inflow"))
        initial_agg, rank_agg, passthrough_agg = (
            F.sum(col("weight") * value) for value in source_values
        )
        inflow, hops_since_checkpoint = None, 0
        for first_hop, *remaining_hops in iterations:
            if hops_since_checkpoint >= HOPS_PER_CHECKPOINT:
                inflow = self.scratch.store(inflow.toDF("number", "inflow"))
                hops_since_checkpoint = 0
            inflow = first_hop.send(inflow, initial_agg if inflow is None else rank_agg)
            for hop in remaining_hops:
                inflow = hop.send(inflow, passthrough_agg)
            hops_since_checkpoint += 1 + len(remaining_hops)
        return self.scratch.store(inflow.toDF("number", "inflow"), self.caller)
