"""Connected components of an edge list.

Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star rooted at its minimum
node. Each step is an aggregation and a join whose skewed keys can be split. Between iterations, each task contracts the
edges in its own partition, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from citeloom.operators.scaling import skew_join
from citeloom.workspace import Scratch

EDGES_PER_CONTRACTION = 1_000_000


def _compute_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Return an edge from each non-root node to the minimum node reachable through ``edges``."""
    nodes = pc.unique(
        pa.chunked_array(edges["high"].chunks + edges["low"].chunks)
    ).sort()
    high, low = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("high", "low")
    )
    root = np.arange(len(nodes))
    while len(high):
        np.minimum.at(root, np.maximum(high, low), np.minimum(high, low))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[high] != root[low]
        high = root[high[roots_differ]]
        low = root[low[roots_differ]]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"high": nodes.take(leaves), "low": nodes.take(root[leaves])}
    )


def _contract_edges(edges: DataFrame, batch_size: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield _compute_local_components(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _compute_local_components(pa.Table.from_batches(buffer))

    return edges.distinct().mapInArrow(contract_partition, edges.schema)


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias("_node")).agg(
        F.min("low").alias("least")
    )
    return skew_join(
        edges, min_neighbours.withColumnRenamed("_node", join_key), join_key, "left"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges, "low").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    leaf = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _with_min_neighbour(edges, "high").select(
        leaf.alias("high"), col("least").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every leaf appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_leaf", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_leaf") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(
    edges: DataFrame, scratch: Scratch, batch_size: int = EDGES_PER_CONTRACTION
) -> DataFrame:
    """Return ``(id, component)`` for every node in ``edges(src, dst)`` that has a path to a smaller node.

    ``component`` is the minimum reachable node id. That node and isolated nodes are omitted, so callers should left
    join and coalesce with the node's own id. Direction, duplicates, self-loops and edges with a null endpoint are
    ignored.
    """
    canonical_edges = edges.filter(col("src") != col("dst")).select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    contracted = scratch.store(_contract_edges(canonical_edges, batch_size))
    while not _is_star_forest(contracted):
        contracted = scratch.store(
            _contract_edges(
                _small_star(scratch.store(_large_star(contracted))), batch_size
            )
        )
    return contracted.toDF("id", "component")
