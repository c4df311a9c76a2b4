"""Approximate nearest neighbour search by cosine similarity, using a persisted inverted file (IVF) index.

Normalised article vectors are partitioned into cells of up to roughly a thousand rows, regardless of corpus size. A
query is compared only with the articles in its nearest cells, the *probes*. The number of probes needed depends on the
data, so it is calibrated at build time: an exact search on a fixed sample gives the true neighbours, and the probe
count is chosen to reach the target recall. Requests for more hits than the calibrated number probe more cells.

Finding the nearest cells is itself a nearest neighbour search. It uses matrix multiplication when the centroids are
small enough to broadcast; otherwise the centroids are indexed recursively.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
)

from citeloom.functions.numbers import deterministic_uniform
from citeloom.functions.vectors import (
    DIMENSIONS,
    is_finite_nonzero_vector,
    to_lists,
    to_matrix,
    to_packed,
    normalize_rows,
)
from citeloom.operators import clustering
from citeloom.operators.scaling import arrow_if_small, broadcast_if_small, top_per_group
from citeloom.operators.search import REQUEST_VECTORS, nearest_articles
from citeloom.operators.vector_blocks import pack_vectors
from citeloom.sources import paths
from citeloom.sources.files import create_inline_table, scan_parquet, sink_parquet
from citeloom.workspace import cached, materialize

SEED = 444
TARGET_RECALL = 0.97
MIN_PROBES = 2
ROWS_PER_CELL = 1024
MAX_BROADCAST_CELLS = 32_768
MAX_ROWS_PER_TILE = 16_384
_TRAINING_ROWS_PER_CELL = 64
_TRAINING_TOLERANCE = 0.01
_CALIBRATION_QUERIES = 200
_CALIBRATION_CELLS = 4096
_UPPER_NEIGHBOURS = 16
_ROWS_PER_HIT = 4
_QUERY_BATCH_SIZE = 256
_SMALL_K_THRESHOLD = 12
_LAYOUT_SCHEMA = (
    "dimensions int, cell_count long, rows_per_cell double, neighbours int, probes long"
)


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index whose ``entries`` hold each article's ``_id``, ``cell`` and packed unit vector (``features``).

    ``sizes`` holds the article count per cell, and ``centres`` is the centroid matrix or nested index used to look up
    cells. ``probes`` is the number of cells to search to find the nearest ``neighbours``.
    """

    entries: DataFrame
    sizes: DataFrame
    centres: "np.ndarray | VectorIndex"
    dimensions: int
    cell_count: int
    rows_per_cell: float
    neighbours: int
    probes: int

    @classmethod
    def build(
        cls,
        articles: DataFrame,
        path: str,
        neighbours: int,
        dimensions: int = DIMENSIONS,
        rows_per_cell: int = ROWS_PER_CELL,
        max_broadcast: int = MAX_BROADCAST_CELLS,
    ) -> "VectorIndex":
        """Index materialized :func:`searchable` articles at ``path``, calibrated for ``neighbours`` hits per query."""
        spark = articles.sparkSession
        row_count = articles.count()
        cell_count = math.ceil(max(math.sqrt(row_count) / 2, row_count / rows_per_cell))
        sample = clustering.sample_vectors(
            articles,
            min(cell_count, max_broadcast) + _CALIBRATION_QUERIES,
            SEED,
            dimensions,
        )
        if cell_count <= max_broadcast:
            centroids = (
                _train_centres(articles, row_count, sample[:cell_count])
                if row_count
                else np.zeros((1, dimensions))
            )
            centroids_with_ids = pa.table(
                {"_id": np.arange(len(centroids)), "features": to_packed(centroids)}
            )
            centroids_df = sink_parquet(
                spark.createDataFrame(centroids_with_ids), f"{path}/centres"
            )
            cell_count = len(centroids)
        else:
            sampled_articles = articles.filter(
                deterministic_uniform(col("_id"), f"centres of {row_count}", SEED)
                < cell_count / row_count
            )
            centroids_with_ids = (
                sampled_articles.select("features")
                .distinct()
                .withColumn("_id", monotonically_increasing_id())
            )
            centroids_df = sink_parquet(centroids_with_ids, f"{path}/centres")
            centroids = cls.build(
                centroids_df,
                f"{path}/upper",
                _UPPER_NEIGHBOURS,
                dimensions,
                rows_per_cell,
                max_broadcast,
            )
            cell_count = centroids_df.count()
        assignments = _with_cells(
            articles.withColumn("probes", lit(1)), "_id", centroids
        )
        assignments = assignments.select(
            "_id", "features", col("cells")[0].alias("cell")
        )
        # Each file holds a few cells in sorted order, so searches can skip the files and row groups of unprobed cells.
        entries = sink_parquet(
            assignments.hint("rebalance", "cell").sortWithinPartitions("cell"),
            f"{path}/entries",
        )
        sizes = sink_parquet(
            entries.groupBy("cell").agg(F.count("*").alias("size")), f"{path}/sizes"
        )
        probes = _estimate_probes(
            entries,
            centroids_df,
            cell_count,
            sample[-_CALIBRATION_QUERIES:],
            neighbours,
        )
        layout = (
            dimensions,
            cell_count,
            max(row_count, 1) / cell_count,
            neighbours,
            probes,
        )
        sink_parquet(
            create_inline_table(spark, [layout], _LAYOUT_SCHEMA), f"{path}/layout"
        )
        return cls(entries, sizes, centroids, *layout)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VectorIndex | None":
        """Load the index at ``path``, or return None if it is missing or incomplete."""
        if not paths.is_write_complete(spark, f"{path}/layout"):
            return None
        layout = scan_parquet(spark, f"{path}/layout").first()
        centroids = cls.open(spark, f"{path}/upper")
        if centroids is None:
            centroids = to_matrix(
                scan_parquet(spark, f"{path}/centres")
                .toArrow()
                .sort_by("_id")["features"],
                layout[0],
            )
        return cls(
            scan_parquet(spark, f"{path}/entries"),
            scan_parquet(spark, f"{path}/sizes"),
            centroids,
            *layout,
        )

    def search(
        self,
        requests: DataFrame,
        probe_factor: float = 1.0,
        tile: int = MAX_ROWS_PER_TILE,
    ) -> DataFrame:
        """Return ``request_id``, ``rank``, ``_id`` and exact ``cosim`` for each request's approximate ``top_n`` hits.

        ``probe_factor`` scales the probe count. Requests without a finite, nonzero vector return no rows.
        """
        results = self.hit_lists(
            _pack_unit_vectors(requests, self.dimensions), probe_factor, tile
        )
        return _rank_hits(results, F.slice("hits", 1, col("top_n")))

    def hit_lists(
        self,
        requests: DataFrame,
        probe_factor: float = 1.0,
        tile: int = MAX_ROWS_PER_TILE,
    ) -> DataFrame:
        """Merge each request's ``top_n`` results from every probed tile into ``hits``, most similar first.

        Requests must hold packed unit vectors. Cells with more than ``tile`` requests or articles are split into tiles
        of that size, which spreads skewed cells across tasks without dropping any rows.
        """
        top_n = greatest("top_n", lit(0))
        top_n_factor = greatest(sqrt(top_n / (self.neighbours + 1)), lit(1))
        required_probes = greatest(
            self.probes * probe_factor * top_n_factor,
            _ROWS_PER_HIT / self.rows_per_cell * top_n,
        )
        with_probes = requests.withColumn(
            "probes", least(ceil(required_probes), lit(self.cell_count)).cast("int")
        )
        assignments = materialize(
            _with_cells(with_probes, "request_id", self.centres), "probes"
        )
        probes = assignments.select(
            "request_id", "top_n", "features", explode("cells").alias("cell")
        )
        split_counts = [
            ceil(col(count_col) / tile).alias(name)
            for count_col, name in (("count", "groups"), ("size", "shards"))
        ]
        probed_cells = materialize(
            probes.groupBy("cell")
            .count()
            .join(self.sizes, "cell")
            .select("cell", *split_counts),
            "probes",
        )
        candidates = self.entries
        if (
            cell_ids := arrow_if_small(probed_cells.select("cell"), MAX_BROADCAST_CELLS)
        ) is not None:
            candidates = candidates.filter(
                f"cell IN ({', '.join(map(str, cell_ids['cell'].to_pylist())) or 'NULL'})"
            )

        probed_cells = broadcast_if_small(probed_cells)
        groups = col("groups")
        shards = col("shards")
        queries = probes.join(probed_cells, "cell").withColumn(
            "group", pmod(F.hash("request_id"), groups)
        )
        queries = queries.withColumn(
            "shard", explode(sequence(lit(0), shards - 1))
        ).drop("groups", "shards")
        candidates = candidates.join(probed_cells, "cell").withColumn(
            "shard", pmod(F.hash("_id"), shards)
        )
        candidates = candidates.withColumn(
            "group", explode(sequence(lit(0), groups - 1))
        ).drop("groups", "shards")
        tiles = queries.groupBy("cell", "group", "shard").cogroup(
            candidates.groupBy("cell", "group", "shard")
        )
        request_id_type = dict(requests.dtypes)["request_id"]
        id_type = dict(candidates.dtypes)["_id"]
        tile_hits = tiles.applyInArrow(
            partial(_search_tile, self.dimensions),
            f"request_id {request_id_type}, top_n int, hits array<struct<negated_cosim double, _id {id_type}>>",
        )
        return tile_hits.groupBy("request_id", "top_n").agg(
            sort_array(flatten(collect_list("hits"))).alias("hits")
        )


def searchable(articles: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Materialize the deduplicated ``_id`` and packed unit vector of articles with finite, nonzero features."""
    return materialize(
        _pack_unit_vectors(articles.select("_id", "features"), dimensions).distinct(),
        "searchable",
    )


def related_articles(
    articles: DataFrame, index_path: str, k: int = 5, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return ``_id``, ``rank``, ``related_id`` and ``cosim`` for each article's approximate ``k`` nearest neighbours.

    Self-matches are excluded. Among identical vectors only the ``k + 1`` lowest ids can win a tie, so only those are
    indexed, though all are queried. A vector shared by a third of the corpus therefore costs no more than any other.
    """
    articles = searchable(articles, dimensions)
    candidates = materialize(
        top_per_group(articles, ["features"], ["_id"], k + 1).drop("rank"), "contenders"
    )
    index = VectorIndex.build(candidates, index_path, k, dimensions)
    results = index.hit_lists(
        articles.select(
            col("_id").alias("request_id"), lit(k + 1).alias("top_n"), "features"
        )
    )
    non_self_hits = F.filter(
        F.slice("hits", 1, k + 1), lambda hit: hit["_id"] != col("request_id")
    )
    return _rank_hits(results, F.slice(non_self_hits, 1, k)).toDF(
        "_id", "rank", "related_id", "cosim"
    )


def _rank_hits(results: DataFrame, hits: Column) -> DataFrame:
    exploded = results.select("request_id", posexplode(hits).alias("place", "hit"))
    return exploded.selectExpr(
        "request_id", "place + 1 AS rank", "hit._id", "0 - hit.negated_cosim AS cosim"
    )


def _pack_unit_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    def normalize_and_pack(features: pa.Array) -> pa.Array:
        return to_packed(normalize_rows(to_matrix(features, dimensions)))

    valid_vectors = vectors.filter(
        is_finite_nonzero_vector(col("features"), dimensions)
    )
    return valid_vectors.withColumn(
        "features", arrow_udf(normalize_and_pack, "binary")("features")
    )


def _find_nearest_indices(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` nearest ``candidates`` for each query vector, scored in single precision."""
    k = np.clip(k, 1, len(candidates))
    candidates = candidates.astype(np.float32)
    top_indices = np.empty((len(queries), k), np.int32)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scores = queries[batch].astype(np.float32) @ candidates.T
        if k > _SMALL_K_THRESHOLD:
            top_indices[batch] = np.argpartition(scores, -k, axis=1)[:, -k:]
            continue
        for rank in range(k):
            top_indices[batch, rank] = scores.argmax(axis=1)
            scores[np.arange(len(scores)), top_indices[batch, rank]] = -np.inf
    return top_indices


def _with_cells(
    vectors: DataFrame, key_col: str, centroids: np.ndarray | VectorIndex
) -> DataFrame:
    """Add a ``cells`` column with the ids of each row's ``probes`` nearest cells."""
    if isinstance(centroids, VectorIndex):
        cell_hits = centroids.hit_lists(
            vectors.selectExpr(
                f"{key_col} AS request_id", "probes AS top_n", "features"
            )
        )
        return vectors.join(
            cell_hits.selectExpr(
                f"request_id AS {key_col}", "slice(hits._id, 1, top_n) AS cells"
            ),
            key_col,
        )
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def find_nearest_cells(features: pa.Array, probes: pa.Array) -> pa.Array:
        unit_vectors, probes = (
            to_matrix(features, centroids_bc.value.shape[1]),
            probes.to_numpy(),
        )
        cell_lists = [
            to_lists(
                _find_nearest_indices(
                    unit_vectors[probes == count], centroids_bc.value, count
                )
            )
            for count in np.unique(probes)
        ]
        return (
            pa.concat_arrays(cell_lists)
            .take(probes.argsort(kind="stable").argsort())
            .cast(pa.list_(pa.int64()))
        )

    return vectors.withColumn(
        "cells", arrow_udf(find_nearest_cells, "array<long>")("features", "probes")
    )


def _train_centres(
    articles: DataFrame, row_count: int, initial_centroids: np.ndarray
) -> np.ndarray:
    cell_count = len(initial_centroids)
    training_sample = articles.filter(
        deterministic_uniform(col("_id"), "cells", SEED)
        < _TRAINING_ROWS_PER_CELL * cell_count / row_count
    )
    with cached(pack_vectors(training_sample, initial_centroids.shape[1])) as blocks:
        return normalize_rows(
            clustering.refine_centres(
                blocks, {cell_count: initial_centroids}, _TRAINING_TOLERANCE
            )[cell_count].centres
        )


def _estimate_probes(
    entries: DataFrame,
    centroids: DataFrame,
    cell_count: int,
    queries: np.ndarray,
    neighbours: int,
) -> int:
    """Estimate the probe count needed to reach ``TARGET_RECALL``. Neighbours outside the ranked cells rank last."""
    if cell_count <= MIN_PROBES:
        return cell_count

    def search_exact(candidates: DataFrame, top_n: int) -> DataFrame:
        rows = [
            (request_id, top_n, vector)
            for request_id, vector in enumerate(queries.tolist())
        ]
        return nearest_articles(
            create_inline_table(entries.sparkSession, rows, REQUEST_VECTORS),
            candidates,
            queries.shape[1],
        )

    neighbour_cells = (
        search_exact(entries, neighbours + 1)
        .filter(col("rank") > 1)
        .select("request_id", col("cell").alias("_id"))
    )
    ranked_cells = neighbour_cells.join(
        search_exact(centroids, _CALIBRATION_CELLS), ["request_id", "_id"], "left"
    )
    required_probes = (
        ranked_cells.select(coalesce("rank", lit(cell_count)))
        .toArrow()
        .column(0)
        .to_numpy()
    )
    return max(
        MIN_PROBES, int(np.quantile(required_probes, TARGET_RECALL, method="higher"))
    )


def _search_tile(dimensions: int, requests: pa.Table, articles: pa.Table) -> pa.Table:
    """Return each request's nearest articles within one tile, with negated cosine similarities in double precision."""
    queries = to_matrix(requests["features"], dimensions)
    candidates = to_matrix(articles["features"], dimensions)
    top_indices = np.empty((len(queries), 0), np.int32)
    if len(queries) and len(candidates):
        top_indices = _find_nearest_indices(
            queries, candidates, requests["top_n"].to_numpy().max()
        )
    similarities = np.array(
        [
            np.einsum("ij,ij->i", queries, candidates[indices])
            for indices in top_indices.T
        ]
    ).T
    ids = articles["_id"].combine_chunks().take(top_indices.ravel())
    hits = pa.StructArray.from_arrays(
        [pa.array(-similarities.ravel()), ids], ["negated_cosim", "_id"]
    )
    offsets = np.arange(len(queries) + 1, dtype=np.int32) * top_indices.shape[1]
    return requests.select(["request_id", "top_n"]).append_column(
        "hits", pa.ListArray.from_arrays(offsets, hits)
    )
