"""Approximate nearest neighbour search using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

For each curve, unit vectors are randomly projected to a few dimensions, randomly shifted and sorted by Hilbert key.
Spark range-partitions the keys and assigns ranks. A query's candidates are the vectors within a window around its rank
on any curve; candidates from all curves are merged and reranked by exact cosine similarity.

The required window size is data-dependent, so it is calibrated: a brute-force search over a bounded query sample gives
the ground truth, and the smallest window that reaches the target recall is used. Clustered vectors require scanning
only a tiny fraction of the table. Unstructured vectors require a large fraction with any index.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    struct,
    xxhash64,
)

from citeloom.operators.scaling import task_count, top_per_group
from citeloom.operators.sequences import number_rows
from citeloom.workspace import Scratch

CURVES = 16
RECALL = 0.97
CALIBRATION_QUERIES = 256
CURVE_DIMENSIONS, BITS_PER_DIMENSION = 12, 5

_NARROWEST_WINDOW = 32
_SMALLEST_BLOCK, _LARGEST_BLOCK = 256, 4096
_QUERIES_AT_ONCE = 128
_SHIFT_DEVIATIONS = 0.2
_LOGISTIC_TO_NORMAL = 1.702
_ROUNDING_MARGIN = 1e-12
_PAIR_COLUMNS = "query long, point long, score double"


class CurveProjections(NamedTuple):
    """Affine maps from unit vectors to the standardised, shifted coordinates of each curve."""

    directions: np.ndarray
    shifts: np.ndarray


class SearchResult(NamedTuple):
    """The ``neighbours`` found and the search ``window``, in ranks on either side of a query on each curve."""

    neighbours: DataFrame
    window: int


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert indices of grid cells shaped ``[dimension, ...]`` using Skilling's method (2004)."""
    cells = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in cells:
            reflect_mask = (axis >> level & 1) * low_mask
            swap_mask = (cells[0] ^ axis) & (reflect_mask ^ low_mask)
            cells[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(cells.shape[1:], np.int64)
    parity = np.zeros_like(cells[0])
    for level in range(bits - 1, -1, -1):
        for axis in cells:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


def _to_scaled_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to avoid overflow without changing cosines."""
    matrix = (
        pc.list_flatten(column).to_numpy().astype(np.float64).reshape(len(column), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.cumsum(matrix * matrix, axis=1)[:, -1])


def _fit_curves(sample: np.ndarray, count: int, seed: int) -> CurveProjections:
    rng = np.random.default_rng(seed)
    unit_vectors = sample / _row_norms(sample)[:, None]
    directions = np.linalg.qr(
        rng.normal(size=(count, sample.shape[1], CURVE_DIMENSIONS))
    )[0]
    directions /= (unit_vectors @ directions).std(axis=1, keepdims=True) + 1e-6
    means = (unit_vectors @ directions).mean(axis=1, keepdims=True)
    return CurveProjections(
        directions,
        rng.uniform(-_SHIFT_DEVIATIONS, _SHIFT_DEVIATIONS, means.shape) - means,
    )


def _curve_ranks(
    points: DataFrame, n_points: int, curves: CurveProjections, scratch: Scratch
) -> DataFrame:
    """Return ``(point, curve, place)``, where ``place`` is the point's rank along the curve."""

    @arrow_udf("array<long>")
    def compute_keys(vectors: pa.Array) -> pa.Array:
        matrix = _to_scaled_matrix(vectors)
        coordinates = (
            matrix / _row_norms(matrix)[:, None]
        ) @ curves.directions + curves.shifts
        uniform_coords = (1 + np.tanh(coordinates * _LOGISTIC_TO_NORMAL / 2)) / 2
        cells = np.minimum(
            uniform_coords * 2**BITS_PER_DIMENSION, 2**BITS_PER_DIMENSION - 1
        ).astype(np.uint8)
        keys = hilbert_keys(cells.T, BITS_PER_DIMENSION)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    keyed = scratch.store(
        points.select(
            "point", posexplode_outer(compute_keys("vector")).alias("curve", "key")
        )
    )
    ranked = number_rows(keyed, ["curve", "key", "point"], scratch)
    return ranked.select("point", "curve", (col("number") % n_points).alias("place"))


def _find_top_k_pairs(
    queries: pa.Table, points: pa.Table, k: int, window: int | None = None
) -> pa.Table:
    """Return each query's top ``k`` points by exact cosine similarity, optionally only within ``window`` ranks."""
    point_vectors = _to_scaled_matrix(points["vector"])
    query_vectors = _to_scaled_matrix(queries["vector"])
    batches = []
    point_ids = points["point"].to_numpy()
    point_norms = _row_norms(point_vectors)
    query_norms = _row_norms(query_vectors)
    unit_vectors = (point_vectors / point_norms[:, None]).T
    for start in range(0, len(query_vectors), _QUERIES_AT_ONCE):
        chunk = slice(start, start + _QUERIES_AT_ONCE)
        approx_scores = query_vectors[chunk] / query_norms[chunk, None] @ unit_vectors
        if window is not None:
            approx_scores[
                np.abs(
                    queries["place"].to_numpy()[chunk, None]
                    - points["place"].to_numpy()
                )
                > window
            ] = -3
        effective_k = min(k, len(point_vectors))
        thresholds = np.maximum(
            np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k]
            - _ROUNDING_MARGIN,
            -2,
        )
        query_idx, point_idx = np.nonzero(approx_scores >= thresholds[:, None])
        query_idx += start
        # Sum in a fixed order so a pair scores identically in every block, which a matrix product does not guarantee.
        dot = sum(
            q[query_idx] * p[point_idx]
            for q, p in zip(query_vectors.T, point_vectors.T)
        )
        scores = dot / (query_norms[query_idx] * point_norms[point_idx])
        order = np.lexsort((point_ids[point_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        columns = [
            queries["point"].to_numpy()[query_idx[top_k]],
            point_ids[point_idx[top_k]],
            scores[top_k],
        ]
        batches.append(pa.record_batch(columns, ["query", "point", "score"]))
    return pa.Table.from_batches(batches)


def _keep_nearest(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(pairs, ["query"], [desc("score"), "point"], k).drop("rank")


def _calibrate_window(
    sample: pa.Table, points: DataFrame, ranks: DataFrame, k: int, recall: float
) -> int:
    """Return the smallest window that reaches the target ``recall`` at ``k`` on the sampled queries."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_pairs(sample, pa.table(batch), k + 1).to_batches()

    ground_truth = _keep_nearest(
        points.select("point", "vector").mapInArrow(brute_force_search, _PAIR_COLUMNS),
        k + 1,
    )
    pairs = points.sparkSession.createDataFrame(
        ground_truth.filter("query <> point").select("query", "point").toArrow()
    )
    endpoints = pairs.select(
        struct("query", "point").alias("pair"),
        explode(array("query", "point")).alias("point"),
    )
    gaps = (
        ranks.join(broadcast(endpoints), "point")
        .groupBy("pair", "curve")
        .agg(expr("max(place) - min(place) AS gap"))
    )
    min_gaps = sorted(
        row[1] for row in gaps.groupBy("pair").agg(F.min("gap")).collect()
    )
    return max([_NARROWEST_WINDOW, *min_gaps[: math.ceil(recall * len(min_gaps))]])


def _search_windows(
    points: DataFrame, ranks: DataFrame, n_points: int, window: int, k: int
) -> DataFrame:
    """Partition each curve into blocks by rank and search the blocks that overlap each query's window.

    If wide windows would assign too many queries to one block, they are hash-partitioned by the ``wave`` salt column.
    """
    block_size = min(max(window, _SMALLEST_BLOCK), _LARGEST_BLOCK)
    queries = points.filter("asked").select("point", "vector")
    n_salts = (2 * window + block_size) * queries.count() // (
        n_points * _LARGEST_BLOCK
    ) + 1
    n_partitions = task_count(points.sparkSession)
    block_keys = ["curve", "block", "wave"]
    point_blocks = ranks.join(points.select("point", "vector"), "point").withColumn(
        "block", expr(f"place div {block_size}")
    )
    point_blocks = point_blocks.withColumn(
        "wave", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    block_range_sql = f"sequence(greatest(place - {window}, 0) div {block_size}, least(place + {window}, {n_points - 1}) div {block_size})"
    query_blocks = ranks.join(queries, "point").withColumn(
        "block", explode(expr(block_range_sql))
    )
    query_blocks = query_blocks.toDF(*query_blocks.columns).withColumn(
        "wave", pmod(F.hash("point"), lit(n_salts))
    )

    def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries):
            return pa.schema(
                {"query": pa.int64(), "point": pa.int64(), "score": pa.float64()}
            ).empty_table()
        return _find_top_k_pairs(
            queries.combine_chunks(), candidates.combine_chunks(), k, window
        )

    query_blocks, point_blocks = (
        df.repartition(n_partitions, *block_keys).groupBy(*block_keys)
        for df in (query_blocks, point_blocks)
    )
    return _keep_nearest(
        query_blocks.cogroup(point_blocks)
        .applyInArrow(search_block, _PAIR_COLUMNS)
        .distinct(),
        k,
    )


def _filter_valid_embeddings(embeddings: DataFrame, is_query: Column) -> DataFrame:
    """Return ``(vec_id, vector, asked)`` per non-null id with a finite, non-zero vector of the most common dimension."""
    query_flag = coalesce(is_query, lit(False)).alias("asked")
    df = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector"), query_flag
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    df = df.filter(
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    most_common = (
        df.groupBy(size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    df = df.filter(size("vector") == (most_common["size"] if most_common else 0))
    return df.groupBy("vec_id").agg(
        F.min("vector").alias("vector"), F.max("asked").alias("asked")
    )


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 5,
    curves: int = CURVES,
    recall: float = RECALL,
    calibration_queries: int = CALIBRATION_QUERIES,
    seed: int = 0,
) -> SearchResult:
    """Find the approximate ``k`` nearest neighbours of each ``is_query`` row as ``(query_id, rank, vec_id, score)``.

    ``embeddings`` must have ``vec_id`` and ``embedding`` columns. All valid rows are indexed; the curves and the window
    for the target ``recall`` are fitted on a sample of ``calibration_queries`` rows. Scores are exact cosine
    similarities, with ties broken by ascending ``vec_id``. Self-matches are excluded.

    Rows are dropped if the id is null, or the vector is null, empty or zero, contains a null or non-finite value, or
    differs from the most common dimension. Duplicate ids keep the lexicographically smallest vector. Identical vectors
    are indexed and searched once for all their ids. A query with fewer than ``k`` candidates returns all of them.
    Extra columns are ignored.
    """
    spark = embeddings.sparkSession
    with Scratch(spark, "curve-search") as scratch:
        valid_df = scratch.store(_filter_valid_embeddings(embeddings, is_query))
        # Only the first k + 1 ids of a duplicated vector can be returned; the extra one allows for a self-match.
        by_vector = top_per_group(
            valid_df, ["vector", "asked"], ["vec_id"], k + 1
        ).groupBy("vector")
        agg_exprs = [
            F.min("vec_id").alias("point"),
            collect_list("vec_id").alias("ids"),
            F.max("asked").alias("asked"),
        ]
        points = scratch.store(by_vector.agg(*agg_exprs))
        n_points = points.count()
        if not n_points:
            return SearchResult(
                spark.createDataFrame(
                    [], "query_id long, rank int, vec_id long, score double"
                ),
                0,
            )
        sample = points.orderBy(desc("asked"), xxhash64("point", lit(seed))).limit(
            calibration_queries
        )
        sample = sample.select("point", "vector").toArrow().combine_chunks()
        ranks = _curve_ranks(
            points,
            n_points,
            _fit_curves(_to_scaled_matrix(sample["vector"]), curves, seed),
            scratch,
        )
        window = _calibrate_window(sample, points, ranks, k, recall)

        matches = _search_windows(points, ranks, n_points, window, k + 1).join(
            points.select("point", "ids"), "point"
        )
        neighbours = _keep_nearest(
            matches.select("query", explode("ids").alias("point"), "score"), k + 1
        )
        queries = valid_df.filter("asked").join(
            points.filter("asked").selectExpr("vector", "point AS query"), "vector"
        )
        pairs = queries.selectExpr("vec_id AS query_id", "query").join(
            scratch.store(neighbours), "query"
        )
        top_k = top_per_group(
            pairs.filter("query_id <> point"), ["query_id"], [desc("score"), "point"], k
        )
        return SearchResult(
            scratch.keep(
                top_k.selectExpr("query_id", "rank", "point AS vec_id", "score")
            ),
            window,
        )
