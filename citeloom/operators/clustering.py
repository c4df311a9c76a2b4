"""Euclidean k-means for many values of k at once.

MLlib fits one k at a time, so a sweep over 18 values would scan the data about 400 times. Here all models share each
Lloyd iteration: a task multiplies its vectors by the centres of all models and returns only per-centre sums. All models
are also initialized from a single k-means|| sample (Bahmani et al., 2012) of the full dataset.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lag, struct, try_divide, zeroifnull

from citeloom.functions.numbers import deterministic_uniform
from citeloom.functions.vectors import DIMENSIONS, to_lists, to_matrix, to_packed
from citeloom.operators.scaling import collect_bounded, with_computed
from citeloom.operators.vector_blocks import pack_vectors, sum_over_blocks
from citeloom.sources import paths
from citeloom.sources.files import create_inline_table, sink_parquet
from citeloom.workspace import cached

SEED = 444
DEFAULT_K_VALUES = range(2, 20)
BASELINE_K = 8
TOLERANCE = 5e-4
SAMPLING_ROUNDS = 4
CANDIDATES_PER_ROUND = 128
MAX_STORED_CENTRES = 100_000
_INIT_LLOYD_STEPS = 6
_NUM_INITS = 3
_MAX_DISTANCES_PER_BATCH = 1 << 23
_MODEL_SCHEMA = "k int, cluster int, size long, cost double, centre array<double>"


@dataclass(frozen=True)
class Clustering:
    """A k-means model: each cluster's centre, row count and within-cluster sum of squared distances."""

    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray


def find_nearest_centres(
    points: np.ndarray, models: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centre's index and squared distance for each model (row) and point (column)."""
    centres = np.concatenate(models)
    origin = centres.mean(axis=0)
    points = points - origin
    centres = centres - origin
    partial_distances = (-2 * centres) @ points.T + (centres**2).sum(axis=1)[:, None]
    per_model = np.split(
        partial_distances, np.cumsum([len(model) for model in models])[:-1]
    )
    distances = np.array([dists.min(axis=0) for dists in per_model]) + np.einsum(
        "ij,ij->i", points, points
    )
    return np.array(
        [dists.argmin(axis=0) for dists in per_model], np.int32
    ), np.maximum(distances, 0)


def _centre_sums(points: np.ndarray, models: list[np.ndarray]) -> np.ndarray:
    """Return one row per centre across all models with the count, cost and vector sum of its assigned points."""
    sums = []
    for centres, nearest, distances in zip(
        models, *find_nearest_centres(points, models)
    ):
        members = (nearest == np.arange(len(centres))[:, None]).astype(np.float64)
        sums.append(
            np.column_stack(
                [members.sum(axis=1), members @ distances, members @ points]
            )
        )
    return np.concatenate(sums)


def _block_sums(models: Broadcast, block: np.ndarray) -> np.ndarray:
    points = block.reshape(-1, models.value[0].shape[1])
    batch_size = max(1, _MAX_DISTANCES_PER_BATCH // sum(map(len, models.value)))
    return sum(
        _centre_sums(points[i : i + batch_size], models.value)
        for i in range(0, len(points), batch_size)
    )


def sample_vectors(
    vectors: DataFrame, size: int, seed: int, dimensions: int
) -> np.ndarray:
    """Sample up to ``size`` distinct ``features`` by hash, so the result is independent of partitioning."""
    uniform = deterministic_uniform(col("features"), "vectors", seed)
    fraction = 2 * size / max(vectors.count(), 1)
    while True:
        sample = (
            vectors.filter(uniform < fraction)
            .select("features")
            .distinct()
            .orderBy(uniform)
            .limit(size)
            .toArrow()
        )
        if len(sample) == size or fraction >= 1:
            return to_matrix(sample["features"], dimensions)
        fraction *= 16


def _sample_by_distance(
    blocks: DataFrame, centres: np.ndarray, size: int, seed: Sequence[int]
) -> np.ndarray:
    """Sample up to ``size`` distinct vectors across all blocks, weighted by squared distance to the nearest centre.

    Uses weighted reservoir sampling: each vector gets an exponential key from its hash, and the smallest keys are kept.
    """
    dimensions = centres.shape[1]
    hash_coeffs = (
        np.random.default_rng(seed).integers(
            2**64, size=2 * dimensions + 1, dtype=np.uint64
        )
        | 1
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reservoir = centres[:0]
        reservoir_keys = np.empty(0)
        for block in (block for batch in batches for block in batch["block"]):
            points = np.frombuffer(block.as_buffer()).reshape(-1, dimensions)
            hashes = points.view(np.uint32) @ hash_coeffs[1:] + hash_coeffs[0]
            uniform = ((hashes ^ hashes >> 32) * hash_coeffs[0] >> 11) / 2**53
            distances = (
                find_nearest_centres(points, [centres])[1][0] if len(centres) else 1
            )
            keys = np.append(
                reservoir_keys, -np.log1p(-uniform) / np.maximum(distances, 1e-300)
            )
            reservoir_keys, indices = (
                values[:size] for values in np.unique(keys, return_index=True)
            )
            reservoir = np.concatenate([reservoir, points])[indices]
        yield pa.record_batch(
            {"wait": reservoir_keys, "features": to_packed(reservoir)}
        )

    sample = (
        blocks.mapInArrow(sample_partition, "wait double, features binary")
        .distinct()
        .orderBy("wait")
        .limit(size)
    )
    return to_matrix(sample.toArrow()["features"], dimensions)


def _sample_weighted_candidates(
    blocks: DataFrame, per_round: int, seed: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample k-means|| candidates and return the mean and count of the rows assigned to each."""
    candidates = np.empty((0, dimensions))
    for i in range(SAMPLING_ROUNDS):
        candidates = np.unique(
            [
                *candidates,
                *_sample_by_distance(blocks, candidates, per_round, [seed, i]),
            ],
            axis=0,
        )
        if not len(candidates):
            return candidates, np.empty(0)
    sums = _aggregate_centre_sums(blocks, [candidates])
    return _update_centres(candidates, sums), np.maximum(sums[:, 0], 1)


def _init_centres(
    points: np.ndarray, sizes: np.ndarray, k: int, seed: Sequence[int]
) -> tuple[float, np.ndarray]:
    """Run greedy k-means++ and a few Lloyd iterations on points weighted by ``sizes``; return the cost and centres."""
    rng = np.random.default_rng(seed)
    centred = points - points.mean(axis=0)
    norms = (centred**2).sum(axis=1)
    centre_indices = []
    distances = np.full(len(points), np.inf)
    weights = sizes
    while len(centre_indices) < min(k, len(points)):
        trials = rng.choice(len(points), 2 + k.bit_length(), p=weights / weights.sum())
        trial_distances = np.minimum(
            distances, norms[trials, None] + norms - 2 * centred[trials] @ centred.T
        )
        best_trial = (trial_distances @ sizes).argmin()
        centre_indices.append(trials[best_trial])
        distances = trial_distances[best_trial]
        weights = sizes * np.maximum(distances, np.finfo(np.float64).tiny)
        weights[centre_indices] = 0
    centres = points[centre_indices]
    for _ in range(_INIT_LLOYD_STEPS):
        (nearest,), (distances,) = find_nearest_centres(points, [centres])
        members = sizes * (nearest == np.arange(len(centres))[:, None])
        centres = _update_centres(
            centres,
            np.column_stack(
                [members.sum(axis=1), members @ distances, members @ points]
            ),
        )
    return sizes @ distances, centres


def _update_centres(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    sizes = sums[:, :1]
    return np.where(sizes > 0, sums[:, 2:] / np.maximum(sizes, 1), centres)


def _aggregate_centre_sums(blocks: DataFrame, models: list[np.ndarray]) -> np.ndarray:
    broadcast_models = blocks.sparkSession.sparkContext.broadcast(models)
    sums = sum_over_blocks(blocks, partial(_block_sums, broadcast_models)).reshape(
        -1, models[0].shape[1] + 2
    )
    broadcast_models.destroy()
    return sums


def refine_centres(
    blocks: DataFrame,
    initial_centres: Mapping[int, np.ndarray],
    tolerance: float = TOLERANCE,
) -> dict[int, Clustering]:
    """Run Lloyd's algorithm over packed vectors from each set of initial centres until convergence.

    A model has converged when updating its centres would reduce its cost by less than the relative ``tolerance``.
    """
    active, models = dict(initial_centres), {}
    while active:
        sums = _aggregate_centre_sums(blocks, list(active.values()))
        for k, centres in list(active.items()):
            agg = sums[: len(centres)]
            sums = sums[len(centres) :]
            model, active[k] = Clustering(
                centres, agg[:, 0].astype(np.int64), agg[:, 1]
            ), _update_centres(centres, agg)
            has_plateaued = (
                k in models and not model.costs.sum() < models[k].costs.sum()
            )
            models[k], cost_reduction = model, model.sizes @ (
                (active[k] - centres) ** 2
            ).sum(axis=1)
            if cost_reduction <= tolerance * model.costs.sum() or has_plateaued:
                del active[k]
    return models


def kmeans_sweep(
    vectors: DataFrame,
    ks: Sequence[int] = DEFAULT_K_VALUES,
    seed: int = SEED,
    dimensions: int = DIMENSIONS,
) -> dict[int, Clustering]:
    """Fit one model per k on all rows with finite ``features``. Empty input returns no models.

    Each model has k centres unless there are fewer than k distinct vectors.
    """
    with cached(pack_vectors(vectors, dimensions)) as blocks:
        points, sizes = _sample_weighted_candidates(
            blocks, max(CANDIDATES_PER_ROUND, 2 * max(ks)), seed, dimensions
        )
        if not len(points):
            return {}
        init_runs = {
            k: [
                _init_centres(points, sizes, k, [seed, k, i]) for i in range(_NUM_INITS)
            ]
            for k in ks
        }
        return refine_centres(
            blocks,
            {k: min(runs, key=lambda run: run[0])[1] for k, runs in init_runs.items()},
        )


def centre_table(spark: SparkSession, models: Mapping[int, Clustering]) -> DataFrame:
    """Return one row per model and centre with ``k``, ``cluster``, ``size``, ``cost`` and ``centre``."""
    rows = [
        (k, cluster, *values)
        for k, model in models.items()
        for cluster, values in enumerate(
            zip(model.sizes.tolist(), model.costs.tolist(), model.centres.tolist())
        )
    ]
    return create_inline_table(spark, rows, _MODEL_SCHEMA)


def save_models(
    spark: SparkSession, models: Mapping[int, Clustering], path: str
) -> DataFrame:
    """Overwrite ``path`` with the models as Parquet partitioned by ``k``, and return the saved centre table."""
    centres = centre_table(spark, models)
    return sink_parquet(centres, path, partition_by=["k"]).select(*centres.columns)


def load_models(spark: SparkSession, path: str) -> dict[int, Clustering]:
    """Load models written by :func:`save_models`, or a saved MLlib model, whose sizes and costs default to zero."""
    if paths.exists(spark, f"{path}/metadata"):
        model = KMeansModel.load(path)
        centres = np.array(model.clusterCenters())
        return {
            model.getK(): Clustering(
                centres, np.zeros(len(centres), np.int64), np.zeros(len(centres))
            )
        }
    rows = collect_bounded(
        spark.read.schema(_MODEL_SCHEMA).parquet(path),
        MAX_STORED_CENTRES,
        "cluster centres",
    )
    models = {}
    for k, model_rows in groupby(
        sorted(rows, key=lambda row: (row.k, row.cluster)), key=lambda row: row.k
    ):
        models[k] = Clustering(
            *map(
                np.array, zip(*((row.centre, row.size, row.cost) for row in model_rows))
            )
        )
    return models


def assign_clusters(
    vectors: DataFrame,
    models: Mapping[int, Clustering],
    ks: Sequence[int] | None = None,
) -> DataFrame:
    """Add ``prediction_k<k>``, the nearest centre's index, for each model (or only ``ks``) in a single scan."""
    ks = list(models if ks is None else ks)

    def predict(features: pa.Array) -> pa.Array:
        centres = [models[k].centres for k in ks]
        return to_lists(
            find_nearest_centres(to_matrix(features, centres[0].shape[1]), centres)[0].T
        )

    predictions = with_computed(
        vectors, "_clusters", arrow_udf(predict, "array<int>")("features")
    )
    columns = {f"prediction_k{k}": col("_clusters")[i] for i, k in enumerate(ks)}
    return predictions.withColumns(columns).drop("_clusters")


def with_cluster(
    vectors: DataFrame, models: Mapping[int, Clustering], k: int
) -> DataFrame:
    """Add ``cluster``, the nearest centre of the model for ``k``, and the ``squared_distance`` to it."""

    def assign_cluster(features: pa.Array) -> pa.Array:
        centres = models[k].centres
        points = to_matrix(features, centres.shape[1])
        nearest = find_nearest_centres(points, [centres])[0][0]
        distances = ((points - centres[nearest]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(nearest), pa.array(distances)], ["cluster", "squared_distance"]
        )

    assignment = arrow_udf(
        assign_cluster, "struct<cluster int, squared_distance double>"
    )("features")
    return with_computed(vectors, "_placement", assignment).select(
        *vectors.columns, "_placement.*"
    )


def elbow_table(costs: DataFrame) -> DataFrame:
    """Return each ``k``'s total ``cost``, ``cost_drop`` from the previous k and ``chord_gap``.

    ``chord_gap`` is the vertical distance below the line joining the endpoints of the cost curve.
    """
    k, cost = col("k"), col("cost")
    by_k = Window.orderBy(k)
    full_window = by_k.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first, last = (
        agg_func(struct(k, cost)).over(full_window) for agg_func in (F.first, F.last)
    )
    fraction = zeroifnull(try_divide(k - first["k"], last["k"] - first["k"]))
    chord = first["cost"] * (1 - fraction) + last["cost"] * fraction
    totals = costs.groupBy(k).agg(F.sum(cost).alias("cost"))
    return totals.select(
        k,
        cost,
        (lag(cost).over(by_k) - cost).alias("cost_drop"),
        (chord - cost).alias("chord_gap"),
    )
