import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from citeloom.llm import curve_search, queries
from citeloom.llm.curve_search import hilbert_keys, find_nearest_neighbours
from tests.support import assert_same_rows, load

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(vectors, query_ids, k=5):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        query = np.array(vectors[query_id], float)
        scores = (
            (matrix * query).sum(axis=1)
            / np.sqrt((matrix * matrix).sum(axis=1))
            / np.sqrt(query @ query)
        )
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        )


def recall(neighbours_df, expected):
    scores = {(row.query_id, row.vec_id): row.score for row in neighbours_df.collect()}
    return np.mean(
        [
            abs(scores.get((query_id, vec_id), 9) - score) < 1e-12
            for query_id, _, vec_id, score in expected
        ]
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)), np.uint8)
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(keys)].astype(int), axis=0)).sum(axis=1) == 1
    ).all()


def test_sample_embeddings_meet_recall_target(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in load(sample_dir, "embeddings")
    }
    expected = exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    assert recall(queries.nearest_embeddings(spark, sample_dir), expected) >= 0.9


def test_meets_recall_target_when_window_exceeds_block_size(spark, monkeypatch):
    monkeypatch.setattr(curve_search, "_LARGEST_BLOCK", 50)
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(300, 16)).tolist()))
    result = find_nearest_neighbours(
        spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA), lit(True), curves=4
    )
    assert recall(result.neighbours, exact_neighbours(vectors, vectors)) >= 0.9


def test_clustered_vectors_use_narrow_window_and_unsampled_queries_meet_recall_target(
    spark,
):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(300, 32))[
        rng.integers(0, 300, 6000)
    ] + 0.3 * rng.normal(size=(6000, 32))
    vectors = dict(enumerate(embeddings.tolist()))
    result = find_nearest_neighbours(
        spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA),
        col("vec_id") % 4 == 0,
    )
    assert result.window <= 64
    assert (
        recall(result.neighbours, exact_neighbours(vectors, range(0, 6000, 4))) >= 0.9
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid = {
        **dict.fromkeys(range(10, 400), [1.0, 2.0]),
        1: [2.0, 4.0],
        2: [-1.0, 0.0],
        3: [0.0, 1.0],
        4: [3.0, 1.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid.items(),
        (3, [0.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, 500),
    ]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(
        dict.fromkeys(["vector", "asked", "rank"], lit("extra"))
    )
    assert_same_rows(
        find_nearest_neighbours(df, lit(True)).neighbours,
        list(exact_neighbours(valid, valid)),
    )


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(0, [1e200]), (1, [-1e-200])], VECTOR_SCHEMA)
    assert_same_rows(
        find_nearest_neighbours(df, col("vec_id") == 0).neighbours, [(0, 1, 1, -1.0)]
    )
    assert (
        find_nearest_neighbours(df.filter("vec_id = 0"), lit(True)).neighbours.collect()
        == []
    )
    assert find_nearest_neighbours(df.limit(0), lit(True)).neighbours.collect() == []
