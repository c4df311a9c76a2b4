from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import arrow_udf, col

from citeloom.functions.vectors import to_lists
from citeloom.operators import clustering, variance, vector_blocks
from citeloom.plans import clusters
from citeloom.plans.text import embed_with_stored_model, read_tokenizer, read_word_model
from citeloom.sources.files import create_inline_table
from citeloom.sources.tables import read_publications, read_table
from tests.awkward_tables import vector
from tests.support import assert_same_rows, load, physical_plan, rows


def load_usable_articles(data_dir):
    def is_valid_vector(values):
        return len(values) == 100 and np.isfinite(np.array(values, float)).all()

    articles = [
        article
        for article in load(data_dir, "article_vectors")
        if is_valid_vector(article["features"])
    ]
    return [article["_id"] for article in articles], np.array(
        [article["features"] for article in articles]
    )


def find_nearest_centres(points, centres):
    distances = ((points[:, None] - np.array(centres)) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def make_vectors_df(spark, values):
    return create_inline_table(
        spark, [(value,) for value in values], "features array<double>"
    )


def test_sweep_stores_converged_models_consistent_with_assignments(
    spark, data_dir, tmp_path
):
    ids, points = load_usable_articles(data_dir)
    articles_df = clusters.filter_finite_vectors(
        read_table(spark, data_dir, "article_vectors")
    )
    stored_rows = sorted(rows(clusters.store_clusters(articles_df, str(tmp_path))))
    predictions, costs = [], []
    for k in range(2, 20):
        _, cluster_ids, sizes, cluster_costs, centres = zip(
            *(row for row in stored_rows if row[0] == k)
        )
        labels, distances = find_nearest_centres(points, centres)
        assert cluster_ids == tuple(range(k))
        assert list(sizes) == np.bincount(labels, minlength=k).tolist()
        assert cluster_costs == pytest.approx(
            np.bincount(labels, distances, k), abs=1e-9
        )
        assert within_cluster_sum_of_squares(points, labels) >= 0.99 * distances.sum()
        predictions.append(labels.tolist())
        costs.append((k, distances.sum()))

    expected = list(zip(ids, *predictions))
    assert_same_rows(spark.read.parquet(str(tmp_path / "predictions")), expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "costs")).select("k", "cost"), costs
    )
    assert_same_rows(clusters.cluster_sweep(spark, data_dir), stored_rows)
    assert_same_rows(clusters.assign_clusters(spark, data_dir), expected)
    assert_same_rows(clusters.elbow_table(spark, data_dir).select("k", "cost"), costs)


def test_baseline_cost_is_comparable_to_mllib(spark, sample_dir):
    assignments = clusters.baseline_clusters(spark, sample_dir).collect()
    ids, points = load_usable_articles(sample_dir)
    cluster_by_id = {row["_id"]: row.cluster for row in assignments}
    cost = sum(row.squared_distance for row in assignments)
    assert len(assignments) == len(ids)
    assert cost == pytest.approx(
        within_cluster_sum_of_squares(
            points, np.array([cluster_by_id[article_id] for article_id in ids])
        ),
        rel=0.01,
    )

    features_df = read_table(spark, sample_dir, "article_vectors").select(
        array_to_vector(col("features")).alias("features")
    )
    assert cost <= 1.1 * KMeans(k=8, seed=444).fit(features_df).summary.trainingCost


def test_cluster_top_terms_are_most_frequent_title_terms(spark, data_dir):
    actual = sorted(rows(clusters.cluster_top_terms(spark, data_dir)))
    titles_df = read_tokenizer(spark, data_dir).tokenize(
        read_table(spark, data_dir, "article_vectors"), "title"
    )
    tokens_by_id, (ids, points) = dict(
        rows(titles_df.select("_id", "tokens"))
    ), load_usable_articles(data_dir)
    labels, _ = find_nearest_centres(points, [row[2] for row in actual])
    assert len(actual) == 8
    for cluster, size, _, terms in actual:
        counts = Counter(
            token
            for article_id, label in zip(ids, labels)
            if label == cluster
            for token in tokens_by_id[article_id]
        )
        assert size == (labels == cluster).sum()
        assert terms == sorted(counts, key=lambda term: (-counts[term], term))[:10]


def test_centre_count_is_capped_at_distinct_vector_count(spark):
    vectors_df = make_vectors_df(spark, [vector(1)] * 5000 + [vector(2), vector()])
    models = clustering.kmeans_sweep(vectors_df, [2, 5])
    assert len(models[2].centres) == 2
    assert sorted(models[5].sizes) == [1, 1, 5000]
    assert models[5].costs.sum() == pytest.approx(0, abs=1e-9)


def test_models_are_independent_of_partitioning_and_partial_sum_merging(
    spark, tiny_dir, monkeypatch
):
    articles_df = read_table(spark, tiny_dir, "article_vectors")
    single_partition_model = clustering.kmeans_sweep(articles_df.coalesce(1), [4])[4]
    monkeypatch.setattr(vector_blocks, "SUMS_PER_TASK", 2)
    assert np.allclose(
        clustering.kmeans_sweep(articles_df.repartition(7), [4])[4].centres,
        single_partition_model.centres,
    )


def test_elbow_table_computes_cost_reduction_and_chord_gap(spark):
    costs_df = create_inline_table(
        spark,
        [(2, 100.0), (3, 30.0), (3, 10.0), (4, 45.0), (5, 10.0)],
        "k int, cost double",
    )
    expected = [
        (2, 100.0, None, 0.0),
        (3, 40.0, 60.0, 30.0),
        (4, 45.0, -5.0, -5.0),
        (5, 10.0, 35.0, 0.0),
    ]
    assert_same_rows(clustering.elbow_table(costs_df), expected)


def test_explained_variance_matches_numpy(spark, data_dir):
    eigenvalues = np.linalg.eigvalsh(np.cov(load_usable_articles(data_dir)[1].T))[::-1]
    variance_ratios = eigenvalues / eigenvalues.sum()
    assert_same_rows(
        clusters.pca_variance(spark, data_dir),
        list(zip(range(1, 101), variance_ratios, variance_ratios.cumsum())),
    )


def test_explained_variance_is_invariant_to_large_shift(spark):
    points = [(0.1, 0.0), (0.7, 0.2), (0.3, 0.9), (0.0, 0.4)]
    original_df, shifted_df = (
        make_vectors_df(spark, [vector(x + shift, y) for x, y in points])
        for shift in (0, 1e6)
    )
    assert_same_rows(
        variance.pca_variance(shifted_df), variance.pca_variance(original_df)
    )


@pytest.mark.parametrize("copies", [0, 1, 7])
def test_identical_vectors_have_no_principal_components(spark, copies):
    assert variance.pca_variance(
        make_vectors_df(spark, [vector(0.1, 0.7)] * copies)
    ).isEmpty()


def test_kmeans_finds_small_outlier_clusters(spark):
    points = np.random.default_rng(0).normal(0, 0.1, (30_000, 100))
    noise_cost = (points**2).sum()
    for axis in range(7):
        points[4 * axis : 4 * axis + 4, axis] += 300
    vectors_df = spark.createDataFrame(
        pa.table({"features": to_lists(points)})
    ).repartition(3)
    assert clustering.kmeans_sweep(vectors_df, [8])[8].costs.sum() <= 1.01 * noise_cost


def test_new_publications_are_assigned_to_nearest_saved_centre(spark, data_dir):
    assignments = clusters.assign_new_articles(spark, data_dir).collect()
    centres = np.array(
        [
            centre
            for _, centre in sorted(
                {(row.cluster, tuple(row.centre)) for row in assignments}
            )
        ]
    )
    expected = []
    for row in embed_with_stored_model(spark, data_dir).collect():
        distances = ((centres - row.features) ** 2).sum(axis=1)
        expected.append((row["_id"], int(distances.argmin()), float(distances.min())))
    empty_cluster_rows = [
        (None, cluster, None)
        for cluster in set(range(8)) - {row[1] for row in expected}
    ]
    assert_same_rows(
        [(row["_id"], row.cluster, row.squared_distance) for row in assignments],
        expected + empty_cluster_rows,
    )


def test_cluster_assignment_uses_at_most_two_python_workers_per_core(
    spark, awkward_dir, monkeypatch
):
    plans, original_sink = [], clusters.sink_parquet

    def record_plan_and_write(df, path):
        plans.append(physical_plan(df))
        return original_sink(df, path)

    monkeypatch.setattr(clusters, "sink_parquet", record_plan_and_write)
    clusters.assign_new_articles(spark, awkward_dir)
    assert [plan.count("ArrowEvalPython") for plan in plans] == [2]


def test_texts_are_tokenized_in_bounded_batches(spark, awkward_dir):
    def get_batch_sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array([len(batch)] * len(batch), pa.int64()) for batch in batches)

    texts_df = spark.range(5_000, numPartitions=1).selectExpr(
        "id", "repeat('graphs ', id % 7) AS text"
    )
    tokenized_df = read_tokenizer(spark, awkward_dir).tokenize(texts_df, "text")
    assert max(
        rows(tokenized_df.select(arrow_udf(get_batch_sizes, "long")("tokens")))
    ) == (1_024,)
    assert rows(tokenized_df.select("id", "tokens")) == [
        (row_id, ["graph"] * (row_id % 7)) for row_id in range(5_000)
    ]


def test_cluster_assignment_supports_saved_mllib_model(spark, tiny_dir, tmp_path):
    embedded_df = embed_with_stored_model(spark, tiny_dir).withColumn(
        "features", array_to_vector(col("features"))
    )
    model = KMeans(k=3, seed=1, maxIter=2, initMode="random").fit(embedded_df)
    model.save(f"{tmp_path}/model")
    text_models = read_tokenizer(spark, tiny_dir), read_word_model(spark, tiny_dir)
    publications_df = read_publications(spark, tiny_dir)
    assigned_df = clusters.assign_publications_to_clusters(
        publications_df, *text_models, f"{tmp_path}/model", f"{tmp_path}/out"
    )
    assert_same_rows(
        assigned_df.select("_id", "cluster"),
        model.transform(embedded_df).select("_id", "prediction"),
    )
