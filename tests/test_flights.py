import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql.functions import col, spark_partition_id

from citeloom.operators import classification, encoding, sampling
from citeloom.operators.flights import ALL_FEATURES, ROUTE_FEATURES
from citeloom.plans import flight_models, flights, streams
from citeloom.sources.files import create_inline_table
from citeloom.sources.schemas import FLIGHT_COLUMNS
from citeloom.sources.tables import read_table
from citeloom.streaming.files import Landing, redeliver
from citeloom.streaming.flights import (
    read_scores,
    read_malformed_lines,
    score_lines,
    start_scoring,
)
from tests.support import assert_same_rows, column, rows


def is_within_binomial_tolerance(drawn, n, p):
    return abs(drawn - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + (p < 1)


def auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    positives = np.array(labels) == 1
    return (ranks[positives].mean() - (positives.sum() + 1) / 2) / (~positives).sum()


@pytest.mark.parametrize(
    ("query", "target"),
    [
        (flights.stratified_sample, lambda sizes: sum(sizes) // 2),
        (flights.balanced_sample, min),
    ],
)
def test_samples_have_their_expected_sizes_and_repeat(spark, data_dir, query, target):
    population = set(
        rows(
            flights.read_labelled_flights(spark, data_dir).select("flight_id", "label")
        )
    )
    sizes = Counter(label for _, label in population)
    sample = rows(query(spark, data_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= population
    for label, drawn in Counter(label for _, label in sample).items():
        assert is_within_binomial_tolerance(
            drawn, sizes[label], min(1, target(sizes.values()) / sizes[label])
        )
    assert_same_rows(query(spark, data_dir), sample)


def test_the_split_is_complete_and_independent_of_partitioning_and_sampling(
    spark, sample_dir
):
    labelled = flights.read_labelled_flights(spark, sample_dir)
    sides = dict(
        rows(flights.train_test_split(spark, sample_dir).select("flight_id", "split"))
    )
    train, test = sampling.train_test_split(labelled.repartition(5), key="flight_id")
    assert sides == dict.fromkeys(column(train, "flight_id"), "train") | dict.fromkeys(
        column(test, "flight_id"), "test"
    )
    assert train.count() + test.count() == len(sides) == labelled.count()
    for ids in (
        list(sides),
        column(flights.balanced_sample(spark, sample_dir), "flight_id"),
    ):
        assert is_within_binomial_tolerance(
            sum(sides[key] == "train" for key in ids), len(ids), 0.7
        )


def test_the_encoding_equals_mllibs_indexer_encoder_and_assembler(spark, awkward_dir):
    labelled = flights.read_labelled_flights(spark, awkward_dir)
    indexes, blocks = (
        [f"{name}_{suffix}" for name in ALL_FEATURES] for suffix in ("index", "block")
    )
    stages = [
        StringIndexer(inputCols=ALL_FEATURES, outputCols=indexes),
        OneHotEncoder(inputCols=indexes, outputCols=blocks),
    ]
    expected = encoding.assemble_features(
        Pipeline(stages=stages).fit(labelled).transform(labelled), blocks
    )
    found = encoding.one_hot(labelled, ALL_FEATURES)
    assert dict(rows(found.select("flight_id", "features"))) == dict(
        rows(expected.select("flight_id", "features"))
    )


def test_any_text_can_be_a_category_and_unseen_ones_are_dropped(spark):
    def layout(model, values):
        encoded = model.transform(
            create_inline_table(spark, values, "a string, b string")
        )
        return [
            (row.a, len(row.features), np.flatnonzero(row.features.toArray()).tolist())
            for row in encoded.collect()
        ]

    seen = [(text, "same") for text in ("", "", "it's \\ ${x} __THIS__", "é")]
    table = create_inline_table(spark, seen, "a string, b string")
    values = [*seen[1:], ("new", "same"), ("", "other"), (None, "same")]
    assert layout(encoding.fit_encoding(table, ["a", "b"]), values) == [
        ("", 2, [0]),
        (seen[2][0], 2, [1]),
        ("é", 2, []),
    ]
    assert layout(encoding.fit_encoding(table, ["b"]), seen[:1]) == [("", 0, [])]


@pytest.mark.parametrize("kind", list(classification.CLASSIFIERS))
def test_classifiers_rank_held_out_flights(spark, sample_dir, kind):
    routes = (
        flights.read_labelled_flights(spark, sample_dir)
        .select("flight_id", *ROUTE_FEATURES)
        .toPandas()
    )
    scored = (
        getattr(flight_models, f"predict_{kind}")(spark, sample_dir)
        .toPandas()
        .merge(routes)
    )
    train, test = (scored[scored.split == side] for side in ("train", "test"))

    known = np.all([routes[name].isin(train[name]) for name in ROUTE_FEATURES], axis=0)
    assert sorted(scored.flight_id) == sorted(routes.flight_id[known])
    assert (scored.prediction == (scored.probability > 0.5)).all()
    assert scored.groupby(list(ROUTE_FEATURES)).probability.nunique().max() == 1
    assert ((train.probability - train.label) ** 2).mean() < train.label.var(ddof=0)
    by_origin = test.origin.map(train.groupby("origin").label.mean())
    assert auc(test.probability, test.label) >= auc(by_origin, test.label) - 0.1

    if kind == "decision_tree":
        leaves = train.groupby("probability").label.mean()
        assert 1 < len(leaves) <= 32 and np.allclose(leaves.index, leaves)
    if kind == "logistic_regression":
        for name in ROUTE_FEATURES:
            errors = (
                (train.probability - train.label)
                .groupby(train[name])
                .agg(["mean", "size"])
            )
            assert errors["mean"][errors["size"] >= 100].abs().max() < 0.005


def test_logistic_regression_copes_with_categories_that_separate_the_labels(
    spark, tiny_dir
):
    train = (
        flight_models.predict_logistic_regression(spark, tiny_dir)
        .where("split = 'train'")
        .toPandas()
    )
    assert train.probability.mean() == pytest.approx(train.label.mean(), abs=0.002)
    assert ((train.probability - train.label) ** 2).mean() < train.label.var(ddof=0)


def fit_and_score_counts(spark, routes, kind):
    """Fit a classifier to ``(carrier, origin, flights, cancelled)`` and score the same counts."""
    counts = [
        (*route, label, n)
        for *route, total, ones in routes
        for label, n in enumerate((total - ones, ones))
    ]
    tally = create_inline_table(
        spark, counts, "op_carrier string, origin string, label int, weight long"
    )
    one_hot = encoding.fit_encoding(tally, ["op_carrier", "origin"], "weight")
    model = classification.fit_classifiers(tally, one_hot, [kind])[kind]
    return classification.score(tally, model).toPandas()


def test_a_small_carrier_gets_its_rate_although_large_ones_nearly_separate_the_labels(
    spark,
):
    routes = [
        ("flies", "X", 500_000, 5),
        ("grounded", "X", 500_000, 499_995),
        ("small", "X", 100, 90),
    ]
    scored = fit_and_score_counts(spark, routes, "logistic_regression")
    assert scored.probability[scored.op_carrier == "small"].to_numpy() == pytest.approx(
        0.9, abs=0.02
    )


def test_the_forest_resamples_flights_and_not_whole_routes(spark):
    draw = np.random.default_rng(0)
    routes = [
        (
            f"C{n % 5}",
            f"O{n // 5}",
            10_000,
            int(draw.binomial(10_000, 0.02 + 0.01 * (n % 5))),
        )
        for n in range(75)
    ]
    scored = fit_and_score_counts(spark, routes, "random_forest")
    rate = np.average(scored.label, weights=scored.weight)
    assert np.average(scored.probability, weights=scored.weight) == pytest.approx(
        rate, abs=0.002
    )
    assert np.average(
        (scored.probability - scored.label) ** 2, weights=scored.weight
    ) < rate * (1 - rate)


def test_all_classifiers_are_compared_on_the_same_flights(spark, awkward_dir):
    results = {
        row.model: row
        for row in flight_models.compare_classifiers(spark, awkward_dir).collect()
    }
    majority = results.pop("majority")
    assert (majority.true_positives, majority.false_positives, majority.auc) == (
        0,
        0,
        0.5,
    )
    assert set(results) == set(classification.CLASSIFIERS)
    for row in results.values():
        assert row.test_rows == sum(row[2:6]) == majority.test_rows
        assert row.true_positives + row.false_negatives == majority.false_negatives
        assert row.accuracy == (row.true_positives + row.true_negatives) / row.test_rows
        assert row.auc > 0.7

    test = (
        flight_models.predict_decision_tree(spark, awkward_dir)
        .where("split = 'test'")
        .toPandas()
    )
    assert results["decision_tree"].auc == pytest.approx(
        auc(test.probability, test.label)
    )


def test_models_trained_from_csv_files_measure_the_same_in_a_later_run(
    spark, sample_dir, tmp_path, monkeypatch
):
    table = read_table(spark, sample_dir, "flights")
    folder = str(tmp_path / "models")
    table.drop("flight_id").toDF(*map(str.upper, table.columns[1:])).write.options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(str(tmp_path / "csv"))
    trained = flight_models.train_models(
        flight_models.scan_flight_files(spark, str(tmp_path / "csv")), folder
    ).collect()

    for kind in classification.CLASSIFIERS:
        monkeypatch.setitem(classification.CLASSIFIERS, kind, None)
    again = flight_models.scan_flight_files(spark, str(tmp_path / "csv")).repartition(3)
    measured = flight_models.evaluate_models(again, folder).collect()

    assert [(r.model, r.test_rows, r.accuracy, 0) for r in trained] == [
        (r.model, r.test_rows, r.accuracy, r.changed) for r in measured
    ]
    assert all(row.accuracy > 0.98 for row in trained if row.model != "random_forest")
    sampled = sum(
        row.flight_count * row.fraction
        for row in flights.class_fractions(spark, sample_dir).collect()
    )
    assert abs(trained[0].train_rows - 0.7 * sampled) <= 5 * math.sqrt(0.7 * sampled)
    assert_same_rows(
        spark.read.parquet(f"{folder}/reports/top_carriers"),
        flights.top_carriers(spark, sample_dir),
    )

    stored = spark.read.parquet(f"{folder}/predictions/decision_tree")
    opposite = spark.createDataFrame(
        stored.withColumn("prediction", 1 - col("prediction")).toArrow()
    )
    opposite.write.parquet(f"{folder}/predictions/decision_tree", mode="overwrite")
    changed = dict(
        rows(
            flight_models.evaluate_models(again, folder)
            .where("changed > 0")
            .select("model", "changed")
        )
    )
    assert changed == {"decision_tree": trained[0].test_rows}


def test_a_resumed_stream_scores_each_line_once_and_like_a_batch(
    spark, awkward_dir, tmp_path
):
    model = str(tmp_path / "model")
    landing = tmp_path / "landing"
    history = flights.read_labelled_flights(spark, awkward_dir)
    classification.save_model(
        classification.fit_classifier(history, ROUTE_FEATURES, "logistic_regression"),
        model,
    )
    lines = read_table(spark, awkward_dir, "flight_lines")
    # Cut on purpose.
    landing.mkdir()
    (landing / "cut.json").write_text('{"line_id": 99, "line_te')
    for number, part in enumerate(
        [lines.where("line_id < 9"), lines.where("line_id >= 9")]
    ):
        redeliver(part, str(landing / str(number)), col("file_name"), 1)
        start_scoring(
            spark, Landing(str(landing), files_per_batch=1), model, str(tmp_path)
        ).awaitTermination()

    expected = score_lines(lines, model)
    assert sorted(column(expected, "line_id")) == [3, 6, 9, 18, 21, 30, 36]
    assert_same_rows(read_scores(spark, str(tmp_path)), expected)
    assert column(read_malformed_lines(spark, str(tmp_path)), "raw_line") == [
        '{"line_id": 99, "line_te'
    ]


def test_streamed_probabilities_are_those_of_a_converged_fit(spark, sample_dir):
    history = flights.read_labelled_flights(spark, sample_dir).toPandas()
    scored = streams.stream_flight_scoring(spark, sample_dir).toPandas()
    design = pd.get_dummies(
        pd.concat([history, scored])[list(ROUTE_FEATURES)]
    ).to_numpy(float)
    known = design[: len(history)]
    weights = np.zeros(design.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-known @ weights))
        curvature = known.T @ (known * (p * (1 - p))[:, None]) + 1e-8 * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(curvature, known.T @ (history.label - p))
    assert (
        np.abs(
            scored.probability - 1 / (1 + np.exp(-design[len(history) :] @ weights))
        ).mean()
        < 0.002
    )


@pytest.fixture(scope="module")
def many_routes_dir(spark, tmp_path_factory):
    """2,000 made-up flights on 300 routes."""
    folder = tmp_path_factory.mktemp("routes")
    cancelled = "pmod(hash(id), 12) < id % 10"
    values = dict.fromkeys(FLIGHT_COLUMNS, "1") | {
        "op_carrier": "id % 3",
        "origin": "id % 10",
        "dest": "id div 10 % 10",
        "cancelled": f"int({cancelled})",
        "cancellation_code": f"if({cancelled}, 'A', NULL)",
    }
    columns = [f"string({value}) AS {name}" for name, value in values.items()]
    table = spark.range(2_000, numPartitions=1).selectExpr("id AS flight_id", *columns)
    table.write.parquet(f"{folder}/flights.parquet")
    return str(folder)


@pytest.fixture
def largest_task(monkeypatch):
    """Leaves a task room for under 250 of those rows, and notes the most that each kind of tree gets in one."""
    largest = {}

    def watch(estimator):
        fit = estimator.fit

        def counting(self, table):
            largest[estimator.__name__] = max(
                column(table.groupBy(spark_partition_id()).count(), "count")
            )
            return fit(self, table)

        monkeypatch.setattr(estimator, "fit", counting)

    monkeypatch.setattr(classification, "BYTES_PER_TREE_TASK", 60_000, raising=False)
    watch(classification.RandomForestRegressor)
    watch(classification.GBTClassifier)
    return largest


def test_the_compared_forest_is_grown_in_tasks_of_bounded_size(
    spark, many_routes_dir, largest_task
):
    areas = dict(
        rows(
            flight_models.compare_classifiers(spark, many_routes_dir).select(
                "model", "auc"
            )
        )
    )
    assert largest_task["RandomForestRegressor"] < 250 and areas["random_forest"] > 0.7


def test_a_forest_grown_in_tasks_of_bounded_size_scores_every_flight(
    spark, many_routes_dir, largest_task
):
    scored = flight_models.predict_random_forest(spark, many_routes_dir).toPandas()
    assert largest_task["RandomForestRegressor"] < 250
    assert len(scored) == 2_000 and auc(scored.probability, scored.label) > 0.7


def test_a_forest_grown_in_tasks_of_bounded_size_predicts_the_same_when_loaded(
    spark, many_routes_dir, largest_task
):
    assert (
        column(flight_models.flight_model_evaluation(spark, many_routes_dir), "changed")
        == [0] * 4
    )
    assert largest_task["RandomForestRegressor"] < 250


def test_the_training_job_grows_its_forest_in_tasks_of_bounded_size(
    spark, many_routes_dir, largest_task
):
    assert (
        min(
            column(
                flight_models.flight_model_training(spark, many_routes_dir), "accuracy"
            )
        )
        > 0.9
    )
    assert largest_task["RandomForestRegressor"] < 250


def test_boosted_trees_are_grown_in_tasks_of_bounded_size(
    spark, many_routes_dir, largest_task
):
    scored = flight_models.predict_boosted_trees(spark, many_routes_dir).toPandas()
    assert largest_task["GBTClassifier"] < 250
    assert len(scored) == 2_000 and auc(scored.probability, scored.label) > 0.7
