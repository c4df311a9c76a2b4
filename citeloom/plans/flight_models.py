"""Train, persist, compare and evaluate the flight cancellation classifiers."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64, zeroifnull

from citeloom.operators import classification, sampling
from citeloom.operators.classification import CLASSIFIERS
from citeloom.operators.encoding import fit_encoding
from citeloom.operators.flights import (
    ALL_FEATURES,
    ROUTE_FEATURES,
    cancellation_reasons,
    labelled_flights,
    outcome_counts,
    select_flight_columns,
    top_carriers,
    with_label,
)
from citeloom.operators.scaling import ensure_parallelism
from citeloom.plans.flights import read_labelled_flights
from citeloom.sources.files import (
    Paths,
    create_inline_table,
    scan_csv,
    scan_parquet,
    sink_parquet,
)
from citeloom.sources.tables import read_table
from citeloom.workspace import materialize, new_run_dir, run_concurrently

_RECIPE = "features array<string>, fractions map<int, double>, seed int"


def scan_flight_files(spark: SparkSession, files: Paths) -> DataFrame:
    """Read flight CSV files with headers. The files have no primary key, so ``flight_id`` is a hash of each row."""
    flights = select_flight_columns(scan_csv(spark, files))
    return flights.withColumn("flight_id", xxhash64(*flights.columns))


def _sample_and_split(
    flights: DataFrame, features: Sequence[str], fractions: dict[int, float], seed: int
) -> DataFrame:
    sample_df = sampling.stratified_sample(
        labelled_flights(flights), "label", fractions, seed, key="flight_id"
    )
    split_df = sampling.with_split(sample_df, seed=seed, key="flight_id")
    return materialize(
        classification.tally(split_df, [*features, "split"]), "flight-sample"
    )


def train_models(
    flights: DataFrame,
    run_dir: str,
    features: Sequence[str] = ALL_FEATURES,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Run the training job: sample by class, split and encode, then fit, save and evaluate the four classifiers.

    Writes ``models/<kind>``, test set ``predictions/<kind>``, ``reports/`` and ``recipe`` (the config that reproduces
    the test set) under ``run_dir``. The default features include the cancellation code, which leaks the label; pass
    ``ROUTE_FEATURES`` for models that can be used before departure.
    """
    spark = flights.sparkSession
    outcomes = materialize(outcome_counts(flights), "flight-outcomes")
    config = (
        list(features),
        sampling.fractions_by_class(with_label(outcomes), "label", weight="flights"),
        seed,
    )
    sample_df = _sample_and_split(flights, *config)
    train_df, test_df = (
        sample_df.filter(col("split") == split_name) for split_name in ("train", "test")
    )

    def save_and_evaluate(kind: str, model: PipelineModel) -> DataFrame:
        classification.save_model(model, f"{run_dir}/models/{kind}")
        return classification.accuracy(
            sink_parquet(
                classification.score(test_df, model), f"{run_dir}/predictions/{kind}"
            )
        )

    models, *_ = run_concurrently(
        spark,
        [
            lambda: classification.fit_classifiers(
                train_df, fit_encoding(sample_df, features, "weight")
            ),
            lambda: sink_parquet(
                create_inline_table(spark, [config], _RECIPE), f"{run_dir}/recipe"
            ),
            lambda: sink_parquet(
                top_carriers(outcomes), f"{run_dir}/reports/top_carriers"
            ),
            lambda: sink_parquet(
                cancellation_reasons(outcomes),
                f"{run_dir}/reports/cancellation_reasons",
            ),
        ],
    )
    results = run_concurrently(
        spark, [partial(save_and_evaluate, *item) for item in models.items()]
    )
    return classification.union_by_model(dict(zip(models, results))).select(
        "model",
        train_df.agg(F.sum("weight")).scalar().alias("train_rows"),
        "test_rows",
        (col("true_positives") + col("true_negatives")).alias("correct"),
        "accuracy",
    )


def evaluate_models(flights: DataFrame, run_dir: str) -> DataFrame:
    """Load the models saved by :func:`train_models` and evaluate them on the held-out test set.

    No model is refitted. ``changed`` counts the flights whose prediction differs from the one saved at training time.
    """
    spark = flights.sparkSession
    config = spark.read.schema(_RECIPE).parquet(f"{run_dir}/recipe").first()
    test_df = _sample_and_split(flights, *config).filter(col("split") == "test")

    def evaluate_model(kind: str) -> DataFrame:
        predictions = materialize(
            classification.score_saved_model(test_df, f"{run_dir}/models/{kind}"),
            "predictions",
        )
        saved_predictions = scan_parquet(spark, f"{run_dir}/predictions/{kind}")
        inverted_predictions = saved_predictions.withColumn(
            "prediction", 1 - col("prediction")
        )
        changed_df = predictions.join(
            inverted_predictions, [*config.features, "prediction"], "left_semi"
        )
        return classification.accuracy(predictions).withColumn(
            "changed", changed_df.agg(zeroifnull(F.sum("weight"))).scalar()
        )

    results = run_concurrently(
        spark, [partial(evaluate_model, kind) for kind in CLASSIFIERS]
    )
    return classification.union_by_model(dict(zip(CLASSIFIERS, results)))


def flight_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and report each classifier's accuracy."""
    return train_models(
        read_table(spark, data_dir, "flights"), new_run_dir(spark, "flight-models")
    )


def flight_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job, then reload and evaluate the saved classifiers."""
    flights = read_table(spark, data_dir, "flights")
    run_dir = new_run_dir(spark, "flight-models")
    train_models(flights, run_dir)
    return evaluate_models(flights, run_dir)


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four classifiers and a majority-class baseline on the same split, using only ``ROUTE_FEATURES``."""
    flights = sampling.with_split(
        read_labelled_flights(spark, data_dir), key="flight_id"
    )
    return classification.compare_classifiers(flights, ROUTE_FEATURES)


def predict_cancellations(
    labelled_df: DataFrame, kind: str, model_path: str
) -> DataFrame:
    """Fit a classifier on the training split's route features, save it, and score all flights with the saved model."""
    flights = sampling.with_split(labelled_df, key="flight_id").select(
        "flight_id", "split", "label", *ROUTE_FEATURES
    )
    model = classification.fit_classifier(
        flights.filter(col("split") == "train"), ROUTE_FEATURES, kind
    )
    classification.save_model(model, model_path)
    return classification.score_saved_model(
        ensure_parallelism(flights), model_path
    ).drop(*ROUTE_FEATURES)


def _predict(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return predict_cancellations(
        read_labelled_flights(spark, data_dir), kind, new_run_dir(spark, kind)
    )


def predict_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's cancellation risk from carrier, origin and destination using logistic regression."""
    return _predict(spark, data_dir, "logistic_regression")


def predict_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's cancellation risk from carrier, origin and destination using a decision tree."""
    return _predict(spark, data_dir, "decision_tree")


def predict_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's cancellation risk from carrier, origin and destination using a random forest."""
    return _predict(spark, data_dir, "random_forest")


def predict_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's cancellation risk from carrier, origin and destination using boosted trees."""
    return _predict(spark, data_dir, "boosted_trees")
