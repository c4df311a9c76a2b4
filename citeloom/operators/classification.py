"""Binary classifiers on categorical features, trained and evaluated on pre-aggregated rows.

Rows with the same categories and ``label`` are identical to a model, so :func:`tally` aggregates them into one row with
a ``weight``. After that single pass, training cost depends on the number of distinct combinations rather than the row
count. A fitted classifier is a plain MLlib ``PipelineModel`` that includes its encoding stages.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from citeloom.operators.encoding import fit_encoding
from citeloom.operators.relational import union_all
from citeloom.sources.paths import get_save_mode
from citeloom.workspace import cached, materialize, run_concurrently

SEED = 42
THRESHOLD = 0.5
ITERATION_LIMITS = (8, 16, 32, 100)
CATEGORY_TOLERANCE = 0.002
ROWS_OF_TOLERANCE = 0.4
SINGLE_ROWS_PER_COMBINATION = 64
COMBINATIONS_PER_TREE_TASK = 15_000
COMBINATIONS_PER_LINEAR_TASK = 150_000
BYTES_PER_TREE_TASK = 128 << 20

_BYTES_PER_FEATURE, _BYTES_PER_ROW = 4, 200
_TREES = {"maxDepth": 5, "seed": SEED, "weightCol": "weight"}


def tally(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group by ``columns`` and ``label`` and return each group's row count as ``weight``."""
    return df.groupBy(*columns, "label").agg(count("*").alias("weight"))


def _tree_task_count(encoded: DataFrame, num_rows: int) -> int:
    """Return the number of tasks needed to train on ``num_rows`` rows within ``BYTES_PER_TREE_TASK`` per task.

    MLlib's trees store every row densely, even for sparse input, and scan all values at each tree level.
    """
    return math.ceil(
        num_rows
        * (_BYTES_PER_ROW + _BYTES_PER_FEATURE * _feature_count(encoded))
        / BYTES_PER_TREE_TASK
    )


def _feature_count(encoded: DataFrame) -> int:
    return encoded.schema["features"].metadata["ml_attr"]["num_attrs"]


def _is_calibrated_per_category(model: Model, train: DataFrame) -> bool:
    """Return whether each category's weighted residuals sum to about zero, i.e. the gradient has converged."""
    error = col("weight") * (vector_to_array(col("probabilities"))[1] - col("label"))
    scored = model.transform(train).select(
        explode("categories").alias("category"), "weight", error.alias("error")
    )
    is_biased = F.abs(F.sum("error")) > greatest(
        CATEGORY_TOLERANCE * F.sum("weight"), lit(ROWS_OF_TOLERANCE)
    )
    return (
        scored.groupBy("category")
        .agg(is_biased.alias("is_off"))
        .filter("is_off")
        .isEmpty()
    )


def fit_logistic_regression(train: DataFrame) -> Model:
    """Fit a logistic regression with an intercept, no regularization and at most 100 iterations.

    Training stops once every category, however small, is calibrated to its positive rate. Separable data has no finite
    optimum, so further iterations would only inflate the coefficients. MLlib has no warm start, so each attempt refits
    from scratch with a higher iteration limit.
    """
    # An iteration reads only each row's few non-zero features, so it needs far fewer partitions than tree training.
    train = train.coalesce(math.ceil(train.count() / COMBINATIONS_PER_LINEAR_TASK))
    for limit in ITERATION_LIMITS:
        model = LogisticRegression(
            maxIter=limit, tol=0, weightCol="weight", probabilityCol="probabilities"
        ).fit(train)
        if _is_calibrated_per_category(model, train):
            break
    return model


def fit_decision_tree(train: DataFrame) -> Model:
    """Fit a Gini decision tree of depth 5 whose leaves predict the positive rate of their rows.

    It is trained as a regression tree: for binary labels the variance is half the Gini impurity, so the splits are the
    same. MLlib's classification tree would merge all leaves that predict the same class, which on imbalanced data
    gives every row the same probability.
    """
    return DecisionTreeRegressor(predictionCol="probability", **_TREES).fit(train)


def fit_random_forest(train: DataFrame) -> Model:
    """Fit a random forest that averages 20 trees like :func:`fit_decision_tree`'s, sampling features at each split.

    Bootstrapping must sample rows rather than combinations, or a tree would keep or drop all of a combination's rows
    together. Each combination is therefore exploded: into single rows if its weight is small, and otherwise into chunks
    whose number grows with the square root of its weight. The result is repartitioned if it needs more tasks.
    """
    weight = col("weight")
    num_chunks = least(weight, ceil(sqrt(SINGLE_ROWS_PER_COMBINATION * weight))).cast(
        "int"
    )
    forest = RandomForestRegressor(
        numTrees=20, featureSubsetStrategy="sqrt", predictionCol="probability", **_TREES
    )
    exploded = train.withColumn(
        "weight", explode(array_repeat(weight / num_chunks, num_chunks))
    )
    num_tasks = _tree_task_count(exploded, exploded.count())
    return forest.fit(
        exploded.repartition(num_tasks)
        if num_tasks > train.rdd.getNumPartitions()
        else exploded
    )


def fit_boosted_trees(train: DataFrame) -> Model:
    """Fit 20 gradient-boosted trees of depth 5 with learning rate 0.1 and logistic loss."""
    return (
        GBTClassifier(maxIter=20, stepSize=0.1, **_TREES)
        .fit(train)
        .setProbabilityCol("probabilities")
    )


CLASSIFIERS = {
    "logistic_regression": fit_logistic_regression,
    "decision_tree": fit_decision_tree,
    "random_forest": fit_random_forest,
    "boosted_trees": fit_boosted_trees,
}


def fit_classifiers(
    train: DataFrame, encoding: PipelineModel, kinds: Sequence[str] = tuple(CLASSIFIERS)
) -> dict[str, PipelineModel]:
    """Fit the named classifiers concurrently on a materialized :func:`tally` and prepend the encoding to each."""
    spark = train.sparkSession
    num_combinations = train.count()
    if not num_combinations:
        raise ValueError("There are no rows to train on")
    num_tasks = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_combinations / COMBINATIONS_PER_TREE_TASK),
    )
    num_tasks = max(
        num_tasks, _tree_task_count(encoding.transform(train), num_combinations)
    )
    with cached(
        _with_binary_metadata(encoding.transform(train.repartition(num_tasks)))
    ) as encoded:
        models = run_concurrently(
            spark, [partial(CLASSIFIERS[kind], encoded) for kind in kinds]
        )
    return {
        kind: PipelineModel([*encoding.stages, model])
        for kind, model in zip(kinds, models)
    }


def _with_binary_metadata(encoded: DataFrame) -> DataFrame:
    """Mark the features and label as binary, so MLlib skips sampling for split thresholds and counting classes."""
    num_features = _feature_count(encoded)
    feature_metadata = {
        "num_attrs": num_features,
        "attrs": {"binary": [{"idx": i} for i in range(num_features)]},
    }
    return encoded.select(
        col("features").alias("features", metadata={"ml_attr": feature_metadata}),
        col("label")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}),
        "weight",
        "categories",
    )


def fit_classifier(
    train: DataFrame, columns: Sequence[str], kind: str
) -> PipelineModel:
    """Fit the encoding of ``columns`` and one classifier to labelled rows."""
    weighted = materialize(tally(train, columns), "training-rows")
    return fit_classifiers(weighted, fit_encoding(weighted, columns, "weight"), [kind])[
        kind
    ]


def save_model(model: PipelineModel, path: str) -> None:
    """Save a classifier with its encoding, overwriting any existing model at ``path``."""
    writer = model.write()
    (
        writer.overwrite()
        if get_save_mode(writer.sparkSession, path) == "overwrite"
        else writer
    ).save(path)


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``probability`` of label 1 and the ``prediction``. Rows with a value unseen in training are dropped."""
    scored = model.transform(df)
    if "probabilities" in scored.columns:
        scored = scored.withColumn(
            "probability", vector_to_array(col("probabilities"))[1]
        )
    return scored.select(
        *df.columns,
        "probability",
        (col("probability") > THRESHOLD).cast("int").alias("prediction"),
    )


def score_saved_model(df: DataFrame, path: str) -> DataFrame:
    """Load the classifier at ``path`` and :func:`score` a batch or streaming DataFrame with it."""
    return score(df, PipelineModel.load(path))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with ``test_rows``, the confusion matrix and ``accuracy``, weighted by ``weight`` if present."""
    weight = col("weight") if "weight" in predictions.columns else lit(1)

    def count_outcome(label: int, prediction: int) -> Column:
        return zeroifnull(
            F.sum(
                when(
                    (col("label") == label) & (col("prediction") == prediction), weight
                )
            )
        )

    return predictions.agg(
        zeroifnull(F.sum(weight)).alias("test_rows"),
        count_outcome(1, 1).alias("true_positives"),
        count_outcome(0, 1).alias("false_positives"),
        count_outcome(1, 0).alias("false_negatives"),
        count_outcome(0, 0).alias("true_negatives"),
        try_divide(count_outcome(1, 1) + count_outcome(0, 0), F.sum(weight)).alias(
            "accuracy"
        ),
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Return the exact area under the ROC curve for a scored :func:`tally`."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="weight", numBins=0
    )
    return evaluator.evaluate(predictions)


def union_by_model(dfs_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's key as a ``model`` column."""
    return union_all(
        [df.select(lit(name).alias("model"), "*") for name, df in dfs_by_model.items()]
    )


def compare_classifiers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute :func:`accuracy` and ``auc`` for every classifier and a ``majority`` class baseline on one ``split``.

    The encoding is fitted on the training set only, and all models are evaluated on the same test set.
    """
    weighted = materialize(tally(df, [*columns, "split"]), "labelled-rows")
    train, test = (
        weighted.filter(col("split") == split) for split in ("train", "test")
    )
    encoding = fit_encoding(train, columns, "weight")

    def evaluate(model: PipelineModel) -> DataFrame:
        predictions = materialize(score(test, model), "predictions")
        return accuracy(predictions).withColumn("auc", lit(area_under_roc(predictions)))

    models = fit_classifiers(train, encoding)
    metrics = run_concurrently(
        df.sparkSession, [partial(evaluate, model) for model in models.values()]
    )
    majority_class = train.agg(
        (F.sum(col("label") * col("weight")) * 2 > F.sum("weight")).cast("int")
    ).scalar()
    baseline = encoding.transform(test).select(
        "label", "weight", majority_class.alias("prediction")
    )
    return union_by_model(
        {
            "majority": accuracy(baseline).withColumn("auc", lit(0.5)),
            **dict(zip(models, metrics)),
        }
    )
