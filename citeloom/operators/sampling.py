"""Deterministic sampling and splitting based on a hash of each row's key.

Results do not depend on partitioning, so a task retry or rerun cannot move a training row into the test set. If no
key is given, the whole row is hashed and duplicate rows get the same assignment.
"""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, least, lit, struct, when

from citeloom.functions.numbers import deterministic_uniform
from citeloom.operators.relational import count_by
from citeloom.operators.scaling import collect_bounded

SEED = 42
TRAIN_SHARE = 0.7
MAX_CLASSES = 1_000

Target = Literal["half", "minority"]


def _uniform_random(df: DataFrame, key: str | None, salt: str, seed: int) -> Column:
    return deterministic_uniform(col(key) if key else struct(*df.columns), salt, seed)


def class_fractions(
    df: DataFrame, label_col: str, target: Target = "half", weight: str | None = None
) -> DataFrame:
    """Return each class's ``count``, ``target`` size and sampling ``fraction`` (capped at 1).

    The target is either half of all rows, which downsamples only a majority class, or the size of the smallest class.
    """
    target_sizes = {
        "half": call_function("div", F.sum("count"), lit(2)),
        "minority": F.min("count"),
    }
    counts = count_by(df, label_col, weight=weight)
    counts_with_target = counts.withColumn(
        "target", counts.agg(target_sizes[target]).scalar()
    )
    return counts_with_target.withColumn(
        "fraction", least(col("target") / col("count"), lit(1.0))
    )


def fractions_by_class(
    df: DataFrame, label_col: str, target: Target = "half", weight: str | None = None
) -> dict[object, float]:
    """Collect :func:`class_fractions` into the mapping expected by :func:`stratified_sample`."""
    fractions = class_fractions(df, label_col, target, weight)
    return dict(
        collect_bounded(fractions.select(label_col, "fraction"), MAX_CLASSES, "classes")
    )


def stratified_sample(
    df: DataFrame,
    label_col: str,
    fractions: Mapping[object, float],
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Sample each row independently with its class's probability. Classes missing from ``fractions`` are dropped."""
    fraction_exprs = [
        when(col(label_col).eqNullSafe(value), fraction)
        for value, fraction in fractions.items()
    ]
    return df.filter(
        _uniform_random(df, key, "sample", seed) < coalesce(*fraction_exprs, lit(0.0))
    )


def with_split(
    df: DataFrame,
    train_fraction: float = TRAIN_SHARE,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Add ``split``: ``train`` with probability ``train_fraction``, else ``test``, independently of any sampling."""
    return df.withColumn(
        "split",
        when(
            _uniform_random(df, key, "split", seed) < train_fraction, "train"
        ).otherwise("test"),
    )


def train_test_split(
    df: DataFrame,
    train_fraction: float = TRAIN_SHARE,
    seed: int = SEED,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the disjoint train and test sets assigned by :func:`with_split`."""
    split_df = with_split(df, train_fraction, seed, key)
    return split_df.filter(col("split") == "train").drop("split"), split_df.filter(
        col("split") == "test"
    ).drop("split")
