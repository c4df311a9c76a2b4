"""Merge changes into keyed tables by overwriting rows (SCD Type 1) or keeping every version (SCD Type 2).

Rows match if all their key columns are equal. A row with a null key never matches.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    first,
    lit,
    raise_error,
    rank,
    struct,
    timestamp_diff,
    to_json,
    when,
)

from citeloom.operators.relational import union_all
from citeloom.operators.scaling import latest_per_key, skew_join
from citeloom.operators.sequences import number_within_key

GENERATION = "_generation"
PERIOD_COLUMNS = ("version", "valid_to", "is_current")


def has_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(operator.and_, (col(key).isNotNull() for key in keys))


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change per key by ``order_by``, plus all changes with a null key.

    Without ``order_by``, duplicates cannot be resolved, so a duplicate key fails the job.
    """
    keyed = changes.filter(has_key(keys))
    if order_by:
        keyed = latest_per_key(keyed, keys, order_by)
    else:
        unique_row = when(count("*") == 1, first(struct(*changes.columns)))
        error = raise_error(
            concat(lit("Several changes and no order for "), to_json(struct(*keys)))
        )
        keyed = (
            keyed.groupBy(*keys)
            .agg(unique_row.otherwise(error).alias("_only"))
            .select("_only.*")
        )
    return keyed.unionByName(changes.filter(~has_key(keys)))


def get_latest_generation(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest rows for each key, ranked by ``order_by`` and then by ``_generation``.

    Each generation holds at most one version of a key, so window partitions do not grow with a key's change count.
    """
    latest_first = Window.partitionBy(*keys).orderBy(
        *(desc(name) for name in (*order_by, GENERATION))
    )
    return (
        df.withColumn("_place", rank().over(latest_first))
        .filter(col("_place") == 1)
        .drop("_place")
    )


def merge_changed_keys(
    base: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge ``changes`` into ``base``, applying :func:`get_latest_generation` only to the changed keys."""
    keys, keyed = list(keys), changes.filter(has_key(keys))
    changed_keys = keyed.select(*keys)
    unchanged = base.join(changed_keys, keys, "left_anti").select(*base.columns)
    candidates = union_all(
        [base.join(changed_keys, keys, "left_semi"), keyed], by_name=True
    )
    parts = [
        unchanged,
        get_latest_generation(candidates, keys, order_by),
        changes.filter(~has_key(keys)),
    ]
    return union_all(parts, by_name=True)


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing matched rows entirely and inserting unmatched ones.

    With ``order_by``, the latest row per key is kept from either side, so arrival order does not matter.
    """
    latest = get_latest_changes(changes, keys, order_by).withColumn(GENERATION, lit(1))
    return merge_changed_keys(
        target.withColumn(GENERATION, lit(0)), latest, keys, order_by
    ).drop(GENERATION)


def classify_merge_actions(
    before: DataFrame, after: DataFrame, keys: Sequence[str], is_new: Column
) -> DataFrame:
    """Add ``action`` to the merged rows: ``updated`` or ``inserted`` where ``is_new`` is true, otherwise ``kept``."""
    existing_keys = before.select(*keys, lit(True).alias("_known"))
    action = (
        when(is_new & col("_known"), "updated")
        .when(is_new, "inserted")
        .otherwise("kept")
    )
    return skew_join(after, existing_keys, keys, "left").select(
        *after.columns, action.alias("action")
    )


def init_history(df: DataFrame) -> DataFrame:
    """Initialize an SCD Type 2 history with one current version per row and null ``valid_from`` and ``valid_to``."""
    null_ts = lit(None).cast("timestamp_ntz")
    scd_cols = {
        "valid_from": null_ts,
        "version": lit(1),
        "valid_to": null_ts,
        "is_current": lit(True),
    }
    return df.withColumns(scd_cols)


def rebuild_history(
    history: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Combine ``history`` and ``changes``, recomputing ``version``, ``valid_to`` and ``is_current``.

    Versions are ordered by ``valid_from``, so late-arriving changes are inserted between existing versions. Versions
    with the same ``valid_from`` are deduplicated to the latest by ``order_by``. Each key's history is bucketed by
    minute to avoid processing it in a single task.
    """
    versions = union_all([history.drop(*PERIOD_COLUMNS), changes], by_name=True)
    versions = latest_per_key(versions, [*keys, "valid_from"], order_by)
    minute_bucket = timestamp_diff(
        "MINUTE", lit("1970-01-01").cast("timestamp_ntz"), col("valid_from")
    )
    numbered = number_within_key(versions, keys, "valid_from", minute_bucket)
    scd_cols = {
        "version": col("number").cast("int"),
        "valid_to": col("next"),
        "is_current": col("next").isNull(),
    }
    return numbered.withColumns(scd_cols).drop("number", "next")


def changes_to_versions(
    changes: DataFrame, keys: Sequence[str], changed_at: str
) -> DataFrame:
    """Drop changes with a null key or timestamp, and rename the ``changed_at`` column to ``valid_from``."""
    return changes.filter(has_key([*keys, changed_at])).withColumnRenamed(
        changed_at, "valid_from"
    )


def scd2_merge(
    history: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    changed_at: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add a version to ``history`` for each change, valid from its ``changed_at``. Other keys are left unchanged."""
    versions = changes_to_versions(changes, keys, changed_at)
    changed_keys = versions.select(*keys).distinct()
    rebuilt = rebuild_history(
        history.join(changed_keys, list(keys), "left_semi"), versions, keys, order_by
    )
    return union_all(
        [history.join(changed_keys, list(keys), "left_anti"), rebuilt], by_name=True
    )
