"""Window functions over a key's ordered rows that avoid shuffling all of those rows into one task.

The caller supplies a ``bucket`` expression: a coarser form of the sort key, such as a timestamp truncated to the
minute. One window runs within each bucket, and a second window over per-bucket aggregates propagates the results across
bucket boundaries. For a global ordering, Spark's range partitions serve as the buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from citeloom.workspace import Scratch

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def _with_section(df: DataFrame, bucket: Column) -> DataFrame:
    # Wrap the bucket in a struct so that the join is null-safe and a null bucket sorts first.
    return df.withColumn("_section", struct(bucket.alias("value")))


def number_within_key(
    df: DataFrame, keys: Sequence[str], order_by: str, bucket: Column
) -> DataFrame:
    """Add ``number``, the 1-based row number within each non-null key, and ``next``, the next row's ``order_by``."""
    bucketed = _with_section(df, bucket)
    bucket_window = Window.partitionBy(*keys, "_section").orderBy(order_by)
    key_window = Window.partitionBy(*keys).orderBy("_section")
    bucket_stats = bucketed.groupBy(*keys, "_section").agg(
        count("*").alias("_size"), F.min(order_by).alias("_first")
    )
    boundaries = bucket_stats.select(
        *keys,
        "_section",
        F.sum("_size")
        .over(key_window.rowsBetween(*_PRECEDING_ROWS_FRAME))
        .alias("_before"),
        lead("_first").over(key_window).alias("_following"),
    )
    return bucketed.join(boundaries, [*keys, "_section"]).select(
        *df.columns,
        (zeroifnull("_before") + row_number().over(bucket_window)).alias("number"),
        coalesce(lead(order_by).over(bucket_window), "_following").alias("next"),
    )


def greatest_before(
    df: DataFrame, keys: Sequence[str], order_by: str, bucket: Column, value_col: str
) -> DataFrame:
    """Add ``greatest_before``: the maximum ``value_col`` over a non-null key's preceding rows, or null if none."""
    bucketed = _with_section(df, bucket)
    bucket_window = (
        Window.partitionBy(*keys, "_section")
        .orderBy(order_by)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    key_window = (
        Window.partitionBy(*keys)
        .orderBy("_section")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    bucket_stats = bucketed.groupBy(*keys, "_section").agg(
        F.max(value_col).alias("_greatest")
    )
    boundaries = bucket_stats.withColumn(
        "_greatest", F.max("_greatest").over(key_window)
    )
    running_max = greatest(F.max(value_col).over(bucket_window), "_greatest")
    return bucketed.join(boundaries, [*keys, "_section"]).select(
        *df.columns, running_max.alias("greatest_before")
    )


def _materialize_sorted_ranges(
    df: DataFrame, order_by: Sequence[str], weight: Column, scratch: Scratch
) -> DataFrame:
    """Range-partition, sort and materialize the rows.

    ``_place`` is a row's index within its partition, and ``_before`` is the total weight of all preceding partitions.
    """
    # Range boundaries come from a random sample, so materialize the rows to keep them stable for downstream steps.
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    partitioned = scratch.store(sorted_df.withColumns(id_cols))
    range_stats = partitioned.groupBy("_range").agg(
        F.sum(weight).alias("_before"), F.min("_serial").alias("_first")
    )
    offset = zeroifnull(
        F.sum("_before").over(
            Window.orderBy("_range").rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
    )
    partition_offsets = broadcast(range_stats.withColumn("_before", offset))
    return partitioned.join(partition_offsets, "_range").withColumn(
        "_place", col("_serial") - col("_first")
    )


def number_rows(df: DataFrame, order_by: Sequence[str], scratch: Scratch) -> DataFrame:
    """Add ``number``: the 0-based row number in global sort order."""
    partitioned = _materialize_sorted_ranges(df, order_by, lit(1), scratch)
    return partitioned.select(
        *df.columns, (col("_before") + col("_place")).alias("number")
    )


def total_before(
    df: DataFrame, order_by: Sequence[str], value_col: str, scratch: Scratch
) -> DataFrame:
    """Add ``total_before``: the sum of ``value_col`` over all preceding rows in global sort order."""
    partitioned = _materialize_sorted_ranges(df, order_by, col(value_col), scratch)
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    return partitioned.select(
        *df.columns, (col("_before") + zeroifnull(local_sum)).alias("total_before")
    )
