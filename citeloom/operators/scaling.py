"""DataFrame utilities for handling large tables and data skew."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

ROWS_PER_CHUNK = 10_000
ROWS_PER_SALT = 1_000
MAX_SALTED_KEYS = 10_000
MAX_BROADCAST_KEYS = 500_000


class TooLargeError(ValueError):
    """Raised when a table that must be small, such as a model's categories, exceeds its size limit."""


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising :class:`TooLargeError` rather than truncating if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooLargeError(f"More than {max_rows:,} {description}")
    return rows


def arrow_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds ``max_rows`` so the caller can join instead."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def broadcast_if_small(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Count a narrow table of keys and mark it for broadcast if small; otherwise deduplicate it for a shuffle join.

    The hint avoids shuffling the large side of a join, which would start before Spark has measured the small side.
    """
    return broadcast(keys) if keys.count() <= max_rows else keys.distinct()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores before expensive work. Large scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 <= num_cores else df
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def deal_out(df: DataFrame) -> DataFrame:
    """Repartition evenly before expensive work on small inputs, which Spark would otherwise run in very few tasks."""
    return df.repartition(task_count(df.sparkSession))


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate it only once even if later filters and projections reuse it."""
    return df.withColumn(name, explode(array(expr)))


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames in a way that lets AQE split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that was just aggregated
    by the join key does not, so the hot key would stay in one task. Adding the key's hash to the join keys forces a
    separate shuffle of that side. Spark then broadcasts it if its runtime size is small, or else splits the hot keys.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left, right = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (left, right)
    )
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to distribute them across the cluster.

    AQE detects skew by input size, so it misses keys with few input rows but a large join output. This function first
    finds the most frequent keys on the left, then salts their left rows and replicates their right rows for each salt.
    Any other key has less than ``1 / MAX_SALTED_KEYS`` of the left rows, or at most ``rows_per_salt``, and is unsalted.
    """
    spark = left.sparkSession
    num_salts = coalesce("_salts", lit(1))
    salt_counts = (
        left.dropna(subset=[key])
        .groupBy(key)
        .agg(ceil(F.count("*") / rows_per_salt).alias("_salts"))
    )
    hot_keys = (
        salt_counts.filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
        .toArrow()
    )
    if not len(hot_keys):
        return left.join(right, key)
    num_tasks = task_count(spark)
    hot_keys_df = broadcast(
        spark.createDataFrame(hot_keys).withColumn(
            "_salts", least("_salts", lit(4 * num_tasks))
        )
    )
    salted_left = left.join(hot_keys_df, key, "left").withColumn(
        "_salt", pmod(xxhash64(*left.columns), num_salts)
    )
    replicated_right = right.join(hot_keys_df, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_left.repartition(num_tasks, key, "_salt")
        .join(replicated_right.hint("merge"), [key, "_salt"])
        .drop("_salt", "_salts")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key (nulls lowest), using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Each task keeps only ``k`` rows, avoiding a full sort."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.select(row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies a constant limit on ``row_number`` before the shuffle, so each task shuffles at most ``k``
    rows of a skewed group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, chunk_size: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), numbering the copies from 1 in ``index_col``.

    Copies beyond the first ``chunk_size`` are generated in chunks of that size, repartitioned across the cluster.
    """
    count, start = col(count_col), col("_start")
    first_chunks = df.withColumn("_start", lit(1).cast("long"))
    remaining_starts = sequence(lit(chunk_size + 1), count, lit(chunk_size))
    remaining_chunks = deal_out(
        df.filter(count > chunk_size).withColumn("_start", explode(remaining_starts))
    )
    indices = sequence(start, least(start + chunk_size - 1, count))
    return (
        first_chunks.unionByName(remaining_chunks)
        .withColumn(index_col, explode(indices))
        .drop("_start")
    )
