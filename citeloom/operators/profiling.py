"""Summary statistics for profiling a table before loading it."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrays_zip,
    avg,
    call_function,
    col,
    explode,
    inline,
    least,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
)
from pyspark.sql.types import StringType

from citeloom.functions.numbers import plain_decimal
from citeloom.operators.scaling import collect_bounded
from citeloom.workspace import materialize

SEARCH_RANGES = 65_536
HISTOGRAM_SCHEMA = "bin long, bin_total long, lo double, hi double, frequency long"


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per string column: non-null count, numeric count, mean and stddev, and lexicographic min/max."""
    columns = columns or [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]

    def summarize_column(name: str) -> Column:
        text = col(name)
        number = col(f"_number_{name}")
        return struct(
            lit(name).alias("column_name"),
            F.count(text).alias("non_null"),
            F.count(number).alias("numeric_values"),
            avg(number).alias("mean"),
            stddev_samp(number).alias("stddev"),
            F.min(text).alias("min_value"),
            F.max(text).alias("max_value"),
        )

    parsed = df.withColumns(
        {f"_number_{name}": plain_decimal(col(name)) for name in columns}
    )
    return parsed.agg(
        array([summarize_column(name) for name in columns]).alias("rows")
    ).select(inline("rows"))


def histogram(df: DataFrame, column: Column, bins: int | str = "auto") -> DataFrame:
    """Compute an equal-width histogram of an integer column, ignoring nulls and omitting empty bins.

    ``auto`` uses the narrower of the Sturges and Freedman-Diaconis widths, based on exact quartiles. The last bin
    includes the maximum. If all values are equal, the result is a single bin of width 1 centred on that value.
    """
    values = df.select(column.cast("long").alias("value")).dropna()
    value_counts = materialize(
        values.groupBy("value").agg(F.count("*").alias("frequency")), "value-counts"
    )
    n, low, high = value_counts.agg(
        F.sum("frequency"), F.min("value"), F.max("value")
    ).first()
    if n is None:
        return df.sparkSession.createDataFrame([], HISTOGRAM_SCHEMA)
    if low == high:
        return df.sparkSession.createDataFrame(
            [(0, 1, low - 0.5, low + 0.5, n)], HISTOGRAM_SCHEMA
        )

    span = high - low
    num_bins = (
        _auto_bin_count(n, span, _interquartile_range(value_counts, n, low, high))
        if bins == "auto"
        else int(bins)
    )
    bin_index = call_function(
        "div", (col("value") - low).cast("decimal(19, 0)") * num_bins, lit(span)
    )
    binned = value_counts.groupBy(least(bin_index, lit(num_bins - 1)).alias("bin")).agg(
        F.sum("frequency").alias("frequency")
    )
    return binned.select(
        "bin",
        lit(num_bins).cast("long").alias("bin_total"),
        (low + col("bin") * float(span) / num_bins).alias("lo"),
        (low + (col("bin") + 1) * float(span) / num_bins).alias("hi"),
        "frequency",
    )


def _auto_bin_count(n: int, span: int, interquartile_range: Fraction) -> int:
    sturges_bins = (n - 1).bit_length() + 1
    if not interquartile_range:
        return sturges_bins
    # Find the smallest bin count with width at most 2 * IQR / n^(1/3). Comparing cubes avoids floating-point error.
    min_bins_cubed = n * (span / (2 * interquartile_range)) ** 3
    return max(
        sturges_bins,
        bisect_left(
            range(math.ceil(math.cbrt(min_bins_cubed)) + 2),
            min_bins_cubed,
            key=lambda count: count**3,
        ),
    )


def _interquartile_range(
    value_counts: DataFrame, n: int, low: int, high: int
) -> Fraction:
    positions = [Fraction(n - 1, 4), Fraction(3 * (n - 1), 4)]
    value_at = _get_order_statistics(
        value_counts,
        {round_fn(p) for p in positions for round_fn in (math.floor, math.ceil)},
        low,
        high,
    )
    q1, q3 = (
        value_at[math.floor(p)]
        + (p % 1) * (value_at[math.ceil(p)] - value_at[math.floor(p)])
        for p in positions
    )
    return q3 - q1


def _get_order_statistics(
    value_counts: DataFrame,
    positions: Iterable[int],
    low: int,
    high: int,
    offset: int = 0,
) -> dict[int, int]:
    """Return the values at zero-based ``positions`` in sort order, given ``offset`` rows with values below ``low``.

    Counts rows in a fixed number of value ranges and recurses only into ranges that contain a requested position,
    which avoids sorting or collecting the full data.
    """
    if low == high:
        return dict.fromkeys(positions, low)
    width = (high - low) // SEARCH_RANGES + 1
    start = (col("value") - (col("value") - low) % width).alias("start")
    range_counts = (
        value_counts.filter(col("value").between(low, high))
        .groupBy(start)
        .agg(F.sum("frequency"))
    )
    starts, sizes = zip(
        *sorted(collect_bounded(range_counts, SEARCH_RANGES, "value ranges"))
    )
    offsets = list(accumulate(sizes, initial=offset))
    positions_by_range: dict[int, list[int]] = {}
    for position in positions:
        positions_by_range.setdefault(bisect_right(offsets, position) - 1, []).append(
            position
        )
    order_stats = {}
    for index, range_positions in positions_by_range.items():
        order_stats |= _get_order_statistics(
            value_counts,
            range_positions,
            starts[index],
            min(starts[index] + width - 1, high),
            offsets[index],
        )
    return order_stats


def approx_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return each group's size ``n`` and approximate percentiles, with a rank error of at most ``n / accuracy``."""
    quantiles = percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], accuracy
    )
    group_stats = df.groupBy(group_col).agg(
        F.count(value_col).alias("n"), quantiles.alias(value_col)
    )
    rows = arrays_zip(lit(list(percentiles)).alias("percentile"), value_col)
    return group_stats.select(group_col, "n", inline(rows)).select(
        group_col, "percentile", "n", value_col
    )


def approx_distinct_sizes(
    df: DataFrame, dimensions: Mapping[str, Column], rsd: float = 0.01
) -> DataFrame:
    """Return the exact count of non-null ``occurrences`` and a ``distinct_estimate`` for each named array column.

    ``rsd`` is the estimate's relative standard deviation. Only fixed-size sketches are shuffled.
    """
    structs = [
        struct(lit(name).alias("dimension"), values.alias("values"))
        for name, values in dimensions.items()
    ]
    exploded = df.select(inline(array(structs))).select(
        "dimension", explode("values").alias("value")
    )
    all_dimensions = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(dimensions))).alias("dimension")
    )
    return (
        exploded.unionByName(all_dimensions, allowMissingColumns=True)
        .groupBy("dimension")
        .agg(
            F.count("value").alias("occurrences"),
            approx_count_distinct("value", rsd).alias("distinct_estimate"),
        )
    )
