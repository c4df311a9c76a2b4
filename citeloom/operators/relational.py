"""General-purpose DataFrame transformations shared by the jobs."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, struct

from citeloom.functions.numbers import parse_number, percentage
from citeloom.operators.scaling import repeat_rows, top_rows


def project_fields(df: DataFrame, fields: Mapping[str, str | Column]) -> DataFrame:
    """Select ``{name: source}``. A source is an expression or a path such as ``venue.raw`` or ``authors._id``."""
    return df.select(
        [
            (col(src) if isinstance(src, str) else src).alias(name)
            for name, src in fields.items()
        ]
    )


def drop_columns_matching(df: DataFrame, substring: str = "Unnamed") -> DataFrame:
    """Drop columns whose name contains ``substring``, such as those created by trailing commas in an export."""
    return df.drop(*(name for name in df.columns if substring in name))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object] | str) -> DataFrame:
    """Replace nulls with per-column defaults, or with a single string in all string columns."""
    return df.fillna(defaults if isinstance(defaults, str) else dict(defaults))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that support predicate pushdown."""
    return reduce(lambda acc, name: acc.filter(col(name).isNotNull()), columns, df)


def cast_label(df: DataFrame, column: str) -> DataFrame:
    """Cast a string label to an integer, truncating decimals (``1.0`` gives 1). Non-numeric labels become null."""
    return df.withColumn(column, parse_number(col(column)).try_cast("int"))


def fill_struct_field(
    df: DataFrame, struct_col: str, field: str, value: Column
) -> DataFrame:
    """Fill a null struct field with ``value``, preserving the other fields. Create the struct if it is null."""
    fields = {
        name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names
    }
    fields[field] = coalesce(fields[field], value)
    return df.withColumn(
        struct_col, struct([column.alias(name) for name, column in fields.items()])
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, including nested ones."""
    return df.distinct()


def number_copies(df: DataFrame) -> DataFrame:
    """Number duplicate rows with a 1-based ``copy_number`` and add their total count as ``copies``.

    Duplicates are counted and regenerated rather than sorted, so even a heavily duplicated record shuffles as one row.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return repeat_rows(row_counts, "copies", "copy_number")


def union_all(dfs: Sequence[DataFrame], by_name: bool = False) -> DataFrame:
    """Union DataFrames by column position or by name. When matching by name, missing columns are filled with null."""
    return reduce(partial(_union, by_name=by_name), dfs)


def _union(first: DataFrame, second: DataFrame, by_name: bool) -> DataFrame:
    return (
        first.unionByName(second, allowMissingColumns=True)
        if by_name
        else first.union(second)
    )


def union_distinct(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column position and deduplicate. Columns with mismatched types are cast to string."""
    type_mismatches = [
        len({field.dataType for field in fields}) > 1
        for fields in zip(*(df.schema for df in dfs))
    ]
    aligned = [
        df.select(
            [
                df[name].cast("string") if needs_cast else df[name]
                for name, needs_cast in zip(df.columns, type_mismatches)
            ]
        )
        for df in dfs
    ]
    return union_all(aligned).distinct()


def count_rows(
    df: DataFrame, conditions: Mapping[str, Column], total_col: str = "total_rows"
) -> DataFrame:
    """Return one row with the total row count and the count for each named condition, computed in a single pass."""
    return df.agg(
        F.count("*").alias(total_col),
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def count_by(
    df: DataFrame, key: str, count: str = "count", weight: str | None = None
) -> DataFrame:
    """Count rows per ``key``, or sum the ``weight`` column if one is given."""
    return df.groupBy(key).agg((F.sum(weight) if weight else F.count("*")).alias(count))


def share_by(
    df: DataFrame, key: str, count: str = "count", weight: str | None = None
) -> DataFrame:
    """Return the :func:`count_by` result with each group's ``percentage`` of the total, to one decimal place."""
    counts = count_by(df, key, count, weight)
    return counts.withColumn(
        "percentage", percentage(col(count), counts.agg(F.sum(count)).scalar())
    )


def top_groups(
    df: DataFrame,
    key: str,
    k: int = 10,
    count: str = "count",
    weight: str | None = None,
) -> DataFrame:
    """Return the ``k`` most frequent values of ``key`` with their rank, breaking ties by ascending key."""
    return top_rows(count_by(df, key, count, weight), [desc(count), key], k)


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if no ordering is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
