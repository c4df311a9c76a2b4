"""Readers and writers for JSON Lines, CSV and Parquet."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeloom.functions.json_text import parse_json_struct
from citeloom.operators.relational import union_all
from citeloom.operators.scaling import with_computed
from citeloom.sources.paths import get_save_mode

Paths = str | Sequence[str]

# Quotes inside a quoted field are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def as_list(paths: Paths) -> list[str]:
    """Normalize a single path or a sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def scan_json(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read JSON Lines and infer their nested schema, which costs one extra pass."""
    return spark.read.json(as_list(paths))


def scan_json_typed(spark: SparkSession, paths: Paths, schema: StructType) -> DataFrame:
    """Read JSON Lines with an explicit schema: extra keys are dropped and missing keys are null.

    Lines that are not a single JSON object matching the schema are dropped without failing the job. To quarantine them
    with their raw text, load the files with :func:`citeloom.sources.feed.load_feed`.
    """
    records = with_computed(
        spark.read.text(as_list(paths)),
        "record",
        parse_json_struct(col("value"), schema),
    )
    return records.where(col("record").isNotNull()).select("record.*")


def scan_csv(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read CSV files with headers into string columns, and union them by column name.

    Headers may differ between paths. Files under one directory or glob must have the same header, which is validated.
    Empty lines and repeated headers, such as those left by concatenating files, are skipped.
    """
    reader = spark.read.options(header=True, enforceSchema=False, **CSV_DIALECT)
    return union_all(
        [_drop_repeated_headers(reader.csv(path)) for path in as_list(paths)],
        by_name=True,
    )


def _drop_repeated_headers(df: DataFrame) -> DataFrame:
    # Spark generates the name _c<index> for an empty header field.
    named_columns = [
        name for index, name in enumerate(df.columns) if name != f"_c{index}"
    ]
    return df.where(
        array([col(f"`{name}`") for name in named_columns]) != lit(named_columns)
    )


def scan_parquet(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read a Parquet table, including any vector columns."""
    return spark.read.parquet(*as_list(paths))


def create_inline_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a search query. Uses Arrow to avoid a Python worker task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def sink_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back. Overwrites a previous table at ``path``, but never unrelated files."""
    df.write.parquet(
        path,
        mode=get_save_mode(df.sparkSession, path),
        partitionBy=list(partition_by) or None,
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(
    df: DataFrame, path: str, header: bool = False, single_file: bool = True
) -> None:
    """Write ``df`` as CSV to a new directory, preserving row order.

    Use ``single_file`` for reports of bounded size, such as the hits of one search. Otherwise, each task writes its
    own part file, and the file names sort in row order.
    """
    (df.coalesce(1) if single_file else df).write.options(
        header=header, **CSV_DIALECT
    ).csv(path)
