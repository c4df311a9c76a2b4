"""Helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from citeloom.sources.schemas import PUBLICATION


def load(data_dir, table):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def load_distinct_records(data_dir, table="publications"):
    return list({record["_id"]: record for record in load(data_dir, table)}.values())


def publications(spark, *records):
    """Build a DataFrame with the full publication schema from dicts containing a subset of its fields."""
    records_with_ids = [
        {"_id": f"p{index}", **record} for index, record in enumerate(records)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records_with_ids, to_arrow_schema(PUBLICATION)),
        PUBLICATION,
    )


def byline(*author_ids):
    return [{"_id": author_id, "name": author_id} for author_id in author_ids]


def rows(df):
    return [tuple(row) for row in df.collect()]


def column(df, name):
    return [row[name] for row in df.collect()]


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, (int, float)):
        return (1, float(f"{value:.6g}") if isinstance(value, float) else value)
    return (0, "") if value is None else (3, str(value))


def _same(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_same, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats use a 1e-9 tolerance."""
    actual, expected = (
        sorted(dataset if isinstance(dataset, list) else rows(dataset), key=_sort_key)
        for dataset in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _same(actual_row, expected_row), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in a directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.execute(sql)
        return [description[0] for description in result.description], result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert df.columns == expected_columns
    assert_same_rows(df, expected_rows)


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
