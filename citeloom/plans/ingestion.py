"""Ingest raw dumps, feeds and CSV files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get
from pyspark.sql.types import StructType

from citeloom.operators import flights, relational
from citeloom.operators.scaling import ensure_parallelism
from citeloom.sources import dumps, feed
from citeloom.sources.csv_lines import parse_csv_lines
from citeloom.sources.files import Paths, scan_csv
from citeloom.sources.tables import read_table
from citeloom.workspace import new_run_dir

_DUMP_OVERVIEW_SCHEMA = """_id string, title string, year string, n_citation string, venue struct<type string>,
                    authors array<string>, `references` array<string>"""


def dump_to_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the dumps to JSON Lines files, then read them back and return a summary of each record."""
    output_dir = new_run_dir(spark, "json-lines")
    dumps.write_json_lines(
        dumps.assemble_dump_fragments(read_table(spark, data_dir, "dump_lines")),
        output_dir,
    )
    return dumps.read_converted_dump(
        spark, output_dir, StructType.fromDDL(_DUMP_OVERVIEW_SCHEMA)
    ).select(
        "_id",
        "title",
        "year",
        "n_citation",
        col("venue.type").alias("venue_type"),
        array_size("authors").alias("author_count"),
        array_size("references").alias("reference_count"),
    )


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the feed's nested schema, including undeclared fields, and report how often each field is populated."""
    return feed.infer_json_schema(
        ensure_parallelism(read_table(spark, data_dir, "publication_feed"))
    )


def read_feed_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed with the declared schema, and return each line's ``accepted`` flag and main parsed fields."""
    lines = feed.load_feed(
        ensure_parallelism(read_table(spark, data_dir, "publication_feed")),
        new_run_dir(spark, "feed"),
    )
    return lines.select(
        "line_id",
        (col("status") == "accepted").alias("accepted"),
        "_id",
        "title",
        "year",
        "n_citation",
        col("venue.name_d").alias("venue_name_d"),
        col("venue.type").alias("venue_type"),
        get("authors.name", 0).alias("first_author"),
        array_size("authors.name").alias("author_count"),
    )


def _clean_flights(raw_df: DataFrame) -> DataFrame:
    return relational.cast_label(
        flights.complete_flights(flights.select_flight_columns(raw_df)), "cancelled"
    )


def load_flight_files(spark: SparkSession, files: Paths) -> DataFrame:
    """Load complete flight records from yearly CSV files with headers: ten columns, with ``cancelled`` cast to int."""
    return _clean_flights(scan_csv(spark, files))


def flight_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flights as :func:`load_flight_files` does, but from the raw CSV lines in the ``flight_lines`` table."""
    return _clean_flights(parse_csv_lines(read_table(spark, data_dir, "flight_lines")))
