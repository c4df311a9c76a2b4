"""Readers for the tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.sources import paths
from citeloom.sources.files import scan_json_typed, scan_parquet
from citeloom.sources.schemas import PUBLICATION, prune_schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return scan_parquet(spark, f"{data_dir}/{name}.parquet")


def scan_publications(spark: SparkSession, path: str, *fields: str) -> DataFrame:
    """Read publications as Parquet if ``path`` ends in ``.parquet``, otherwise as JSON Lines, skipping invalid lines.

    If ``fields`` (dotted, such as ``authors.name``) are given, only those and ``_id`` are read. Spark cannot push
    column pruning below a deduplication, so jobs specify their required fields here.
    """
    schema = prune_schema(PUBLICATION, ("_id", *fields)) if fields else PUBLICATION
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    return scan_json_typed(spark, path, PUBLICATION).to(schema)


def read_publications(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """The publications of a data folder, kept as ``publications.parquet`` or as ``publications.jsonl``."""
    parquet_path = f"{data_dir}/publications.parquet"
    jsonl_path = f"{data_dir}/publications.jsonl"
    use_jsonl = not paths.exists(spark, parquet_path) and paths.exists(
        spark, jsonl_path
    )
    return scan_publications(spark, jsonl_path if use_jsonl else parquet_path, *fields)
