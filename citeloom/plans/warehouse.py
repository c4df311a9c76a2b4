"""Load the publication warehouse."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, when

from citeloom.operators import warehouse
from citeloom.operators.relational import union_all
from citeloom.operators.scaling import ensure_parallelism
from citeloom.sources import dumps, feed
from citeloom.sources.files import sink_parquet
from citeloom.sources.schemas import PUBLICATION
from citeloom.sources.tables import read_publications, read_table
from citeloom.workspace import Scratch, new_run_dir, run_concurrently


class Warehouse(NamedTuple):
    """The fact table and its three dimension tables, each stored in a directory named after its field."""

    fact: DataFrame
    author: DataFrame
    keyword: DataFrame
    field_of_study: DataFrame


def load_warehouse(publications: DataFrame, output: str) -> Warehouse:
    """Overwrite the fact table and the three dimensions under ``output``, and return the stored tables."""
    tables = Warehouse(
        fact=warehouse.publication_fact(ensure_parallelism(publications)),
        author=warehouse.dim_author(publications),
        keyword=warehouse.dim_keyword(publications),
        field_of_study=warehouse.dim_field_of_study(publications),
    )
    write_tasks = [
        partial(sink_parquet, table, f"{output}/{name}")
        for name, table in tables._asdict().items()
    ]
    return Warehouse(*run_concurrently(publications.sparkSession, write_tasks))


def load_raw_input(
    dump_fragments: DataFrame, json_lines: DataFrame, output: str
) -> tuple[Warehouse, DataFrame]:
    """Load raw dumps and JSON Lines, overwriting the warehouse and its ``quarantine`` table, and return both.

    Unrepairable dump records and lines that do not match the publication schema never fail the load. They are
    quarantined with their ``raw_text`` and, for dump records, their ``dump_name``. Records are not cleaned or merged.
    """
    converted = dumps.normalize_json_dump(dump_fragments).withColumnRenamed(
        "record", "payload"
    )
    parsed = feed.parse_records(
        union_all([converted, json_lines.select("payload")], by_name=True)
    )
    raw_text = when(col("record").isNull(), coalesce("piece", "payload")).alias(
        "raw_text"
    )
    with Scratch(json_lines.sparkSession, "raw-input") as scratch:
        staged = scratch.store(parsed.select("dump_name", raw_text, "record.*"))
        rejected = staged.select("dump_name", "raw_text").dropna(subset=["raw_text"])
        publications = staged.filter(col("raw_text").isNull()).select(
            *PUBLICATION.names
        )
        return load_warehouse(publications, output), sink_parquet(
            rejected, f"{output}/quarantine"
        )


def raw_files_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from the stored dump lines and feed payloads, and return the union of its five tables."""
    fragments = dumps.assemble_dump_fragments(read_table(spark, data_dir, "dump_lines"))
    lines = feed.to_payload_lines(
        ensure_parallelism(read_table(spark, data_dir, "publication_feed"))
    )
    tables, quarantine = load_raw_input(
        fragments, lines, new_run_dir(spark, "warehouse")
    )
    outputs = {
        "fact": tables.fact.selectExpr("_id", "author_rank", "author_id AS value"),
        "author": tables.author.withColumnRenamed("author_id", "value"),
        "keyword": tables.keyword.toDF("value"),
        "field_of_study": tables.field_of_study.toDF("value"),
        "quarantine": quarantine.selectExpr(
            "if(dump_name IS NULL, raw_text, NULL) AS value"
        ),
    }
    return union_all(
        [df.select(lit(name).alias("table_name"), "*") for name, df in outputs.items()],
        by_name=True,
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and return the main columns of the stored fact table."""
    fact = load_warehouse(
        read_publications(spark, data_dir), new_run_dir(spark, "warehouse")
    ).fact
    return fact.select(
        "_id",
        "author_rank",
        "author_id",
        "title",
        "year",
        "n_citation",
        col("venue.raw").alias("venue_raw"),
        size("authors._id").alias("author_count"),
    )


def dim_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of author ID and position in the author list."""
    return warehouse.dim_author(read_publications(spark, data_dir, "authors._id"))


def dim_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keywords of publications with at least one author."""
    return warehouse.dim_keyword(
        read_publications(spark, data_dir, "authors._id", "keywords")
    )


def dim_field_of_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct fields of study of publications with at least one author."""
    return warehouse.dim_field_of_study(
        read_publications(spark, data_dir, "authors._id", "fos")
    )
