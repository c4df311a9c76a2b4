"""Exploratory analysis of raw publications: profiles, counts, distributions and duplicates."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from citeloom.functions.publications import (
    citation_count,
    four_digit_year,
    primary_domain,
)
from citeloom.operators import cleaning, profiling, relational
from citeloom.operators.scaling import top_rows
from citeloom.sources.tables import read_publications

log = logging.getLogger(__name__)

REPORTED_PERCENTILES = (25, 50, 75, 90, 99)


@dataclass(frozen=True)
class Profile:
    """A table profile: the schema tree, preview records and summary statistics for each string column."""

    schema: str
    records: DataFrame
    columns: DataFrame


def profile(df: DataFrame, num_records: int = 5) -> Profile:
    """Profile a DataFrame. Statistics cover all rows; ``num_records`` only limits the preview."""
    return Profile(
        df.schema.treeString(),
        relational.preview(df, num_records),
        profiling.profile_columns(df),
    )


def profile_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for each string column of the raw publications, and log the schema and five records."""
    table_profile = profile(read_publications(spark, data_dir))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Schema:\n%s\nFirst records:\n%s",
            table_profile.schema,
            "\n".join(table_profile.records.toJSON().collect()),
        )
    return table_profile.columns


def preview_publications(
    spark: SparkSession, data_dir: str, num_records: int = 5
) -> DataFrame:
    """Return the first raw records by ``_id``, with their ``position``, author names and short venue name."""
    preview = top_rows(
        relational.preview(read_publications(spark, data_dir), num_records, ["_id"]),
        ["_id"],
        num_records,
    )
    return preview.select(
        col("rank").alias("position"),
        *("_id", "title", "abstract"),
        col("authors.name").alias("author_names"),
        col("venue.raw").alias("venue_raw"),
        *(
            "year",
            "n_citation",
            "lang",
            "volume",
            "issue",
            "page_start",
            "page_end",
            "issn",
            "isbn",
            "doi",
            "pdf",
        ),
        *("fos", "keywords", "references", "url"),
    )


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all records, English records and the records remaining after each successive cleaning rule."""
    fields = ("lang", "title", "authors.name", "issn", "volume", "issue")
    return cleaning.cleaning_counts(read_publications(spark, data_dir, *fields))


def flatten_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record's venue fields, author ids and primary domain into top-level columns."""
    return relational.project_fields(
        read_publications(spark, data_dir),
        {
            "_id": "_id",
            "venue_id": "venue._id",
            "venue_name_d": "venue.name_d",
            "venue_raw": "venue.raw",
            "venue_publisher": "venue.publisher",
            "venue_type": "venue.type",
            "author_ids": "authors._id",
            "primary_domain": primary_domain(col("fos")),
        },
    )


def number_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the records within each publication ``_id`` to audit duplicates before a load."""
    numbered = relational.number_copies(read_publications(spark, data_dir, "title"))
    return numbered.select("_id", col("copy_number").cast("int"), "copies", "title")


def citation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of citation counts with automatically chosen equal-width bins."""
    return profiling.histogram(
        read_publications(spark, data_dir, "n_citation"),
        citation_count(col("n_citation")),
    )


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and tail quantiles of citation counts, overall (``all``) and per year."""
    year_groups = array(lit("all"), four_digit_year(col("year")))
    citation_counts = (
        read_publications(spark, data_dir, "year", "n_citation")
        .withColumn("citations", citation_count(col("n_citation")))
        .select(explode(year_groups).alias("year_group"), "citations")
        .dropna()
    )
    return profiling.approx_quantiles(
        citation_counts, "year_group", "citations", REPORTED_PERCENTILES
    )


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of a load's publications, authors, organisations, venues, keywords and fields."""
    return profiling.approx_distinct_sizes(
        read_publications(spark, data_dir),
        {
            "publication": array("_id"),
            "author_id": col("authors._id"),
            "author_name": col("authors.name"),
            "organisation": col("authors.org"),
            "venue": array("venue._id"),
            "keyword": col("keywords"),
            "field_of_study": col("fos"),
        },
    )
