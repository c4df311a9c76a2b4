"""Entity resolution for publications and authors across spelling variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citeloom.operators import catalog, cleaning, persons
from citeloom.sources.tables import read_publications, read_table


def catalog_venue_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each titled publication missing a venue name to the first catalog entry with a venue and similar title."""
    publications = read_publications(spark, data_dir, "title", "venue.name_d")
    missing_venue = (
        publications.filter(col("venue.name_d").isNull() & (col("title") != ""))
        .drop("venue")
        .distinct()
    )
    return catalog.match_venues(
        missing_venue, read_table(spark, data_dir, "catalog_entries")
    ).drop("title")


def catalog_author_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each publication missing an author name, return the authors of all catalog entries with the same title."""
    missing_names = cleaning.filter_missing_author_name(
        read_publications(spark, data_dir, "title", "authors.name")
    )
    entries = read_table(spark, data_dir, "catalog_entries")
    return catalog.match_authors_by_title(
        missing_names.drop("authors").distinct(), entries
    ).drop("title")


def disambiguate_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each authorship to a person and include the evidence for the match."""
    author_fields = (
        f"authors.{name}" for name in ("_id", "name", "org", "orcid", "email")
    )
    publications = read_publications(
        spark, data_dir, "title", "fos", *author_fields
    ).distinct()
    return persons.disambiguate_authors(
        publications, read_table(spark, data_dir, "title_searches")
    )
