"""Warehouse star schema: a fact table at authorship grain, with author, keyword and field of study dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    struct,
)

from citeloom.operators.cleaning import has_author

# Source array column in the publications table for each dimension.
DIMENSION_SOURCES = {
    "author": "authors._id",
    "keyword": "keywords",
    "field_of_study": "fos",
}

_AUTHOR_COLUMNS = {"_id": "author_id", "name": "author_name", "org": "author_org"}


def author_rank(publications: DataFrame, keep_authorless: bool = False) -> DataFrame:
    """Explode ``authors`` into one row per ``author``, with the 1-based position as ``author_rank``.

    Records without authors are dropped, unless ``keep_authorless`` is set, which keeps one row with a null rank.
    """
    explode = posexplode_outer if keep_authorless else posexplode
    exploded = publications.select(
        "*", explode("authors").alias("author_rank", "author")
    )
    return exploded.withColumn("author_rank", col("author_rank") + 1)


def explode_authors(
    publications: DataFrame, keep_authorless: bool = False
) -> DataFrame:
    """Return one row per authorship, with the publication fields, ``author_rank`` and the author's id, name and org.

    The ``authors`` array is dropped because repeating it for each author makes the output quadratic in its length.
    """
    author_fields = publications.schema["authors"].dataType.elementType.names
    columns = {
        column: col("author")[field]
        for field, column in _AUTHOR_COLUMNS.items()
        if field in author_fields
    }
    return (
        author_rank(publications, keep_authorless)
        .withColumns(columns)
        .drop("authors", "author")
    )


def publication_fact(publications: DataFrame) -> DataFrame:
    """Build the fact table: one row per authorship, with all publication fields, ``author_rank`` and ``author_id``."""
    return (
        author_rank(publications)
        .withColumn("author_id", col("author._id"))
        .drop("author")
    )


def dim_author(publications: DataFrame) -> DataFrame:
    """Return the distinct ``author_id`` and ``author_rank`` pairs, including null ids."""
    author_positions = publications.select(
        posexplode("authors._id").alias("place", "author_id")
    )
    return author_positions.select(
        "author_id", (col("place") + 1).alias("author_rank")
    ).distinct()


def _list_dimension(publications: DataFrame, dimension: str) -> DataFrame:
    # Yields the same values as the fact table without first duplicating each array for every author.
    return (
        publications.filter(has_author())
        .select(F.explode(DIMENSION_SOURCES[dimension]).alias(dimension))
        .distinct()
    )


def dim_keyword(publications: DataFrame) -> DataFrame:
    """Return the distinct keywords, including null, of publications that have an author."""
    return _list_dimension(publications, "keyword")


def dim_field_of_study(publications: DataFrame) -> DataFrame:
    """Return the distinct fields of study, including null, of publications that have an author."""
    return _list_dimension(publications, "field_of_study")


def dimension_members(publications: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot non-null dimension values of records with an author to ``dimension``, ``member`` and ``extra_cols``."""
    dimension_structs = [
        struct(
            lit(dimension).alias("dimension"), array_compact(source).alias("members")
        )
        for dimension, source in DIMENSION_SOURCES.items()
    ]
    return (
        publications.filter(has_author())
        .select(inline(array(dimension_structs)), *extra_cols)
        .select("dimension", F.explode("members").alias("member"), *extra_cols)
    )
