"""Data quality rules for publication records.

Values are not trimmed, and a null fails every rule. Each rule is available as a predicate (for counting) and a filter.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exists,
    lit,
    size,
    when,
)

from citeloom.functions.publications import clean_number, doc_type, word_count
from citeloom.operators.relational import dedup_rows

NUMBERING_COLUMNS = ("volume", "issue")

# Placeholders that source systems use for missing values.
PLACEHOLDERS = ("", "null")


def is_valid(min_words: int = 2) -> Column:
    """Check that ``authors`` is not null (it may be empty) and the title has at least ``min_words`` words."""
    return col("authors").isNotNull() & (word_count(col("title")) >= min_words)


def has_numeric_issn() -> Column:
    """Check that the ISSN contains only digits, which excludes ``1234-5678`` and a trailing ``X``."""
    return col("issn").rlike(r"\A[0-9]+\z")


def has_values(columns: Sequence[str] = NUMBERING_COLUMNS) -> Column:
    """Check that none of ``columns`` is null or a placeholder."""
    return reduce(operator.and_, (~col(name).isin(*PLACEHOLDERS) for name in columns))


def has_author() -> Column:
    """Check that ``authors`` is non-empty. Null elements count."""
    return size("authors._id") > 0


def has_nameless_author() -> Column:
    """Check whether any author is null or has a null name. An empty string does not count as missing."""
    return exists("authors.name", lambda name: name.isNull())


def filter_valid_publications(publications: DataFrame, min_words: int = 2) -> DataFrame:
    """Drop records with null ``authors`` or a title of fewer than ``min_words`` words, such as ``Editorial``."""
    return publications.filter(is_valid(min_words))


def filter_numeric_issn(publications: DataFrame) -> DataFrame:
    """Keep records whose ISSN contains only digits."""
    return publications.filter(has_numeric_issn())


def filter_present(
    publications: DataFrame, columns: Sequence[str] = NUMBERING_COLUMNS
) -> DataFrame:
    """Keep records with no null or placeholder values in ``columns``."""
    return publications.filter(has_values(columns))


def filter_missing_author_name(publications: DataFrame) -> DataFrame:
    """Keep records with at least one null author name."""
    return publications.filter(has_nameless_author())


def filter_language(publications: DataFrame, lang: str = "en") -> DataFrame:
    """Keep records whose language code exactly matches ``lang``."""
    return publications.filter(col("lang") == lang)


def get_distinct_valid_publications(publications: DataFrame) -> DataFrame:
    """Return the deduplicated valid records, which are the input to most analyses."""
    return dedup_rows(filter_valid_publications(publications))


def clean_publications(publications: DataFrame) -> DataFrame:
    """Apply all quality rules, deduplicate, and normalize volume and issue to numbers, keeping all columns."""
    valid_records = get_distinct_valid_publications(
        filter_present(filter_numeric_issn(publications))
    )
    return valid_records.withColumns(
        {name: clean_number(col(name)) for name in NUMBERING_COLUMNS}
    )


def cleaning_counts(publications: DataFrame) -> DataFrame:
    """Return one row with the total record count and the count after each successive rule, using a single scan."""
    valid = is_valid()
    numeric_issn = has_numeric_issn()
    row_count = col("count")
    record_counts = publications.groupBy(*publications.columns).count()
    return record_counts.agg(
        coalesce(F.sum(row_count), lit(0)).alias("total_rows"),
        coalesce(F.sum(when(col("lang") == "en", row_count)), lit(0)).alias(
            "english_rows"
        ),
        count("*").alias("distinct_rows"),
        count_if(valid).alias("valid_rows"),
        count_if(valid & has_nameless_author()).alias("missing_name_rows"),
        count_if(valid & numeric_issn).alias("numeric_issn_rows"),
        count_if(valid & numeric_issn & has_values()).alias("complete_rows"),
    )


def classify_doc_type(publications: DataFrame) -> DataFrame:
    """Add ``doc_type``: ``workshop``, ``journal`` or ``conference``."""
    return publications.withColumn(
        "doc_type", doc_type(col("venue.raw"), col("volume"), col("issue"))
    )
