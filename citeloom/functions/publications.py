"""Expressions over the fields of a publication record."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    when,
)


def word_count(text: Column) -> Column:
    """Count tokens split on single spaces, including empty ones: ``"One "`` has two and the empty string has one."""
    return size(split(text, " "))


def clean_number(text: Column) -> Column:
    """Keep only the digits and dots in a volume or issue string: ``Vol. 12`` becomes ``.12``."""
    return regexp_replace(text, "[^0-9.]", "")


def citation_count(text: Column) -> Column:
    """Parse a string of one to nine digits as a long; return null for anything else, such as ``n/a`` or ``1,204``."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("long"))


def four_digit_year(text: Column) -> Column:
    """Return the string if it is exactly four digits, otherwise null."""
    return when(text.rlike(r"\A[0-9]{4}\z"), text)


def extract_first_names(authors: Column) -> Column:
    """Extract each author's name up to the first space, preserving order and skipping null names."""
    return transform(
        array_compact(authors["name"]), lambda name: substring_index(name, " ", 1)
    )


def distinct_values(values: Column) -> Column:
    """Return the distinct non-null elements of an array."""
    return array_distinct(array_compact(values))


def primary_domain(fields_of_study: Column) -> Column:
    """Return the primary (first listed) field of study, or null if there is none."""
    return get(fields_of_study, 0)


def build_document_text(title: Column, abstract: Column) -> Column:
    """Concatenate the title and abstract with a space, treating nulls as empty strings."""
    return concat(coalesce(title, lit("")), lit(" "), coalesce(abstract, lit("")))


def doc_type(venue_raw: Column, volume: Column, issue: Column) -> Column:
    """Classify as ``workshop`` (venue like ``WS@Conf``), else ``journal`` (has volume or issue), else ``conference``."""
    has_volume_or_issue = concat_ws("", volume, issue) != ""
    return (
        when(venue_raw.contains("@"), "workshop")
        .when(has_volume_or_issue, "journal")
        .otherwise("conference")
    )
