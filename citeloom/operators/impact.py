"""Compute citation impact metrics for authors, venues and keywords."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    flatten,
    least,
    sort_array,
    struct,
    transform,
    when,
)

from citeloom.functions.publications import citation_count, distinct_values
from citeloom.operators.scaling import skew_join, top_per_group
from citeloom.workspace import materialize


def compute_citation_metrics(papers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute citation metrics per group, where each input row is one paper with its raw ``n_citation`` string.

    Returns ``papers``, ``counted_papers`` (those with a valid count), ``total_citations``, ``h_index`` (the largest
    h such that h papers have at least h citations) and ``citations`` (all counts, descending).

    Groups are pre-aggregated into a frequency table, so a group's final task sees one row per distinct citation count
    regardless of its number of papers. Only ``citations`` grows with the group, and it is pruned unless selected.
    """
    grouped = papers.groupBy(*keys, citation_count(col("n_citation")).alias("_count"))
    return compute_metrics_from_frequencies(
        grouped.agg(F.count("*").alias("_papers")), keys
    ).drop("tally")


def compute_metrics_from_frequencies(
    frequencies: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Derive :func:`compute_citation_metrics` output from ``(_count, _papers)`` pairs, also returned as ``tally``."""
    count = col("_count")
    frequency = col("_papers")
    most_cited_first = Window.partitionBy(*keys).orderBy(count.desc_nulls_last())
    is_valid = count.isNotNull() & (frequency > 0)
    runs = sort_array(collect_list(when(is_valid, struct(count, frequency))), asc=False)
    return (
        frequencies.withColumn("_at_least", F.sum(frequency).over(most_cited_first))
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("papers"),
            F.sum(when(is_valid, frequency).otherwise(0)).alias("counted_papers"),
            F.sum(when(is_valid, frequency * count).otherwise(0)).alias(
                "total_citations"
            ),
            F.max(when(is_valid, least(count, "_at_least")).otherwise(0)).alias(
                "h_index"
            ),
            flatten(
                transform(
                    runs,
                    lambda run: array_repeat(run["_count"], run["_papers"].cast("int")),
                )
            ).alias("citations"),
            runs.alias("tally"),
        )
    )


def compute_cited_group_metrics(papers: DataFrame, key: str) -> DataFrame:
    """Return :func:`compute_citation_metrics` results for groups with at least one valid citation count."""
    return compute_citation_metrics(papers, [key]).filter(col("counted_papers") > 0)


def citations_per_author(authorships: DataFrame, key: str = "author_name") -> DataFrame:
    """Return each author's citation counts in descending order, excluding authors with no valid count."""
    return compute_cited_group_metrics(authorships, key).select(key, "citations")


def h_index(authorships: DataFrame, key: str = "author_name") -> DataFrame:
    """Return each author's ``h_index`` and number of papers ``counted``, excluding authors with no valid count."""
    return compute_cited_group_metrics(authorships, key).select(
        key, col("counted_papers").alias("counted"), "h_index"
    )


def attach_h_index(
    authorships: DataFrame, author_metrics: DataFrame, key: str = "author_name"
) -> DataFrame:
    """Inner join ``authorships`` to the ``author_metrics`` computed from them.

    Authorships with a null key cannot be attributed to an author, so their metrics appear once, with no publication.
    """
    matched = skew_join(authorships, author_metrics, key)
    return matched.unionByName(
        author_metrics.filter(col(key).isNull()), allowMissingColumns=True
    )


def papers_by_author_id(publications: DataFrame) -> DataFrame:
    """Return one ``author_id`` and ``n_citation`` row per distinct author id in each publication."""
    return publications.select(
        explode(distinct_values(col("authors._id"))).alias("author_id"), "n_citation"
    )


def top_keywords_by_field(publications: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent keywords per field of study, with counts of ``papers`` and distinct authors.

    Authors are counted for the top keywords only, which avoids a row for every field, keyword and author.
    """
    keys = ["field_of_study", "keyword"]
    array_cols = {"fos": "fos", "keywords": "keywords", "author_ids": "authors._id"}
    topics = (
        publications.select(
            [
                distinct_values(col(source)).alias(name)
                for name, source in array_cols.items()
            ]
        )
        .select(explode("fos").alias("field_of_study"), "keywords", "author_ids")
        .select("field_of_study", explode("keywords").alias("keyword"), "author_ids")
    )
    counts = topics.groupBy(*keys).agg(F.count("*").alias("papers"))
    top_k = materialize(
        top_per_group(counts, ["field_of_study"], [desc("papers"), "keyword"], k),
        "top-keywords",
    )
    # The skew join splits a hot key across tasks, and deduplicating by author keeps it distributed until the count.
    authors = skew_join(topics, top_k, keys).select(
        *top_k.columns, explode_outer("author_ids").alias("author_id")
    )
    grouped = authors.distinct().groupBy("field_of_study", "rank", "keyword", "papers")
    return grouped.agg(F.count("author_id").alias("author_count"))
