import random
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from citeloom.operators import profiling
from citeloom.plans import exploration
from citeloom.sources.tables import read_publications
from tests.support import load, rows


def collect_histogram(spark, values, **options):
    df = spark.createDataFrame([(value,) for value in values], "value long")
    return sorted(rows(profiling.histogram(df, col("value"), **options)))


@pytest.mark.parametrize("largest", [37, 900_000_007])
def test_automatic_bins_match_numpy(spark, largest):
    rng = random.Random(largest)
    values = [int(largest * rng.random() ** 3) - 5 for _ in range(502)]
    counts, edges = np.histogram(values, bins="auto")
    actual = collect_histogram(spark, [*values, None])
    assert [(row[0], row[1], row[4]) for row in actual] == [
        (b, len(counts), n) for b, n in enumerate(counts) if n
    ]
    assert [row[2] for row in actual] == pytest.approx(edges[:-1][counts > 0])


def test_histogram_handles_degenerate_columns(spark):
    assert collect_histogram(spark, [None]) == []
    assert collect_histogram(spark, [4, 4]) == [(0, 1, 3.5, 4.5, 2)]
    assert collect_histogram(spark, [0] * 7 + [8]) == [
        (0, 4, 0.0, 2.0, 7),
        (3, 4, 6.0, 8.0, 1),
    ]
    assert collect_histogram(spark, [0, 5, 10], bins=2) == [
        (0, 2, 0.0, 5.0, 1),
        (1, 2, 5.0, 10.0, 2),
    ]


def test_profile_includes_nested_schema_and_five_records(spark, awkward_dir):
    profile = exploration.profile(read_publications(spark, awkward_dir))
    assert "name_d: string" in profile.schema
    assert profile.records.count() == 5


def test_approximate_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for record in load(data_dir, "publications"):
        if re.fullmatch("[0-9]{1,9}", record["n_citation"] or ""):
            groups["all"].append(int(record["n_citation"]))
            if re.fullmatch("[0-9]{4}", record["year"] or ""):
                groups[record["year"]].append(int(record["n_citation"]))

    actual = rows(exploration.approx_citation_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (group, p) for group in groups for p in (25, 50, 75, 90, 99)
    )
    for group, percentile, n, value in actual:
        counts = sorted(groups[group])
        target_rank = n * percentile / 100
        tolerance = 0.001 * n + 1
        assert n == len(counts) and value in counts
        assert (
            bisect_left(counts, value) + 1 - tolerance
            <= target_rank
            <= bisect_right(counts, value) + tolerance
        )


def test_cardinality_estimates_are_close_to_exact_counts(spark, data_dir):
    records = load(data_dir, "publications")
    authors = [
        author for record in records for author in record["authors"] or [] if author
    ]
    values = {
        "publication": [record["_id"] for record in records],
        "author_id": [author["_id"] for author in authors],
        "author_name": [author["name"] for author in authors],
        "organisation": [author["org"] for author in authors],
        "venue": [record["venue"]["_id"] for record in records if record["venue"]],
        "keyword": [word for record in records for word in record["keywords"] or []],
        "field_of_study": [
            field for record in records for field in record["fos"] or []
        ],
    }
    actual = rows(exploration.approx_dimension_sizes(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(values)
    for dimension, occurrences, estimate in actual:
        non_null_values = [value for value in values[dimension] if value is not None]
        assert occurrences == len(non_null_values)
        assert estimate == pytest.approx(len(set(non_null_values)), rel=0.05, abs=2)


def test_cardinality_estimates_ignore_duplicates_and_include_empty_dimensions(spark):
    unique_df = spark.range(200_000).select(col("id").cast("string"))
    dimensions = {"many": array("id"), "none": array(lit(None).cast("string"))}
    baseline = sorted(rows(profiling.approx_distinct_sizes(unique_df, dimensions)))
    with_duplicates = sorted(
        rows(
            profiling.approx_distinct_sizes(
                unique_df.union(unique_df).repartition(3), dimensions
            )
        )
    )
    assert baseline[0][2] == with_duplicates[0][2] == pytest.approx(200_000, rel=0.05)
    assert baseline[1] == with_duplicates[1] == ("none", 0, 0)
