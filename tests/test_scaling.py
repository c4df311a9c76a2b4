"""Check that query plans handle skewed keys, prune columns and avoid unbounded collects."""

from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    floor,
    greatest,
    lead,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from citeloom import workspace
from citeloom.operators import relational, scaling, sequences
from citeloom.plans import exploration, flights, graphs, impact, search, text
from tests.support import assert_same_rows, physical_plan, rows, settings

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 60,000 rows, a third of which have key 0."""
    id_col = col("id")
    return spark.range(60_000, numPartitions=12).withColumn(
        "key", when(id_col % 3 == 0, 0).otherwise(id_col % 997)
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_with_aggregate_splits_hot_key(spark, skewed, how):
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        joined_df = scaling.skew_join(skewed, skewed.groupBy("key").count(), "key", how)
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in physical_plan(joined_df)


def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, skewed):
    right_df = spark.range(1050).select(
        greatest(col("id") - 49, lit(0)).alias("key"), col("id").alias("other")
    )
    checksum = count("*"), F.sum(F.hash("key", "id", "other"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = scaling.salted_join(skewed, right_df, "key")
        unsalted_df = skewed.join(right_df, "key")
        assert salted_df.columns == unsalted_df.columns and rows(
            salted_df.agg(*checksum)
        ) == rows(unsalted_df.agg(*checksum))
        assert (
            largest_partition_fraction(salted_df)
            < 0.35
            < 0.9
            < largest_partition_fraction(unsalted_df)
        )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top_df = scaling.top_per_group(skewed, ["key"], [desc("id")], 2)
    assert "Partial" in physical_plan(top_df).partition("Exchange")[2]
    assert rows(top_df.filter("key = 0").select("id", "rank")) == [
        (59_997, 1),
        (59_994, 2),
    ]


def test_duplicate_row_numbering_is_distributed_across_partitions(spark):
    numbered_df = relational.number_copies(
        spark.range(205_000).select(lit("same").alias("title"))
    )
    assert largest_partition_fraction(numbered_df) < 0.25
    assert rows(
        numbered_df.agg(count("*"), count_distinct("copy_number"), F.max("copy_number"))
    ) == [(205_000,) * 3]


def test_bucketed_windows_match_standard_windows(skewed):
    df = skewed.withColumn("at", nullif("id", lit(3))).withColumn(
        "mark", when(col("id") % 5000 == 0, col("id"))
    )
    bucket = floor(col("at") / 1000)
    window = Window.partitionBy("key").orderBy("at")
    expected_df = df.select("*", row_number().over(window), lead("at").over(window))
    assert_same_rows(
        sequences.number_within_key(df, ["key"], "at", bucket), expected_df
    )
    expected_df = df.select(
        "*", F.max("mark").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    assert_same_rows(
        sequences.greatest_before(df, ["key"], "at", bucket, "mark"), expected_df
    )


def test_bounded_collects_reject_oversized_input_instead_of_truncating(spark):
    assert (
        len(scaling.collect_bounded(spark.range(3), 3, "rows"))
        == len(scaling.arrow_if_small(spark.range(3), 3))
        == 3
    )
    assert scaling.arrow_if_small(spark.range(4), 3) is None
    with pytest.raises(scaling.TooLargeError):
        scaling.collect_bounded(spark.range(4), 3, "rows")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_isolated_session_inherits_config_without_modifying_parent(spark):
    # getOrCreate() copies this application-level setting into the active session's config.
    SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "12345", "fs.example.option": "on"}
    ):
        isolated_session = workspace.create_isolated_session(
            spark, {"spark.sql.shuffle.partitions": "3"}
        )
    assert isolated_session.conf.get("spark.sql.files.maxPartitionBytes") == "12345"
    assert isolated_session.conf.get("fs.example.option") == "on"
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (isolated_session, spark)
    ] == ["3", "8"]


@pytest.mark.parametrize(
    "query", [graphs.top_authors, flights.top_carriers, search.top_similar_articles]
)
def test_top_k_queries_avoid_global_sort(spark, tiny_dir, query):
    plan = physical_plan(query(spark, tiny_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [
        (exploration.flatten_publications, 0),
        (exploration.approx_dimension_sizes, 0),
        (impact.h_index_by_author_id, 0),
        (graphs.english_authorship_triplets, 0),
        (graphs.coauthor_pairs, 0),
        (graphs.organisation_domains, 0),
        (text.tokenize_corpus, 1),
        (text.sql_title_term_counts, 1),
        (text.embed_with_stored_model, 1),
    ],
)
def test_plans_prune_nested_fields_and_avoid_slow_operators(
    spark, tiny_dir, query, python_steps
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = physical_plan(query(spark, tiny_dir))
    assert not any(
        operator in plan
        for operator in (
            "BatchEvalPython",
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
        )
    )
    assert "avatar" not in plan and "online_issn" not in plan
    assert plan.count("ArrowEvalPython") == python_steps


def test_h_index_avoids_collect_list(spark, tiny_dir):
    assert "collect_list" not in physical_plan(
        impact.h_index_by_author_id(spark, tiny_dir)
    )
