import random
from pathlib import Path
from urllib.parse import urlparse

from citeloom.operators.components import connected_components
from citeloom.operators.sequences import number_rows, total_before
from citeloom.sources.files import create_inline_table
from citeloom.workspace import Scratch
from tests.support import assert_same_rows, rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_connected_components_finds_chain_and_star_across_partitions(spark):
    chain = random.Random(0).sample(range(100, 250), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(3, 40)),
        (1, 1),
        (2, None),
        (50, 3),
    ]
    with settings(spark, NO_COALESCE_CONF), Scratch(spark, "test") as scratch:
        actual = rows(
            connected_components(
                create_inline_table(spark, edges, "src long, dst long"), scratch
            )
        )
    assert_same_rows(
        actual,
        [
            *((node, 100) for node in range(101, 250)),
            *((node, 3) for node in [*range(4, 40), 50]),
        ],
    )


def test_row_numbers_and_prefix_sums_span_range_partitions(spark):
    df = spark.range(200).selectExpr("id * 7 % 200 AS key")
    with settings(spark, NO_COALESCE_CONF), Scratch(spark, "test") as scratch:
        assert_same_rows(
            number_rows(df, ["key"], scratch), [(key, key) for key in range(200)]
        )
        assert_same_rows(
            total_before(df, ["key"], "key", scratch),
            [(key, sum(range(key))) for key in range(200)],
        )


def test_scratch_deletes_tables_on_exit_and_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    with Scratch(spark, "test") as scratch:
        stored_df = scratch.store(spark.range(3))
        retained_df = scratch.keep(stored_df)
        files = [Path(urlparse(file).path) for file in stored_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and retained_df.count() == 3
    assert {key: spark.conf.get(key) for key in original_conf} == original_conf
