import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error, substring_index, when

from citeloom.operators import merge
from citeloom.plans import maintenance, streams
from citeloom.plans.streams_sql import STREAM_H_INDEX
from citeloom.plans.text import read_tokenizer, read_word_model
from citeloom.sources.files import create_inline_table
from citeloom.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable, init_table
from citeloom.sources.schemas import FEED_LINE, PUBLICATION
from citeloom.sources.tables import read_publications, read_table
from citeloom.streaming import publications
from citeloom.streaming.files import Landing, redeliver
from tests import support
from tests.awkward_tables import day
from tests.support import assert_same_rows, byline, rows

KEY_VALUE_SCHEMA = "id int, value string"
VERSIONED_SCHEMA = "id int, value string, at int"


def test_upsert_replaces_matches_and_null_keys_never_match(spark):
    target = create_inline_table(
        spark, [(1, "a"), (2, "b"), (None, "x")], KEY_VALUE_SCHEMA
    )
    changes = create_inline_table(
        spark, [(2, "c"), (3, "d"), (None, "y"), (None, "y")], KEY_VALUE_SCHEMA
    )
    expected = [(1, "a"), (2, "c"), (3, "d"), (None, "x"), (None, "y"), (None, "y")]
    assert_same_rows(merge.upsert(target, changes, ["id"]), expected)


def test_ordered_upsert_ignores_stale_changes_and_is_idempotent(spark):
    target = create_inline_table(
        spark, [(1, "newer", 5), (2, "tie", 5)], VERSIONED_SCHEMA
    )
    changes = create_inline_table(
        spark,
        [(1, "stale", 4), (2, "wins", 5), (3, "old", None), (3, "new", 1)],
        VERSIONED_SCHEMA,
    )
    merged = merge.upsert(target, changes, ["id"], ["at"])
    assert_same_rows(merged, [(1, "newer", 5), (2, "wins", 5), (3, "new", 1)])
    assert_same_rows(merge.upsert(merged, changes, ["id"], ["at"]), merged)


def test_upsert_rejects_duplicate_keys_without_ordering(spark):
    changes = create_inline_table(spark, [(1, "a"), (1, "b")], KEY_VALUE_SCHEMA)
    with pytest.raises(Exception, match="Several changes and no order"):
        merge.upsert(changes.limit(0), changes, ["id"]).collect()


def test_scd2_merge_inserts_late_arriving_change_between_versions(spark):
    def make_changes(*values):
        return create_inline_table(
            spark, values, "id int, value string, changed timestamp_ntz, line int"
        )

    history = merge.init_history(
        create_inline_table(spark, [(1, "loaded"), (2, "still")], KEY_VALUE_SCHEMA)
    )
    for batch in (
        make_changes(
            (1, "last", day(5), 1),
            (1, "beaten", day(2), 2),
            (None, "no key", day(1), 3),
        ),
        make_changes(
            (1, "late", day(2, minutes=1), 4),
            (1, "first", day(2), 5),
            (1, "no time", None, 6),
        ),
    ):
        history = merge.scd2_merge(history, batch, ["id"], "changed", ["line"])
    assert sorted(
        rows(history.select("id", "version", "value", "valid_to", "is_current"))
    ) == [
        (1, 1, "loaded", day(2), False),
        (1, 2, "first", day(2, minutes=1), False),
        (1, 3, "late", day(5), False),
        (1, 4, "last", None, True),
        (2, 1, "still", None, True),
    ]


def test_failed_merge_leaves_table_readable_and_replayed_batch_is_skipped(
    spark, tmp_path
):
    table = init_table(
        create_inline_table(spark, [(1, "a")], KEY_VALUE_SCHEMA),
        str(tmp_path),
        ["id"],
        buckets=2,
    )
    failing_df = spark.range(4).select(
        "id", when(col("id") < 3, "half").otherwise(raise_error("lost")).alias("value")
    )
    with pytest.raises(Exception, match="lost"):
        table.merge(failing_df, "first")
    assert rows(table.read()) == [(1, "a")]

    for _ in range(2):
        table.merge(
            create_inline_table(spark, [(1, "b"), (None, "x")], KEY_VALUE_SCHEMA),
            "first",
        )
    assert_same_rows(
        KeyedTable(spark, str(tmp_path), ["id"]).read(), [(1, "b"), (None, "x")]
    )
    assert rows(table.read(before="first")) == [(1, "a")]


@pytest.mark.parametrize(
    ("changed_share", "folders_read", "superseded"),
    [
        (0.2, {"0000000006-snapshot"}, 3),
        (100, {"0000000000-snapshot", "0000000006-folded"}, 2),
    ],
)
def test_compaction_preserves_state_and_tombstones_override_late_changes(
    spark, tmp_path, changed_share, folders_read, superseded
):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["at"], 2, changed_share)
    table.initialize(
        create_inline_table(
            spark, [(1, "a", 0), (2, "b", 0), (2, "c", 0)], VERSIONED_SCHEMA
        )
    )
    for change in [
        (1, None, 9, True),
        (2, "only", 1, False),
        (1, "late", 3, False),
        (3, "new", 1, False),
    ]:
        table.merge(
            create_inline_table(
                spark,
                [change, (None, "no key", 1, False)],
                f"{VERSIONED_SCHEMA}, {TOMBSTONE_COLUMN} boolean",
            )
        )
    assert_same_rows(
        table.read(), [(2, "only", 1), (3, "new", 1), *[(None, "no key", 1)] * 4]
    )
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == folders_read
    assert len(table.superseded_folders()) == superseded


def test_merge_actions_reflect_only_latest_batch(spark, awkward_dir, tmp_path):
    snapshot = read_publications(spark, awkward_dir)
    feed = read_table(spark, awkward_dir, "publication_feed")

    def merge_batch(batch_name, condition):
        merged = maintenance.merge_feed(
            snapshot, feed.filter(condition), str(tmp_path), batch_name
        )
        return merged.filter("action <> 'kept'").select("_id", "action")

    assert_same_rows(
        merge_batch("first", "line_id <= 4"),
        [("p1", "updated"), ("n1", "inserted"), (None, "inserted")],
    )
    assert_same_rows(
        merge_batch("second", "line_id IN (6, 23)"),
        [("n1", "updated"), ("n2", "inserted")],
    )


def test_backfill_uses_requested_number_of_batches(spark, awkward_dir, tmp_path):
    snapshot = read_publications(spark, awkward_dir)
    feed = read_table(spark, awkward_dir, "publication_feed")
    backfilled = streams.backfill_table(
        publications.Dimensions(spark, str(tmp_path)), snapshot, feed, batches=6
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 6
    assert_same_rows(backfilled, streams.stream_dimensions(spark, awkward_dir))


def test_plain_json_files_are_merged_in_arrival_order_and_malformed_lines_are_quarantined(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    landing.mkdir()
    table = publications.CurrentPublications(spark, str(tmp_path / "table"))
    table.initialize(
        support.publications(
            spark, {"_id": "1", "title": "a"}, {"_id": "2", "title": "b"}
        )
    )

    def write_file(filename, age_seconds, *lines):
        texts = [
            (
                line
                if isinstance(line, str)
                else json.dumps({"_id": line[0], "title": line[1]})
            )
            for line in lines
        ]
        (landing / filename).write_text("\n".join(texts))
        os.utime(landing / filename, (2_000_000_000 - age_seconds,) * 2)

    # Some lines are intentionally malformed.
    write_file("z.json", 60, ("2", "older file"), (None, "x"))
    write_file(
        "a.json",
        30,
        ("2", "upper line"),
        '{"_id": "2", "tit',
        " ",
        ("2", "lower line"),
        ("4", "first by name"),
    )
    write_file("b.json", 30, ("4", "last by name"))
    table.start(Landing(str(landing))).awaitTermination()
    write_file(
        "c.json",
        9_000_000,
        '{"venue": "plain"}',
        ("3", "after a restart"),
        ("2", "months late"),
    )
    table.start(Landing(str(landing))).awaitTermination()

    expected = [
        ("1", "a"),
        ("2", "lower line"),
        ("3", "after a restart"),
        ("4", "last by name"),
        (None, "x"),
    ]
    assert_same_rows(table.read().select("_id", "title"), expected)
    rejected = table.quarantined().select("payload", substring_index("file", "/", -1))
    assert_same_rows(
        rejected, [('{"_id": "2", "tit', "a.json"), ('{"venue": "plain"}', "c.json")]
    )


@pytest.mark.parametrize(
    "kind",
    [
        publications.PublicationHistory,
        publications.Dimensions,
        publications.AuthorFigures,
    ],
)
def test_single_key_batch_prunes_unrelated_buckets(spark, tmp_path, monkeypatch, kind):
    table = kind(spark, str(tmp_path))
    buckets_per_scan = []
    table.initialize(
        support.publications(
            spark, *({"authors": byline(f"a{n}"), "n_citation": "1"} for n in range(60))
        )
    )

    def scan_spy(*args, original_scan=KeyedTable._scan):
        df = original_scan(*args)
        buckets_per_scan.append({file.split("/")[-2] for file in df.inputFiles()})
        return df

    monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
    change = json.dumps({"_id": "p7", "authors": byline("a7"), "n_citation": "5"})
    table.ingest(
        create_inline_table(spark, [(1, day(1), day(1), change)], FEED_LINE), "one-key"
    )
    assert (
        len(list(tmp_path.glob("table/*-snapshot/_bucket=*")))
        == publications.MIN_BUCKETS
    )
    assert buckets_per_scan and all(len(buckets) == 1 for buckets in buckets_per_scan)


def test_incremental_author_metrics_match_full_recompute(spark, sample_dir, tmp_path):
    snapshot = read_publications(spark, sample_dir)
    feed = read_table(spark, sample_dir, "publication_feed")
    backfilled = streams.backfill_table(
        publications.AuthorFigures(spark, str(tmp_path)), snapshot, feed, batches=12
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 12
    support.assert_matches_sql(backfilled, STREAM_H_INDEX, sample_dir)


@pytest.mark.parametrize(
    "kind",
    [
        publications.CurrentPublications,
        publications.PublicationsByChangeTime,
        publications.PublicationHistory,
        publications.AuthorshipFact,
        publications.Dimensions,
        publications.AuthorFigures,
        publications.PublicationVectors,
    ],
)
def test_streaming_table_tolerates_out_of_order_data_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    snapshot = read_publications(spark, awkward_dir)
    feed = read_table(spark, awkward_dir, "publication_feed")
    needs_models = kind is publications.PublicationVectors
    models = (
        (read_tokenizer(spark, awkward_dir), read_word_model(spark, awkward_dir))
        if needs_models
        else ()
    )
    baseline_table = kind(spark, str(tmp_path / "at-once"), *models)
    expected = streams.backfill_table(baseline_table, snapshot, feed, batches=1)

    def run_stream():
        table = kind(spark, str(tmp_path / "troubled"), *models)
        table.initialize(snapshot)
        table.start(Landing(str(tmp_path / "landing"))).awaitTermination()
        return table

    def merge_then_crash(*args, original_merge=KeyedTable.merge):
        original_merge(*args)
        raise RuntimeError("stopped before the batch was committed")

    # Deliver the later records first. Their batch is written but not committed, so Spark replays it on restart.
    is_late = col("arrived_at") >= day(5)
    redeliver(feed.filter(is_late), str(tmp_path / "landing" / "late"), lit(1), 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", merge_then_crash)
        run_stream()
    redeliver(feed.filter(~is_late), str(tmp_path / "landing" / "early"), lit(1), 1)
    recovered_table = run_stream()

    assert_same_rows(recovered_table.read(), expected)
    assert_same_rows(
        recovered_table.quarantined().drop("file"),
        baseline_table.quarantined().drop("file"),
    )
    assert recovered_table.quarantined().count() == (
        16 if kind is publications.PublicationsByChangeTime else 13
    )
    if kind in (publications.CurrentPublications, publications.PublicationHistory):
        assert set(expected.columns) >= set(PUBLICATION.names)
