import os
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from citeloom.llm import packing, simple8b, token_files, tokenizing
from citeloom.operators.scaling import broadcast_if_small, task_count
from citeloom.workspace import session_settings
from tests.llm.brute_force import token_ids
from tests.llm.corpora import (
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    NULL_AND_DUPLICATE_ID_ROWS,
    make_documents_df,
)
from tests.support import physical_plan

WIDTHS_AND_COUNTS = st.lists(
    st.tuples(st.integers(0, 32), st.integers(1, 700)), min_size=1, max_size=8
)
TEXT_PIECES = st.sampled_from(
    [*" ,.'sJé1\n\xa0\u030c", "<|endoftext|>"]
) | st.characters(max_codepoint=0x3FF)


@settings(deadline=None)
@given(WIDTHS_AND_COUNTS, st.integers(0, 32), st.data())
def test_simple8b_round_trips_any_range(widths_and_counts, escape_bits, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [
            [2**bits - 1, *rng.integers(0, 2**bits, count)]
            for bits, count in widths_and_counts
        ]
    )
    encoded = simple8b.encode(ids, escape_bits)
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert simple8b.decode(encoded).tolist() == ids.tolist()
    assert simple8b.decode(encoded, start, end).tolist() == ids[start:end].tolist()


def test_simple8b_packs_small_ids_densely_and_escapes_outliers():
    ids = np.full(simple8b.IDS_PER_BLOCK, 14)
    ids[::50] = 4_000_000_000
    encoded = simple8b.encode(ids)
    assert len(encoded.words) == -(-len(ids) // 15)
    assert encoded.escapes.tolist() == ids[::50].tolist()


@pytest.fixture(scope="module")
def encoder(spark):
    return tokenizing.DocumentEncoder(spark)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_PIECES).map("".join))
def test_cached_word_encoding_matches_tokenizer(encoder, text):
    (batch,) = encoder([pa.record_batch({"doc_id": [0], "text": [text]})])
    assert batch["ids"].to_pylist() == token_ids([text])


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip_edge_cases_in_doc_id_order(spark, tmp_path, tokenizer):
    documents = [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT, *NULL_AND_DUPLICATE_ID_ROWS]
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    token_files.write_token_files(
        make_documents_df(spark, documents, True),
        f"{tmp_path}/ids",
        tokenizer_path,
        tokens_per_file=300,
    )
    rows = sorted(
        token_files.read_token_files(spark, f"{tmp_path}/ids").collect(),
        key=lambda row: row.start,
    )

    expected = zip(
        (doc_id for doc_id, _ in documents),
        map(tuple, token_ids((text for _, text in documents), tokenizer_path)),
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in rows) == Counter(expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row[0] for row in documents if row[0] is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]
    assert len(list(tmp_path.glob("ids/part-*"))) > 8


def test_parse_file_reads_without_spark_and_detects_corruption(spark, tmp_path):
    token_files.write_token_files(
        make_documents_df(spark, [(5, "hello world")]), f"{tmp_path}/ids"
    )
    content = max((file.read_bytes() for file in tmp_path.glob("ids/part-*")), key=len)
    assert [
        simple8b.decode(token_files.parse_file(content).coded).tolist()
    ] == token_ids(["hello world"])
    # Simulate corruption by truncating the file or overwriting a byte.
    for corrupted in (content[:-3], content[:-12] + b"\xff" + content[-11:]):
        with pytest.raises(ValueError):
            token_files.parse_file(corrupted)


def test_read_avoids_shuffle_when_file_count_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    num_tasks = task_count(spark)
    documents = [(doc_id, "") for doc_id in range(4 * num_tasks)]
    token_files.write_token_files(
        make_documents_df(spark, documents), f"{tmp_path}/ids", tokens_per_file=1
    )
    assert len(list(tmp_path.glob("ids/part-*"))) > num_tasks
    monkeypatch.setattr(
        token_files,
        "broadcast_if_small",
        partial(broadcast_if_small, max_rows=num_tasks),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stored_df = token_files.read_token_files(spark, f"{tmp_path}/ids")
        assert "Exchange hashpartitioning" not in physical_plan(stored_df)
        assert sorted(row[:2] for row in stored_df.collect()) == [
            (doc_id, doc_id) for doc_id, _ in documents
        ]


def test_read_rejects_duplicate_token_file(spark, tmp_path):
    token_files.write_token_files(
        make_documents_df(spark, [(5, "hello world")]), f"{tmp_path}/ids"
    )
    content = max((file.read_bytes() for file in tmp_path.glob("ids/part-*")), key=len)
    (tmp_path / "ids/part-copy.txt").write_bytes(content)
    with pytest.raises(SparkRuntimeException, match="missing or repeated"):
        token_files.read_token_files(spark, f"{tmp_path}/ids")


def test_empty_input_returns_no_token_ids_or_sequences(spark, tmp_path):
    token_files.write_token_files(make_documents_df(spark, []), f"{tmp_path}/ids")
    assert token_files.read_token_files(spark, f"{tmp_path}/ids").collect() == []
    assert packing.pack_documents(make_documents_df(spark, [])).collect() == []


def test_best_fit_selects_tightest_bin_and_downsizes_last_bin():
    assert packing.pack_best_fit([7, 5, 4, 2, 2, 1], {4: 6, 10: 10}) == (
        [0, 1, 1, 0, 2, 0],
        [10, 10, 4],
    )
    assert packing.pack_best_fit([5, 4, 4, 4], {6: 7, 8: 8}) == (
        [0, 1, 1, 2],
        [6, 8, 6],
    )


def test_best_fit_selects_new_bin_size_by_cost():
    assert packing.pack_best_fit([2] * 8, {4: 4, 8: 12})[1] == [4] * 4
    assert packing.pack_best_fit([2] * 8, {4: 6, 8: 8})[1] == [8] * 2


@given(st.lists(st.integers(1, 64), max_size=60))
def test_bins_use_smallest_sufficient_capacity(lengths):
    lengths = sorted(lengths, reverse=True)
    sizes = (8, 24, 64)
    bins, capacities = packing.pack_best_fit(
        lengths, {size: packing.training_cost(size) for size in sizes}
    )
    bin_totals = np.bincount(np.array(bins, int), lengths)
    assert capacities == [
        min(size for size in sizes if size >= total) for total in bin_totals
    ]


def test_edge_case_tokens_are_packed_once_regardless_of_partitioning(spark):
    documents = [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT, *NULL_AND_DUPLICATE_ID_ROWS]
    documents_df = make_documents_df(spark, documents, clashing=True)
    sequences, repartitioned_sequences = (
        sorted(
            packing.pack_documents(
                df, (128, 512), text_bytes_per_shard=400_000
            ).collect()
        )
        for df in (documents_df, documents_df.repartition(2))
    )
    assert sequences == repartitioned_sequences and len(
        {row.sequence_id for row in sequences}
    ) == len(sequences)
    chunk_counts = Counter()
    for row in sequences:
        assert sum(row.lengths) == row.n_tokens == len(row.token_ids) <= row.capacity
        chunk_counts.update(
            zip(
                row.doc_ids,
                row.doc_starts,
                map(tuple, np.split(row.token_ids, np.cumsum(row.lengths))),
            )
        )
    encoded = zip(documents, token_ids(text for _, text in documents))
    assert chunk_counts == Counter(
        (doc_id, offset, tuple(ids[offset : offset + 512]))
        for (doc_id, _), ids in encoded
        for offset in range(0, len(ids), 512)
    )
