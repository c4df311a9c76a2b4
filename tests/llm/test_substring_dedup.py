import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeloom.llm import difference_cover
from citeloom.llm.substring_dedup import remove_repeated_passages
from citeloom.llm.suffix_dedup import remove_repeated_bytes
from citeloom.llm.texts import mix64, offsets, window_hashes, winnow
from tests.llm import brute_force
from tests.llm.brute_force import as_bytes, generate_text, sha256
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    PASSAGE,
    NULL_AND_DUPLICATE_ID_ROWS,
    make_documents_df,
)
from tests.support import assert_same_rows


def summarize_byte_dedup(rows):
    return [
        (
            row.doc_id,
            row.n_bytes,
            row.n_bytes - len(row.kept_bytes),
            len(row.removed_spans),
            sha256(row.kept_bytes),
        )
        for row in rows
    ]


def summarize_word_dedup(rows):
    return [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            sha256(b" ".join(as_bytes(row.text).split())),
        )
        for row in rows
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=5),
    st.integers(1, 4),
    st.integers(0, 6),
)
def test_winnowing_covers_each_window_once_with_consistent_fingerprints(
    texts, gram_size, extra_length
):
    window_size = gram_size + extra_length
    symbols = np.array([symbol for text in texts for symbol in text], np.uint64)
    runs = winnow(
        window_hashes(mix64(symbols), gram_size),
        offsets(np.array(list(map(len, texts)))),
        gram_size,
        window_size,
    )
    fingerprints, covered = {}, []
    for row, start, count, fingerprint, _ in zip(*runs):
        for offset in range(start, start + count):
            covered.append((row, offset))
            assert (
                fingerprints.setdefault(
                    tuple(texts[row][offset : offset + window_size]), fingerprint
                )
                == fingerprint
            )
    assert covered == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - window_size + 1)
    ]


def test_difference_cover_generates_all_residues():
    cover = difference_cover.COVER
    period = difference_cover.PERIOD
    assert {(left - right) % period for left in cover for right in cover} == set(
        range(period)
    )


REPEATING_PATTERNS = [b"\x00", b"ab", b"abc\xff", b"b" * 63 + b"a"]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.sampled_from(REPEATING_PATTERNS), st.integers(1, 90)), max_size=6
    )
)
def test_sorted_buckets_form_suffix_array_with_long_common_prefixes(pattern_repeats):
    text = b"".join((pattern * repeats)[:300] for pattern, repeats in pattern_repeats)
    buckets = difference_cover.iter_sorted_buckets(
        np.frombuffer(text, np.uint8), np.arange(len(text)), bucket_size=128
    )
    assert [offset for bucket in buckets for offset in bucket] == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def test_byte_dedup_handles_edge_cases_and_preserves_other_columns(spark):
    documents = [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT, *NULL_AND_DUPLICATE_ID_ROWS]
    rows = remove_repeated_bytes(
        make_documents_df(spark, documents, clashing=True)
    ).collect()
    assert_same_rows(
        summarize_byte_dedup(rows), list(brute_force.repeated_bytes(documents))
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert {row.doc_id: row.text for row in rows if row.doc_id in (7, 8, 21)} == {
        7: None,
        8: "",
        21: "x日本語日本語日�",
    }


def test_splitting_skewed_anchors_does_not_change_result(spark):
    rng = random.Random(1)
    affixes = ["".join(rng.choices("ab", k=rng.randint(0, 300))) for _ in range(120)]
    documents = [
        (doc_id, affixes[doc_id] + PASSAGE[: rng.choice([390, 500])] + affixes[-doc_id])
        for doc_id in range(60)
    ]
    rows = remove_repeated_bytes(
        make_documents_df(spark, documents), segments_per_anchor=3
    ).collect()
    assert_same_rows(
        summarize_byte_dedup(rows), list(brute_force.repeated_bytes(documents))
    )


def test_passage_dedup_handles_edge_cases_and_preserves_other_columns(spark):
    documents = [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT, *NULL_AND_DUPLICATE_ID_ROWS]
    rows = remove_repeated_passages(
        make_documents_df(spark, documents, clashing=True)
    ).collect()
    assert_same_rows(
        summarize_word_dedup(rows), list(brute_force.later_passages(documents))
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert {(row.doc_id, row.text) for row in rows if not row.n_removed} <= set(
        documents
    )
    assert [(row.text, row.removed_spans) for row in rows if row.doc_id == 3] == [
        (generate_text(3, 30), [(0, 120)])
    ]


def test_graph_compaction_handles_branches_and_cycles(spark):
    rng = random.Random(2)
    documents = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 60))))
        for doc_id in range(50)
    ]
    rows = remove_repeated_passages(
        make_documents_df(spark, documents), window_words=7
    ).collect()
    assert_same_rows(
        summarize_word_dedup(rows), list(brute_force.later_passages(documents, 7))
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []
