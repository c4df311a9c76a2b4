"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each word window is fingerprinted by the minimum hash of its k-grams. The fingerprint depends only on the window, so a
document that shares a window with a benchmark item always shares its fingerprint, although only a fraction of the
k-grams is kept. Both sides are joined on fingerprint. Each candidate match is then expanded to the windows around its
k-gram and verified by a second join on the exact words, which stays linear when many items and documents share a phrase.

A size-bounded Bloom filter of the benchmark fingerprints is applied during the corpus scan. It has no false negatives
and prunes nearly all non-matching text before the shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
)

from citeloom.llm import repeats
from citeloom.llm.frames import AliasedFrame
from citeloom.llm.repeats import TEXT_KEY
from citeloom.llm.texts import (
    byte_class,
    expand_to_indices,
    find_words,
    in_class,
    offsets,
    iter_text_chunks,
    extract_byte_ranges,
    to_text_buffer,
    window_hashes,
    winnow,
    word_hashes,
)
from citeloom.operators.scaling import broadcast_if_small, skew_join
from citeloom.workspace import Scratch

WINDOW_WORDS = 10
GRAM_WORDS = 6
MAX_FILTER_BITS = 1 << 28

_FILTER_BITS_PER_FINGERPRINT = 1024
_WORD_BYTES = byte_class(lambda byte: byte > 0x7F or chr(byte).isalnum())
_FINGERPRINT = ["width", "fingerprint"]
_SKETCH_SCHEMA = "n_words long, runs array<struct<width:int, fingerprint:long, first:int, words:array<binary>>>"
_SPANS_TYPE = "array<struct<start:long, end:long>>"


class _BloomFilter(NamedTuple):
    """Single-hash Bloom filter of fingerprints with ``64 * len(cells)`` bits. Lookups may return false positives."""

    cells: np.ndarray

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            self.cells[(fingerprints >> 6) % len(self.cells)] >> (fingerprints & 63) & 1
            == 1
        )


class _Overlap(NamedTuple):
    """Per-document word counts, all benchmark windows, and the occurrences of those windows in the documents."""

    word_counts: DataFrame
    item_windows: DataFrame
    shared: DataFrame


def _build_bloom_filter(fingerprints: DataFrame, max_bits: int) -> np.ndarray:
    bitset = np.zeros(
        min(fingerprints.count() * _FILTER_BITS_PER_FINGERPRINT, max_bits) // 64 + 1,
        np.int64,
    )
    cell_idx = pmod(shiftright("fingerprint", 6), lit(len(bitset))).alias("cell")
    masks = (
        fingerprints.groupBy(cell_idx)
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitset[masks["cell"].to_numpy()] = masks["bits"].to_numpy()
    return bitset


def _sketch_chunk(
    chunk: pa.RecordBatch,
    widths: Sequence[int],
    gram_words: int,
    bloom_filter: _BloomFilter | None,
) -> pa.RecordBatch:
    """Replace ``text`` with its word count and the runs of windows that share a fingerprint, including their words.

    Documents are winnowed at all ``widths`` and pruned by ``bloom_filter``. Benchmark items are passed without a filter
    and keep only the runs whose width equals their word count, capped at ``max(widths)``.
    """
    texts = to_text_buffer(pc.ascii_lower(chunk["text"]))
    words = find_words(texts, in_class(texts.data, _WORD_BYTES))
    hashes = word_hashes(texts, words)
    n_words = np.diff(words.bounds)
    selected_runs = []
    for width in widths:
        gram_size = min(gram_words, width)
        runs = winnow(window_hashes(hashes, gram_size), words.bounds, gram_size, width)
        keys = runs.key.view(np.int64)
        mask = (
            bloom_filter.may_hold(keys)
            if bloom_filter
            else np.minimum(n_words[runs.row], max(widths)) == width
        )
        selected_runs.append(
            np.array(
                [
                    runs.row,
                    np.full(len(keys), width),
                    keys,
                    runs.first,
                    runs.count + width - 1,
                ]
            )[:, mask]
        )
    selected_runs = np.hstack(selected_runs)
    row_idx, width, key, first_word, lengths = selected_runs[
        :, np.argsort(selected_runs[0], kind="stable")
    ]

    run_idx, word_offset = expand_to_indices(lengths)
    word_idx, inverse = np.unique(
        words.bounds[row_idx[run_idx]] + first_word[run_idx] + word_offset,
        return_inverse=True,
    )
    run_words = (
        extract_byte_ranges(texts.data, words.starts[word_idx], words.ends[word_idx])
        .take(inverse)
        .cast(pa.binary())
    )
    fields = [
        width.astype(np.int32),
        key,
        first_word.astype(np.int32),
        pa.ListArray.from_arrays(offsets(lengths), run_words),
    ]
    runs = pa.StructArray.from_arrays(
        fields, ["width", "fingerprint", "first", "words"]
    )
    runs_by_row = pa.ListArray.from_arrays(
        offsets(np.bincount(row_idx, minlength=len(chunk))), runs
    )
    return (
        chunk.drop_columns("text")
        .append_column("n_words", pa.array(n_words))
        .append_column("runs", runs_by_row)
    )


def _sketch_texts(
    texts: DataFrame,
    widths: Sequence[int],
    gram_words: int,
    bitset: np.ndarray | None = None,
) -> DataFrame:
    broadcast_bitset = (
        None if bitset is None else texts.sparkSession.sparkContext.broadcast(bitset)
    )

    def winnow_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield _sketch_chunk(
                chunk,
                widths,
                gram_words,
                broadcast_bitset and _BloomFilter(broadcast_bitset.value),
            )

    return texts.mapInArrow(
        winnow_texts, f"{texts.drop('text').schema.toDDL()}, {_SKETCH_SCHEMA}"
    )


def _explode_windows(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per window, with its starting word index in ``first`` and its text in ``window``."""
    starts = sequence(lit(0), size("words") - col("width"))
    window = array_join(
        F.slice("words", col("shift") + 1, col("width")).cast("array<string>"), " "
    )
    exploded = runs.withColumn("shift", explode(starts))
    return exploded.withColumns(
        {"first": col("first") + col("shift"), "window": window}
    ).drop("words", "shift")


def _merge_spans(windows: Column) -> Column:
    """Merge an array of ``(first, count)`` word ranges into maximal spans."""

    @arrow_udf(_SPANS_TYPE)
    def merge_ranges(range_lists: pa.Array) -> pa.Array:
        spans = [
            list(zip(*repeats.covered_ranges(ranges, 1))) for ranges in range_lists
        ]
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )

    return merge_ranges(windows)


def _compute_overlap(
    documents: AliasedFrame,
    benchmark: DataFrame,
    window_words: int,
    gram_words: int,
    max_filter_bits: int,
    scratch: Scratch,
) -> _Overlap:
    item_sketches = _sketch_texts(
        benchmark.select("item_id", "text"), range(1, window_words + 1), gram_words
    )
    item_runs = scratch.store(item_sketches.select("item_id", inline("runs")))
    widths = sorted(
        {
            window_words,
            *(row.width for row in item_runs.select("width").distinct().collect()),
        }
    )

    texts = documents.rows.withColumns(repeats.text_keys(documents))
    texts = texts.select(
        *TEXT_KEY, documents["doc_id"].alias("doc_id"), documents["text"].alias("text")
    )
    doc_sketches = scratch.store(
        _sketch_texts(
            texts, widths, gram_words, _build_bloom_filter(item_runs, max_filter_bits)
        )
    )

    doc_runs = doc_sketches.select(*TEXT_KEY, inline("runs"))
    candidates = _explode_windows(
        skew_join(
            doc_runs,
            item_runs.select(*_FINGERPRINT).distinct(),
            _FINGERPRINT,
            "left_semi",
        )
    )
    item_windows = _explode_windows(item_runs).select("window", "item_id").distinct()
    matches = skew_join(
        candidates, item_windows.select("window").distinct(), "window", "left_semi"
    )
    return _Overlap(doc_sketches.drop("runs"), item_windows, matches)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Return each document's overlap with ``benchmark`` as ``(doc_id, n_words, n_hit, hit_spans, items)``.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of a benchmark item, or the whole item if it is shorter. ``hit_spans`` are the maximal half-open
    ranges of document words covered by matching windows, and ``items`` holds the sorted ids of the matched items.
    ``gram_words`` and ``max_filter_bits`` affect performance only.

    Null and empty texts in either input have no words, and long texts are not truncated. Items with a null id still
    match but are omitted from ``items``. Duplicate items count once; duplicate documents and rows with a null
    ``doc_id`` are preserved. An empty benchmark produces no matches. Extra columns are ignored.
    """
    with Scratch(benchmark.sparkSession, "decontamination") as scratch:
        overlap = _compute_overlap(
            AliasedFrame(documents),
            benchmark,
            window_words,
            gram_words,
            max_filter_bits,
            scratch,
        )
        matches = scratch.store(overlap.shared)
        doc_spans = repeats.collect_runs_by_text(
            matches.withColumnRenamed("width", "count")
        )
        doc_spans = doc_spans.select(
            *TEXT_KEY, _merge_spans(col("runs")).alias("hit_spans")
        )
        matched_items = skew_join(
            matches.select(*TEXT_KEY, "window").distinct(),
            overlap.item_windows,
            "window",
        )
        matched_items = matched_items.groupBy(*TEXT_KEY).agg(
            sort_array(collect_set("item_id")).alias("items")
        )
        result = scratch.keep(
            overlap.word_counts.join(
                doc_spans.join(matched_items, TEXT_KEY), TEXT_KEY, "left"
            )
        )
    spans, items = (coalesce(name, array()) for name in ("hit_spans", "items"))
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return result.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("hit_spans"),
        items.alias("items"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop documents that overlap the benchmark as defined by :func:`find_contamination`, preserving all columns.

    The corpus is shuffled only if there are too many contaminated keys to broadcast.
    """
    aliased = AliasedFrame(documents)
    with Scratch(benchmark.sparkSession, "decontamination") as scratch:
        matches = _compute_overlap(
            aliased, benchmark, window_words, gram_words, MAX_FILTER_BITS, scratch
        ).shared
        contaminated_keys = scratch.keep(matches.select(*TEXT_KEY).distinct())
    keyed = aliased.rows.withColumns(repeats.text_keys(aliased))
    return aliased.restore(
        keyed.join(broadcast_if_small(contaminated_keys), TEXT_KEY, "left_anti")
    )
