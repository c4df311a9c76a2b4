"""Exact deduplication of long byte strings with suffix arrays.

A string of ``length`` bytes repeats if the suffix that starts with it shares that many bytes with a neighbour in the
suffix array. One array over a whole corpus would be several times its size, so the suffixes are first partitioned into
shards in a way that co-locates all such neighbours:

1. A suffix's *anchor* is the winnowing fingerprint of its first ``length`` bytes. Consecutive suffixes with the same
   anchor are shuffled as one *segment* of text. An anchor that occurs only once cannot match and is skipped.
2. Identical segments are counted and deduplicated before sorting. Anchors are hashed to shards of about a megabyte.
3. Each shard's suffix array is built bucket by bucket with a difference cover, and neighbours are compared bytewise.
4. A hot anchor with too many distinct segments for one task, such as the boundary of a very common passage, is split:
   its segments are processed recursively with longer anchors, and finally with the whole string as the anchor.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from citeloom.llm import repeats
from citeloom.llm.difference_cover import iter_sorted_buckets
from citeloom.llm.frames import AliasedFrame, shard_count, apply_chunked_udf
from citeloom.llm.repeats import TEXT_KEY
from citeloom.llm.texts import (
    FingerprintRuns,
    TextBuffer,
    expand_to_indices,
    find_words,
    sliding_byte_windows,
    mix64,
    iter_text_chunks,
    to_text_buffer,
    window_hashes,
    winnow,
)
from citeloom.operators.scaling import broadcast_if_small, task_count
from citeloom.workspace import Scratch

REPEAT_BYTES = 400
BYTES_PER_SHARD = 1 << 20
SEGMENTS_PER_ANCHOR = 4096

_MIN_REPEAT_BYTES = 16
_NARROWING = 16
_PAIRS_PER_BATCH = 4096
_SEGMENT_KEY = ["segment_id", "segment_version"]
_SEGMENT_SCHEMA = (
    "id long, version long, repeated boolean, start int, anchor long,"
    " segment_id long, segment_version long, text binary"
)
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DEDUP_RESULT_TYPE = "struct<kept:binary, spans:array<struct<start:long, end:long>>>"


def _sketch(texts: TextBuffer, anchor_bytes: int, length: int) -> FingerprintRuns:
    return winnow(
        window_hashes(mix64(sliding_byte_windows(texts.data)), anchor_bytes, covered=8),
        texts.bounds,
        anchor_bytes,
        length,
    )


def _find_candidate_segments(
    texts: DataFrame, length: int, anchor_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, each keyed by 128 bits of its SHA-256."""
    sketch = partial(_sketch, anchor_bytes=anchor_bytes, length=length)
    runs = repeats.find_repeated_runs(
        texts, sketch, bytes_per_run=(length - anchor_bytes + 2) / 2
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            data, bounds = to_text_buffer(chunk["text"])
            row, _ = expand_to_indices(chunk["runs"].value_lengths().to_numpy())
            first, count, anchor = chunk["runs"].flatten().flatten()
            starts = bounds[row] + first.to_numpy()
            ends = starts + count.to_numpy() + length - 1
            segments = [
                data[start:end].tobytes()
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            digests = np.frombuffer(
                b"".join(hashlib.sha256(segment).digest() for segment in segments),
                "<i8",
            )
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(row) for name in (*TEXT_KEY, "repeated")},
                    "start": first,
                    "anchor": anchor,
                    "segment_id": digests[0::4],
                    "segment_version": digests[1::4],
                    "text": pa.array(segments, pa.binary()),
                }
            )

    candidates = texts.join(
        scratch.store(repeats.collect_runs_by_text(runs, "key")), TEXT_KEY
    )
    return scratch.store(candidates.mapInArrow(extract_segments, _SEGMENT_SCHEMA))


def mark_repeated_positions(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask over ``data`` marking each of ``suffixes`` that shares its first ``length`` bytes with another."""
    is_repeated = np.zeros(len(data), np.bool_)
    windows = sliding_window_view(data, length)
    tails = sliding_byte_windows(data)[length - 8 :]
    for bucket in iter_sorted_buckets(data, suffixes):
        bucket_tails = tails[bucket]
        candidates = np.flatnonzero(bucket_tails[1:] == bucket_tails[:-1])
        for pairs in np.array_split(
            candidates, len(candidates) // _PAIRS_PER_BATCH + 1
        ):
            matches = pairs[
                (windows[bucket[pairs]] == windows[bucket[pairs + 1]]).all(axis=1)
            ]
            is_repeated[bucket[matches]] = is_repeated[bucket[matches + 1]] = True
    return is_repeated


def _find_repeats_by_shard(segments: DataFrame, length: int) -> DataFrame:
    """Find the runs of repeated strings in distinct segments, using one suffix array per shard of anchors."""

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        texts = to_text_buffer(shard["text"].combine_chunks())
        row, offset = expand_to_indices(np.diff(texts.bounds) - length + 1)
        suffixes = texts.bounds[row] + offset
        is_repeated = mark_repeated_positions(texts.data, suffixes, length)
        is_repeated[suffixes[shard["repeated"].to_numpy()[row]]] = True
        runs = find_words(texts, is_repeated)
        row, _ = expand_to_indices(np.diff(runs.bounds))
        return pa.table(
            {
                **{name: shard[name].take(row) for name in TEXT_KEY},
                "first": (runs.starts - texts.bounds[row]).astype(np.int32),
                "count": (runs.ends - runs.starts).astype(np.int32),
            }
        )

    sharded = segments.withColumn(
        "shard", pmod(xxhash64("anchor"), lit(shard_count(segments, BYTES_PER_SHARD)))
    )
    shards = sharded.repartition(task_count(segments.sparkSession), "shard").groupBy(
        "shard"
    )
    return shards.applyInArrow(
        find_shard_repeats, "id long, version long, first int, count int"
    )


def _find_repeated_strings(
    texts: DataFrame,
    length: int,
    slack_bytes: int,
    segments_per_anchor: int,
    scratch: Scratch,
) -> DataFrame:
    """Return ``(id, version, first, count)`` for each run of positions where a repeated string starts.

    Anchors are ``slack_bytes`` shorter than the strings. An anchor with more than ``segments_per_anchor`` distinct
    segments is split recursively.
    """
    segments = _find_candidate_segments(texts, length, length - slack_bytes, scratch)
    grouped_segments = segments.groupBy(*_SEGMENT_KEY, "anchor", "text").agg(
        (F.count("*") > 1) | bool_or("repeated")
    )
    distinct_segments = scratch.store(
        grouped_segments.toDF(*TEXT_KEY, "anchor", "text", "repeated")
    )
    hot_anchors = scratch.store(
        distinct_segments.groupBy("anchor")
        .count()
        .filter(col("count") > segments_per_anchor)
        .select("anchor")
    )
    if slack_bytes == 0 or hot_anchors.isEmpty():
        runs = _find_repeats_by_shard(distinct_segments, length)
    else:
        hot_anchors = broadcast_if_small(hot_anchors)
        hot_segments = distinct_segments.join(hot_anchors, "anchor", "left_semi").drop(
            "anchor"
        )
        runs = _find_repeated_strings(
            hot_segments,
            length,
            slack_bytes // _NARROWING,
            segments_per_anchor,
            scratch,
        )
        runs = runs.unionByName(
            _find_repeats_by_shard(
                distinct_segments.join(hot_anchors, "anchor", "left_anti"), length
            )
        )
    runs = scratch.store(runs.withColumnsRenamed(dict(zip(TEXT_KEY, _SEGMENT_KEY))))
    occurrences = segments.select(*TEXT_KEY, "start", *_SEGMENT_KEY).join(
        runs, _SEGMENT_KEY
    )
    return occurrences.select(
        *TEXT_KEY, (col("start") + col("first")).alias("first"), "count"
    )


def _remove_duplicate_bytes(slab: pa.RecordBatch, length: int) -> pa.StructArray:
    deduped_texts = [None] * len(slab)
    spans = [[]] * len(slab)
    for row in np.flatnonzero(slab["runs"].is_valid()):
        text = slab["text"][row].as_py()
        starts, ends = (
            bounds.tolist()
            for bounds in repeats.covered_ranges(slab["runs"][row], length)
        )
        deduped_texts[row] = b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        spans[row] = list(zip(starts, ends))
    return pa.StructArray.from_arrays(
        [pa.array(deduped_texts, pa.binary()), pa.array(spans, _SPANS_ARROW_TYPE)],
        ["kept", "spans"],
    )


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = REPEAT_BYTES,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every window of ``length`` UTF-8 bytes that also occurs elsewhere, in the same or another document.

    All occurrences are removed, including the first; matches may overlap but never span documents. Every row is
    returned with ``n_bytes`` (before removal), ``removed_spans`` (maximal half-open byte ranges) and ``kept_bytes``.
    Its ``text`` is decoded from those bytes, with U+FFFD where a removal split a character. ``segments_per_anchor``
    limits task size and does not affect the result.

    A null text has zero bytes and stays null; empty and short texts are unchanged. Texts are never truncated. Each row
    is treated as a separate document, even if its ``doc_id`` is null or shared, so duplicate rows match each other.
    Other columns pass through, unless a result column has the same name.
    """
    if length < _MIN_REPEAT_BYTES:
        raise ValueError(f"Repeats must have at least {_MIN_REPEAT_BYTES} bytes")
    aliased = AliasedFrame(documents)
    texts = repeats.select_keyed_texts(aliased).withColumn("repeated", lit(False))
    slack_bytes = min(length * 2 // 3, length - 8, _NARROWING**2 - 1)
    with Scratch(documents.sparkSession, "suffix-dedup") as scratch:
        duplicate_runs = scratch.keep(
            repeats.collect_runs_by_text(
                _find_repeated_strings(
                    texts, length, slack_bytes, segments_per_anchor, scratch
                )
            )
        )

    with_runs = aliased.rows.withColumns(repeats.text_keys(aliased)).join(
        duplicate_runs, TEXT_KEY, "left"
    )
    text_bytes = aliased["text"].cast("binary")
    runs = col("runs")
    dedup_result = apply_chunked_udf(
        partial(_remove_duplicate_bytes, length=length),
        _DEDUP_RESULT_TYPE,
        text=when(runs.isNotNull(), text_bytes),
        runs=runs,
    )
    return aliased.restore(
        with_runs.withColumn("cut", dedup_result),
        text=coalesce(make_valid_utf8(col("cut.kept").cast("string")), aliased["text"]),
        n_bytes=zeroifnull(octet_length(aliased["text"])).cast("long"),
        removed_spans=col("cut.spans"),
        kept_bytes=coalesce("cut.kept", text_bytes, lit(b"")),
    )
