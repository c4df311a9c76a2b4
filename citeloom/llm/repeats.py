"""Prefilter for exact substring deduplication that finds candidate duplicate windows.

Identical windows have the same winnowing fingerprint, so a window whose fingerprint occurs once in the corpus is
unique. Only fingerprints are shuffled. Hash collisions can cause false positives but never false negatives.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, collect_set, lit, struct, xxhash64

from citeloom.llm.frames import AliasedFrame, shard_count
from citeloom.llm.texts import (
    FingerprintRuns,
    TextBuffer,
    merge_ranges,
    iter_text_chunks,
    extract_byte_ranges,
    to_text_buffer,
)
from citeloom.operators.scaling import task_count

TEXT_KEY = ["id", "version"]
RUNS_PER_BUCKET = 1_000_000

_MAX_ID = 2**63 - 1
_RUN_FIELDS = [
    ("key", "<i8"),
    ("id", "<i8"),
    ("version", "<i8"),
    ("first", "<i4"),
    ("count", "<i4"),
]
_RECORD_DTYPE = np.dtype([*_RUN_FIELDS, ("repeated", "?")])


def text_keys(documents: AliasedFrame) -> dict[str, Column]:
    """Return a text's key columns: its ``doc_id`` (nulls sort last) and a content hash to distinguish duplicate ids."""
    doc_id = coalesce(documents["doc_id"].cast("long"), lit(_MAX_ID))
    return {"id": doc_id, "version": xxhash64(documents["text"])}


def select_keyed_texts(documents: AliasedFrame) -> DataFrame:
    """Select ``(id, version, text)``, with the text cast to binary."""
    return documents.rows.withColumns(text_keys(documents)).select(
        *TEXT_KEY, documents["text"].cast("binary").alias("text")
    )


def collect_runs_by_text(runs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per text, with its distinct window runs collected into a ``runs`` array."""
    distinct_runs = collect_set(struct("first", "count", *extra_cols))
    return (
        runs_df.repartition(*TEXT_KEY)
        .groupBy(*TEXT_KEY)
        .agg(distinct_runs.alias("runs"))
    )


def covered_ranges(
    runs: pa.ListScalar, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged ranges covered by a text's window runs, where each window spans ``window_size`` positions."""
    starts, counts = (
        runs.values.field(name).to_numpy().astype(np.int64)
        for name in ("first", "count")
    )
    return merge_ranges(starts, starts + counts + window_size - 1)


def _build_run_records(chunk: pa.RecordBatch, runs: FingerprintRuns) -> np.ndarray:
    records = np.empty(len(runs.key), _RECORD_DTYPE)
    records["key"], records["first"], records["count"] = (
        runs.key.view(np.int64),
        runs.first,
        runs.count,
    )
    for name in TEXT_KEY:
        records[name] = chunk[name].to_numpy()[runs.row]
    records["repeated"] = (
        runs.recurs | chunk["repeated"].to_numpy(zero_copy_only=False)[runs.row]
    )
    return records


def _mark_duplicates(records: np.ndarray) -> np.ndarray:
    """Flag records with duplicate keys in place and return their indices, excluding one record per key."""
    keys = np.ascontiguousarray(records["key"])
    order = np.argsort(keys)
    pair_starts = np.flatnonzero(np.diff(keys[order]) == 0)
    records["repeated"][order[pair_starts]] = records["repeated"][
        order[pair_starts + 1]
    ] = True
    return order[pair_starts + 1]


def _pack_by_bucket(records: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Serialize a chunk's records into one binary payload per bucket.

    Only one record per key goes to that key's bucket. Its duplicates are spread across buckets to avoid skew.
    """
    partition_keys = records["key"].copy()
    duplicate_idx = _mark_duplicates(records)
    partition_keys[duplicate_idx] = (
        records["version"][duplicate_idx]
        + records["id"][duplicate_idx]
        + records["first"][duplicate_idx]
    )
    partition_keys = (partition_keys % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(partition_keys, kind="stable")
    bucket_ids, starts = np.unique(partition_keys[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    record_bytes = records.view(f"V{_RECORD_DTYPE.itemsize}")[order].view(np.uint8)
    payloads = extract_byte_ranges(
        record_bytes, starts * _RECORD_DTYPE.itemsize, ends * _RECORD_DTYPE.itemsize
    )
    return pa.record_batch(
        {"bucket": bucket_ids.astype(np.int64), "records": payloads.cast(pa.binary())}
    )


def _find_duplicates_in_bucket(parcels: pa.Table) -> pa.Table:
    records = np.concatenate(
        [to_text_buffer(chunk).data for chunk in parcels["records"].chunks]
    ).view(_RECORD_DTYPE)
    _mark_duplicates(records)
    duplicate_idx = np.flatnonzero(records["repeated"])
    return pa.table({name: records[name][duplicate_idx] for name, _ in _RUN_FIELDS})


def find_repeated_runs(
    texts_df: DataFrame,
    fingerprint_fn: Callable[[TextBuffer], FingerprintRuns],
    bytes_per_run: float,
) -> DataFrame:
    """Return ``(key, id, version, first, count)`` for window runs whose fingerprint ``key`` occurs more than once.

    ``texts_df`` has the columns ``id``, ``version``, ``text`` and ``repeated``, which is true if the row represents
    multiple copies of a text. ``fingerprint_fn`` applies winnowing and yields about one run per ``bytes_per_run``
    bytes.
    """
    num_buckets = max(
        shard_count(texts_df, RUNS_PER_BUCKET * bytes_per_run),
        4 * task_count(texts_df.sparkSession),
    )

    def pack_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            records = _build_run_records(
                chunk, fingerprint_fn(to_text_buffer(chunk["text"]))
            )
            if len(records):
                yield _pack_by_bucket(records, num_buckets)

    payloads_df = texts_df.mapInArrow(pack_fingerprints, "bucket long, records binary")
    return payloads_df.groupBy("bucket").applyInArrow(
        _find_duplicates_in_bucket,
        "key long, id long, version long, first int, count int",
    )
