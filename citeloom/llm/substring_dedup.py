"""Substring deduplication on a compacted de Bruijn graph of words.

Every window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``. A node is a *junction* if
its occurrences differ in their incoming or outgoing edges. Between two junctions the graph does not branch, so all
edges there occur in exactly the same places, and the path can be deduplicated as a unit. As in TwoPaCo (Minkin, Pham
and Medvedev, 2017), finding the junctions is enough to compact the graph, with no iteration:

1. Prefilter with winnowing to find *candidate walks*, the spans of text whose edges may repeat. Deduplicate identical
   walks before building the graph.
2. Aggregate by node to find the junctions, and join them back to their source positions.
3. Split the walks at the junctions into nonbranching paths, and read each path's words from its source.
4. Join paths with the same words to their earliest document, and remove all later occurrences.

Words are removed based on the comparison in step 4, never on node hashes. A node hash collision only adds an
unnecessary junction.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
)

from citeloom.llm import repeats
from citeloom.llm.frames import AliasedFrame, apply_chunked_udf
from citeloom.llm.repeats import TEXT_KEY
from citeloom.llm.texts import (
    NOT_WHITE_SPACE,
    FingerprintRuns,
    TextBuffer,
    WordSpans,
    expand_to_indices,
    find_words,
    in_class,
    iter_text_chunks,
    to_text_buffer,
    window_hashes,
    winnow,
    word_hashes,
)
from citeloom.operators.scaling import skew_join, task_count, with_computed
from citeloom.workspace import Scratch

WINDOW_WORDS = 13

_BYTES_PER_WORD = 5
_DEAD_END = 0
_PATH_ARROW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "version": pa.int64(),
        "first": pa.int32(),
        "count": pa.int32(),
        "digest": pa.binary(),
    }
)
_WALK_ARROW_SCHEMA = _PATH_ARROW_SCHEMA.append(pa.field("text", pa.binary()))
_PATH_SCHEMA = "id long, version long, first int, count int, digest binary"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DEDUP_RESULT_TYPE = "struct<kept:binary, n_words:long, n_removed:long, spans:array<struct<start:long, end:long>>>"


def _split_words(texts: TextBuffer) -> WordSpans:
    return find_words(texts, in_class(texts.data, NOT_WHITE_SPACE))


def _sketch(texts: TextBuffer, gram: int, k: int) -> FingerprintRuns:
    words = _split_words(texts)
    return winnow(window_hashes(word_hashes(texts, words), gram), words.bounds, gram, k)


def _build_path_record(
    source: dict, first_word: int, edge_count: int, text: bytes
) -> dict:
    location = {
        "id": source["id"],
        "version": source["version"],
        "first": first_word,
        "count": edge_count,
    }
    return {**location, "digest": hashlib.sha256(text).digest(), "text": text}


def _find_candidate_walks(texts: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """Return the maximal walks that pass the prefilter, each as ``count`` edges from word ``first``, with its text."""
    gram = (k + 1) // 2
    runs = repeats.find_repeated_runs(
        texts.withColumn("repeated", lit(False)),
        partial(_sketch, gram=gram, k=k),
        bytes_per_run=_BYTES_PER_WORD * (k - gram + 2) / 2,
    )

    def extract_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            records = []
            for source, source_runs in zip(
                chunk.drop_columns("runs").to_pylist(), chunk["runs"]
            ):
                words = source["text"].split()
                for start, end in zip(*repeats.covered_ranges(source_runs, 1)):
                    records.append(
                        _build_path_record(
                            source,
                            start,
                            end - start,
                            b" ".join(words[start : end + k - 1]),
                        )
                    )
            yield pa.RecordBatch.from_pylist(records, _WALK_ARROW_SCHEMA)

    candidates = texts.join(scratch.store(repeats.collect_runs_by_text(runs)), TEXT_KEY)
    return scratch.store(
        candidates.mapInArrow(extract_walks, f"{_PATH_SCHEMA}, text binary")
    )


def _find_node_occurrences(walks: DataFrame, k: int) -> DataFrame:
    """Return each node occurrence with its walk id (``stretch``), ``offset`` and a hash of its in and out ``edges``."""

    def extract_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = to_text_buffer(chunk["text"])
            words = _split_words(texts)
            hashes = word_hashes(texts, words)
            edge_counts = np.diff(words.bounds) - k + 1
            row, offset = expand_to_indices(edge_counts + 1)
            positions = words.bounds[row] + offset
            is_interior = (offset > 0) & (offset < edge_counts[row])
            edges = np.full(len(positions), _DEAD_END, np.uint64)
            edges[is_interior] = window_hashes(window_hashes(hashes, k), 2)[
                positions[is_interior] - 1
            ]
            occurrences = {
                "node": window_hashes(hashes, k - 1)[positions].view(np.int64),
                "edges": edges.view(np.int64),
                "stretch": chunk["stretch"].to_numpy()[row],
                "offset": offset.astype(np.int32),
            }
            yield pa.record_batch(occurrences)

    walk_texts = walks.select("stretch", "text")
    return walk_texts.mapInArrow(
        extract_nodes, "node long, edges long, stretch long, offset int"
    )


def _find_nonbranching_paths(walks: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """Return every occurrence of a maximal nonbranching path, with its source position and the digest of its words."""
    occurrences = _find_node_occurrences(
        walks.repartition(task_count(walks.sparkSession), "stretch"), k
    )
    nodes = occurrences.groupBy("node").agg(
        (F.min("edges") != F.max("edges")).alias("branches")
    )
    junctions = scratch.store(nodes.filter("branches").select("node"))
    junction_offsets = (
        occurrences.filter(col("edges") != _DEAD_END)
        .select("node", "stretch", "offset")
        .join(junctions, "node")
    )
    split_points = junction_offsets.groupBy("stretch").agg(
        sort_array(collect_list("offset")).alias("cuts")
    )

    def extract_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            records = []
            for walk in chunk.to_pylist():
                words = walk["text"].split()
                for start, end in pairwise([0, *(walk["cuts"] or ()), walk["count"]]):
                    path_text = b" ".join(words[start : end + k - 1])
                    records.append(
                        _build_path_record(
                            walk, walk["first"] + start, end - start, path_text
                        )
                    )
            yield pa.RecordBatch.from_pylist(records, _PATH_ARROW_SCHEMA)

    return scratch.store(
        walks.join(split_points, "stretch", "left").mapInArrow(
            extract_paths, _PATH_SCHEMA
        )
    )


def _with_seen_earlier(walks: DataFrame) -> DataFrame:
    """Add ``seen_earlier``: whether a document with a smaller id has a walk with the same words."""
    earliest = walks.groupBy("digest").agg(F.min("id").alias("earliest"))
    return skew_join(walks, earliest, "digest").withColumn(
        "seen_earlier", col("id") > col("earliest")
    )


def _find_duplicate_windows(texts: DataFrame, k: int) -> DataFrame:
    """For each text, return the ``runs`` of windows that also occur in a text with a smaller id."""
    location_cols = [*TEXT_KEY, "first", "count"]
    with Scratch(texts.sparkSession, "substring-dedup") as scratch:
        walks = scratch.store(
            _with_seen_earlier(_find_candidate_walks(texts, k, scratch)).select(
                *location_cols,
                "seen_earlier",
                when(~col("seen_earlier"), col("text")).alias("text"),
                monotonically_increasing_id().alias("stretch"),
            )
        )
        paths = _with_seen_earlier(
            _find_nonbranching_paths(walks.filter(~col("seen_earlier")), k, scratch)
        )
        duplicates = (
            paths.filter("seen_earlier")
            .select(*location_cols)
            .union(walks.filter("seen_earlier").select(*location_cols))
        )
        return scratch.keep(repeats.collect_runs_by_text(duplicates))


def _remove_duplicate_words(slab: pa.RecordBatch, k: int) -> pa.StructArray:
    texts = to_text_buffer(slab["text"])
    words = _split_words(texts)
    deduped_texts = [None] * len(slab)
    spans = [[]] * len(slab)
    removed_counts = np.zeros(len(slab), np.int64)
    for row in np.flatnonzero(slab["runs"].is_valid()):
        starts, ends = repeats.covered_ranges(slab["runs"][row], k)
        byte_offsets = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]],
            texts.bounds[row + 1],
        )
        retained_ranges = zip(
            [texts.bounds[row], *byte_offsets[ends]],
            [*byte_offsets[starts], texts.bounds[row + 1]],
        )
        deduped_texts[row] = b"".join(
            texts.data[start:end] for start, end in retained_ranges
        )
        spans[row], removed_counts[row] = (
            list(zip(starts.tolist(), ends.tolist())),
            (ends - starts).sum(),
        )
    columns = [
        pa.array(deduped_texts, pa.binary()),
        np.diff(words.bounds),
        removed_counts,
        pa.array(spans, _SPANS_ARROW_TYPE),
    ]
    return pa.StructArray.from_arrays(
        columns, ["kept", "n_words", "n_removed", "spans"]
    )


def remove_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Every row is returned with its deduplicated
    ``text``, ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the half-open ranges of removed words.
    Whitespace that follows a removed word is also removed; all other bytes are preserved.

    Null, empty and short texts are unchanged, as are passages that repeat only within one document. Texts are never
    truncated. A null ``doc_id`` sorts last. Rows with the same ``doc_id``, identical or not, are not deduplicated
    against each other. Other columns pass through, unless a result column has the same name.
    """
    if window_words < 2:
        raise ValueError("An edge needs at least two words")
    aliased = AliasedFrame(documents)
    duplicate_runs = _find_duplicate_windows(
        repeats.select_keyed_texts(aliased), window_words
    )
    with_runs = aliased.rows.withColumns(repeats.text_keys(aliased)).join(
        duplicate_runs, TEXT_KEY, "left"
    )
    dedup_result = apply_chunked_udf(
        partial(_remove_duplicate_words, k=window_words),
        _DEDUP_RESULT_TYPE,
        text=aliased["text"],
        runs=col("runs"),
    )
    return aliased.restore(
        with_computed(with_runs, "cut", dedup_result),
        text=coalesce(col("cut.kept").cast("string"), aliased["text"]),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        removed_spans=col("cut.spans"),
    )
