"""Pack documents into training sequences using variable-capacity best-fit decreasing bin packing.

A document is split only if it exceeds the maximum capacity. The pieces are hash-partitioned into shards of a few
million tokens, and each shard is packed independently, longest piece first. Each piece goes into the open sequence with
the tightest fit, regardless of capacity. If none has room, a new sequence is opened at the capacity with the lowest
expected cost per token. Finally, each sequence is downsized to the cheapest capacity that fits its contents.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from citeloom.llm.frames import shard_count
from citeloom.llm.texts import (
    expand_to_indices,
    offsets,
    slice_batch,
    extract_byte_ranges,
    to_text_buffer,
)
from citeloom.llm.tokenizing import END_ID, DocumentEncoder, rebatch_by_tokens

CAPACITIES = (512, 1024, 2048, 4096)
TEXT_BYTES_PER_SHARD = 1 << 22

_OVERHEAD_TOKENS = 64
_ATTENTION_BREAK_EVEN = 49_152
_TOKENS_PER_BATCH = 1 << 19
_ID_BYTES = 4
_SEQUENCE_SCHEMA = (
    "sequence_id long, capacity int, n_tokens int, doc_ids array<long>, doc_starts array<long>, lengths array<int>,"
    " token_ids array<int>"
)


def training_cost(capacity: int) -> float:
    """Return the cost of one sequence in tokens: a fixed overhead, its length, and a quadratic attention term."""
    return _OVERHEAD_TOKENS + capacity + capacity**2 / _ATTENTION_BREAK_EVEN


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Pack items by best fit and return each item's bin index and each bin's capacity.

    ``lengths`` must be sorted in descending order. Capacities are chosen from the keys of ``costs``.
    """
    ascending_lengths = lengths[::-1]
    prefix_sums = offsets(np.array(ascending_lengths, np.int64)).tolist()

    def estimate_cost_per_token(
        capacity: int, length: int, num_remaining: int
    ) -> float:
        num_candidates = min(
            num_remaining, bisect_left(ascending_lengths, capacity - length + 1)
        )
        return costs[capacity] / min(capacity, length + prefix_sums[num_candidates])

    assignments, bin_totals, open_bins = [], [], []
    for num_placed, length in enumerate(lengths, 1):
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit_idx)
        else:
            options = [
                (estimate_cost_per_token(size, length, len(lengths) - num_placed), size)
                for size in costs
                if size >= length
            ]
            free_space = min(options)[1]
            bin_idx = len(bin_totals)
            bin_totals.append(0)
        assignments.append(bin_idx)
        bin_totals[bin_idx] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))
    return assignments, [
        min((cost, size) for size, cost in costs.items() if size >= total)[1]
        for total in bin_totals
    ]


def _split_documents(documents: pa.RecordBatch, max_length: int) -> pa.RecordBatch:
    """Split documents into pieces of at most ``max_length`` tokens.

    Token ids are serialized to the binary ``packed`` column, because Spark transfers bytes much faster than arrays.
    """
    lengths = documents["ids"].value_lengths().to_numpy()
    row_idx, piece_idx = expand_to_indices(-(-lengths // max_length))
    byte_offsets = _ID_BYTES * offsets(
        np.minimum(lengths[row_idx] - piece_idx * max_length, max_length)
    )
    packed = extract_byte_ranges(
        documents["ids"].flatten().to_numpy().view(np.uint8),
        byte_offsets[:-1],
        byte_offsets[1:],
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(row_idx),
            "doc_start": piece_idx * max_length,
            "packed": packed,
        }
    )


def _unpack_ids(pieces: pa.RecordBatch) -> pa.RecordBatch:
    data, byte_offsets = to_text_buffer(pieces["packed"])
    token_ids = pa.ListArray.from_arrays(byte_offsets // _ID_BYTES, data.view(np.int32))
    return pieces.drop_columns("packed").append_column("ids", token_ids)


def _build_sequences(
    pieces: pa.RecordBatch, costs: Mapping[int, float], first_id: int
) -> pa.RecordBatch:
    lengths = pieces["ids"].value_lengths().to_numpy()
    order = np.lexsort((pieces["lot"].to_numpy(), -lengths))
    assignments, capacities = pack_best_fit(lengths[order].tolist(), costs)
    order = order[np.argsort(assignments, kind="stable")]
    piece_offsets = offsets(np.bincount(assignments))
    token_offsets = offsets(lengths[order])[piece_offsets]
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(capacities)),
            "capacity": np.array(capacities, np.int32),
            "n_tokens": np.diff(token_offsets).astype(np.int32),
            "doc_ids": pa.ListArray.from_arrays(
                piece_offsets, pieces["doc_id"].take(order)
            ),
            "doc_starts": pa.ListArray.from_arrays(
                piece_offsets, pieces["doc_start"].take(order)
            ),
            "lengths": pa.ListArray.from_arrays(piece_offsets, lengths[order]),
            "token_ids": pa.ListArray.from_arrays(
                token_offsets, pieces["ids"].take(order).flatten()
            ),
        }
    )


def pack_documents(
    documents: DataFrame,
    capacities: Sequence[int] = CAPACITIES,
    cost_fn: Callable[[int], float] = training_cost,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> DataFrame:
    """Tokenize all texts, append ``end_id`` to each, and pack every token into exactly one sequence.

    Returns one row per sequence, with a unique ``sequence_id``, its ``capacity``, the unpadded ``token_ids`` and their
    count ``n_tokens``. The ``doc_ids``, ``doc_starts`` (token offset in the source document) and ``lengths`` arrays
    have one entry per piece.

    A null or empty text yields only ``end_id``. A text over the maximum capacity is split into full sequences and a
    remainder. Pieces of equal length are ordered by hash, so the result does not depend on the input partitioning.
    Duplicate rows and rows with a null ``doc_id`` are all packed. Empty input yields no sequences. Other columns are
    not read.
    """
    if not capacities or min(capacities) < 1:
        raise ValueError("Give at least one capacity, and only positive ones")
    costs = {capacity: cost_fn(capacity) for capacity in capacities}
    encoder = DocumentEncoder(documents.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in encoder(batches):
            yield _split_documents(batch, max(costs))

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # A shard exceeds one batch only when it is skewed by many duplicate rows.
        next_id = key[0].as_py() << 32
        for batch in rebatch_by_tokens(
            map(_unpack_ids, batches), 2 * text_bytes_per_shard
        ):
            sequences = _build_sequences(batch, costs, next_id)
            next_id += len(sequences)
            yield from slice_batch(
                sequences, sequences["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
            )

    texts_df = documents.select(col("doc_id").cast("long"), "text")
    pieces_df = texts_df.mapInArrow(
        tokenize_and_split, "doc_id long, doc_start long, packed binary"
    )
    pieces_df = pieces_df.withColumn("lot", xxhash64("doc_id", "doc_start", "packed"))
    sharded_df = pieces_df.withColumn(
        "shard", pmod("lot", lit(shard_count(texts_df, text_bytes_per_shard)))
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, _SEQUENCE_SCHEMA)
