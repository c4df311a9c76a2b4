"""Near-duplicate detection with SimHash and the generalised pigeonhole principle (Qin et al., 2018).

Split the 64 bits into ``m`` partitions and give each a threshold of -1 or more. If the thresholds sum to
``max_distance - m + 1``, two fingerprints within ``max_distance`` are within the threshold in some partition. Any such
allocation finds every neighbour, so the lowest-cost one is chosen for each fingerprint:

1. Group correlated bits into partitions, and estimate the candidates per probe from histograms of all fingerprints.
2. Allocate each fingerprint's thresholds by dynamic programming; -1 skips a partition in which it has many candidates.
3. Join on the signatures within the thresholds, then verify the full Hamming distance of each candidate pair.
4. Avoid pairwise comparison for hot signatures by joining their members and probes on midpoints, the values within half
   the distance of both. This takes linear work and produces the same connected components.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, struct

from citeloom.llm.frames import AliasedFrame, apply_chunked_udf, sum_counts
from citeloom.llm.repeats import TEXT_KEY, text_keys
from citeloom.operators.components import connected_components
from citeloom.operators.scaling import skew_join, top_per_group
from citeloom.workspace import Scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
FINGERPRINTS_PER_SIGNATURE = 128
HASH_SEED = 42
FINGERPRINT_BITS = 64

_HISTOGRAM_BITS = 11
_ROWS_PER_BATCH = 1 << 18
_VOTES_PER_BATCH = 1 << 15
_SIGNATURE_KEY = ["part", "signature"]


class BitPartition(NamedTuple):
    """A subset of the fingerprint bits, split into ``pieces`` that are short enough for exact histograms.

    ``shares[piece][d][value]`` is the fraction of fingerprints that differ from ``value`` in ``d`` bits of the piece.
    """

    pieces: list[list[int]]
    shares: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return [bit for piece in self.pieces for bit in piece]


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(votes > len(hashes) // 2).tobytes()


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a long, by bitwise majority vote over the XXH64 of its word shingles.

    A-Z are lower-cased. A text shorter than a shingle counts as one shingle, and a text without words hashes to zero.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> pa.Array:
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            np.frombuffer(
                b"".join(_compute_fingerprint(text, shingle_words) for text in texts),
                "<i8",
            )
        )

    return apply_chunked_udf(compute_fingerprints, "long", text=text)


def _mask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)


def _flip_masks(bits: Sequence[int], flip_counts: Sequence[int]) -> np.ndarray:
    """Return all masks over ``bits`` whose number of set bits is in ``flip_counts``."""
    return np.array(
        [
            _mask(subset)
            for count in flip_counts
            for subset in combinations(bits, count)
        ],
        np.int64,
    )


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(math.comb(num_bits, distance) for distance in range(radius + 1))


def _piece_values(fingerprints: np.ndarray, piece: Sequence[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(piece)
    )


def partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose the partition count that minimises probes and false positives. Larger corpora need wider partitions."""

    def estimate_cost(num_parts: int) -> float:
        width = FINGERPRINT_BITS // num_parts
        budgets = np.array_split(range(max_distance + 1), num_parts)
        return sum(_hamming_ball_size(width, len(budget) - 1) for budget in budgets) * (
            1 + num_fingerprints / 2**width
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, num_parts: int
) -> list[list[int]]:
    """Greedily split the bits into evenly sized groups by correlation. ``cooccurrence`` counts pairs of set bits."""
    mean = np.diag(cooccurrence) / total
    stddev = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(cooccurrence / total - np.outer(mean, mean)) / np.outer(
        stddev, stddev
    )
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(range(FINGERPRINT_BITS), num_parts)):
        group = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def _fit_partitions(
    fingerprints: DataFrame, total: int, max_distance: int, num_parts: int
) -> list[BitPartition]:
    def count_bit_pairs(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        is_set = (
            batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1
        ).astype(np.float64)
        counts += (is_set.T @ is_set).astype(np.int64)

    groups = group_correlated_bits(
        sum_counts(fingerprints, count_bit_pairs, (FINGERPRINT_BITS, FINGERPRINT_BITS)),
        total,
        num_parts,
    )
    pieces_by_group = [
        [
            piece.tolist()
            for piece in np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS))
        ]
        for bits in groups
    ]
    pieces = [piece for group in pieces_by_group for piece in group]

    def count_values(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for histogram, piece in zip(counts, pieces):
            histogram += np.bincount(
                _piece_values(batch["fingerprint"].to_numpy(), piece),
                minlength=len(histogram),
            )

    histograms = (
        sum_counts(fingerprints, count_values, (len(pieces), 1 << _HISTOGRAM_BITS))
        / total
    )

    def compute_distance_shares(piece: list[int]) -> np.ndarray:
        histogram = histograms[pieces.index(piece)]
        values = np.arange(1 << len(piece))[:, None]
        masks_by_distance = (
            _flip_masks(range(len(piece)), [distance])
            for distance in range(max_distance + 1)
        )
        return np.array(
            [histogram[values ^ masks].sum(axis=1) for masks in masks_by_distance]
        )

    return [
        BitPartition(group, [compute_distance_shares(piece) for piece in group])
        for group in pieces_by_group
    ]


def _estimate_probe_costs(
    fingerprints: np.ndarray, partition: BitPartition, total: int, max_distance: int
) -> np.ndarray:
    """Estimate each fingerprint's cost as lookups plus expected candidates. Row ``t + 1`` is for threshold ``t``."""
    candidate_counts = np.zeros((max_distance + 1, len(fingerprints)))
    candidate_counts[0] = total
    for piece, shares in zip(partition.pieces, partition.shares):
        piece_shares = shares[:, _piece_values(fingerprints, piece)]
        candidate_counts = np.array(
            [
                (candidate_counts[: d + 1] * piece_shares[d::-1]).sum(axis=0)
                for d in range(max_distance + 1)
            ]
        )
    lookups = [
        [_hamming_ball_size(len(partition.bits), threshold)]
        for threshold in range(max_distance + 1)
    ]
    return np.vstack(
        [np.zeros(len(fingerprints)), candidate_counts.cumsum(axis=0) + lookups]
    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost thresholds that find every neighbour.

    ``costs`` is indexed by ``[partition, threshold + 1, fingerprint]`` and the result by ``[partition, fingerprint]``.
    """
    num_parts, num_levels, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_levels)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        choices.append(np.array([option.argmin(axis=0) for option in options]))
    allocated = np.empty((num_parts, num_fingerprints), np.int64)
    remaining = np.full(num_fingerprints, num_levels - 1)
    for part in range(num_parts - 1, 0, -1):
        allocated[part] = choices[part - 1][remaining, np.arange(num_fingerprints)]
        remaining -= allocated[part]
    allocated[0] = remaining
    return allocated - 1


def _iter_probe_signatures(
    fingerprints: np.ndarray, mask: np.int64, flips: np.ndarray, part: int
) -> Iterator[pa.RecordBatch]:
    for chunk in np.array_split(
        fingerprints, len(fingerprints) * len(flips) // _ROWS_PER_BATCH + 1
    ):
        signatures = ((chunk & mask)[:, None] ^ flips).ravel()
        part_ids = np.full(len(signatures), part, np.int32)
        yield pa.record_batch(
            {
                "part": part_ids,
                "signature": signatures,
                "fingerprint": chunk.repeat(len(flips)),
            }
        )


def _generate_probes(
    fingerprints: DataFrame,
    partitions: list[BitPartition],
    total: int,
    max_distance: int,
) -> DataFrame:
    def iter_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            costs = np.array(
                [
                    _estimate_probe_costs(values, partition, total, max_distance)
                    for partition in partitions
                ]
            )
            for part, (partition, thresholds) in enumerate(
                zip(partitions, allocate_thresholds(costs))
            ):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    flips = _flip_masks(partition.bits, range(threshold + 1))
                    yield from _iter_probe_signatures(
                        values[thresholds == threshold],
                        _mask(partition.bits),
                        flips,
                        part,
                    )

    return fingerprints.mapInArrow(
        iter_probes, "part int, signature long, fingerprint long"
    )


def _expand_hamming_ball(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return ``(midpoint, fingerprint)`` for every 64-bit value within ``radius`` of each distinct fingerprint."""

    def iter_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = _flip_masks(range(FINGERPRINT_BITS), range(radius + 1))
        for batch in batches:
            yield from _iter_probe_signatures(
                batch["fingerprint"].to_numpy(),
                _mask(range(FINGERPRINT_BITS)),
                flips,
                0,
            )

    neighbours = fingerprints.distinct().mapInArrow(
        iter_neighbours, "part int, signature long, fingerprint long"
    )
    return neighbours.select(col("signature").alias("midpoint"), "fingerprint")


def _link_via_midpoints(
    probes: DataFrame, members: DataFrame, max_distance: int
) -> DataFrame:
    """Link each probe and member to the smallest member at each of its midpoints.

    One edge per midpoint is enough: a fingerprint that reaches it is within ``max_distance`` of all its members.
    """
    min_members = (
        _expand_hamming_ball(members, max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("dst"))
    )
    source_midpoints = _expand_hamming_ball(
        probes.union(members), max_distance - max_distance // 2
    )
    return (
        source_midpoints.withColumnRenamed("fingerprint", "src")
        .join(min_members, "midpoint")
        .select("src", "dst")
    )


def find_fingerprint_edges(
    fingerprints: DataFrame,
    scratch: Scratch,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = FINGERPRINTS_PER_SIGNATURE,
    num_parts: int | None = None,
) -> DataFrame:
    """Return ``(src, dst)`` edges that connect all distinct fingerprints within ``max_distance`` bits of each other.

    A pair may be connected transitively, and no edge exceeds that distance. ``max_bucket_size`` limits how many
    fingerprints a probe is compared with. ``num_parts`` is the number of bit partitions, by default chosen from the
    number of fingerprints. Neither affects the resulting connected components.
    """
    total = max(fingerprints.count(), 1)
    partitions = _fit_partitions(
        fingerprints,
        total,
        max_distance,
        num_parts or partition_count(total, max_distance),
    )
    signatures = array(
        *(
            col("fingerprint").bitwiseAND(int(_mask(partition.bits)))
            for partition in partitions
        )
    )
    index = fingerprints.select(
        posexplode(signatures).alias(*_SIGNATURE_KEY), "fingerprint"
    )
    probes = _generate_probes(fingerprints, partitions, total, max_distance)
    hot_keys = scratch.store(
        index.groupBy(*_SIGNATURE_KEY)
        .count()
        .filter(col("count") > max_bucket_size)
        .select(*_SIGNATURE_KEY)
    )

    def find_verified_edges(entries: DataFrame) -> DataFrame:
        pairs = probes.toDF(*_SIGNATURE_KEY, "src").join(
            entries.toDF(*_SIGNATURE_KEY, "dst"), _SIGNATURE_KEY
        )
        return pairs.filter(
            f"dst < src AND bit_count(src ^ dst) <= {max_distance}"
        ).select("src", "dst")

    if hot_keys.isEmpty():
        return find_verified_edges(index)
    hot_probes, hot_members = (
        df.join(hot_keys, _SIGNATURE_KEY, "left_semi").select("fingerprint")
        for df in (probes, index)
    )
    midpoint_edges = _link_via_midpoints(hot_probes, hot_members, max_distance).filter(
        "src <> dst"
    )
    return find_verified_edges(
        skew_join(index, hot_keys, _SIGNATURE_KEY, "left_anti")
    ).union(midpoint_edges)


def _add_component_ids(
    df: DataFrame, id_col: Column, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Add a ``leader`` column with the minimum ``id_col`` in the connected component of each row's ``fingerprint``."""
    with Scratch(df.sparkSession, "simhash") as scratch:
        df = scratch.keep(df)
        fingerprints = scratch.store(
            df.groupBy("fingerprint").agg(F.min(id_col).alias("leader"))
        )
        edges = find_fingerprint_edges(
            fingerprints.select("fingerprint"), scratch, max_distance, max_bucket_size
        )
        roots = connected_components(edges, scratch).toDF("fingerprint", "root")
        with_roots = fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        component_ids = with_roots.groupBy("root").agg(F.min("leader").alias("leader"))
        ids_by_fingerprint = scratch.keep(
            skew_join(with_roots.drop("leader"), component_ids, "root").drop("root")
        )
    return df.join(ids_by_fingerprint, "fingerprint")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = FINGERPRINTS_PER_SIGNATURE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labelling each component with its smallest ``doc_id``.

    Documents are linked if their :func:`simhash` differs in at most ``max_distance`` bits. Null and empty texts have
    fingerprint zero and are linked like any other. Texts are never truncated, and a tied bit vote gives 0. Duplicate
    rows are preserved. ``component_id`` is null only if every ``doc_id`` in the component is null. Other columns are
    ignored.
    """
    fingerprints = documents.select(
        "doc_id", simhash(col("text"), shingle_words).alias("fingerprint")
    )
    grouped = _add_component_ids(
        fingerprints, col("doc_id"), max_distance, max_bucket_size
    )
    return grouped.select("doc_id", "fingerprint", col("leader").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = FINGERPRINTS_PER_SIGNATURE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept (nulls last); a hash of the text breaks ties.
    """
    aliased = AliasedFrame(documents)
    keyed = aliased.rows.withColumns(text_keys(aliased))
    fingerprints = keyed.select(
        *TEXT_KEY, simhash(aliased["text"], shingle_words).alias("fingerprint")
    )
    canonical_keys = (
        _add_component_ids(
            fingerprints, struct(*TEXT_KEY), max_distance, max_bucket_size
        )
        .select("leader.*")
        .distinct()
    )
    return aliased.restore(
        top_per_group(keyed.join(canonical_keys, TEXT_KEY), TEXT_KEY, TEXT_KEY, 1)
    )
