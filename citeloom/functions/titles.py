"""Expressions for fuzzy title matching."""

import math
from collections.abc import Callable, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    bit_count,
    call_function,
    coalesce,
    floor,
    greatest,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    transform,
    trim,
    try_divide,
    when,
)

from citeloom.functions.vectors import to_lists

# Minimum similarity for two titles to be treated as the same work.
TITLE_SIMILARITY = 0.6

BAND_RECALL = 0.98
SKETCH_WORDS = 4

_SHORT_TITLE_LENGTH = 10
_RANDOM_TRIGRAM_OVERLAP = 0.05
_MIN_HASHES_PER_BAND = 3
_TITLES_PER_BATCH = 512
_SKETCH_BITS = 64 * SKETCH_WORDS
_SKETCH_TOLERANCE = 1 / 3


def normalize_title(title: Column) -> Column:
    """Normalize a title to lowercase alphanumeric words separated by single spaces; return null if none remain."""
    return nullif(trim(regexp_replace(lower(title), r"[^\p{L}\p{Nd}]+", " ")), lit(""))


def edit_similarity(left: Column, right: Column, threshold: float) -> Column:
    """Return the normalized Levenshtein similarity, ``1 - distance / max_length``, or null if below ``threshold``.

    The threshold lets Spark exit early on dissimilar titles.
    """
    max_length = greatest(length(left), length(right))
    max_distance = floor(max_length * (1 - threshold) + 1e-9).cast("int")
    distance = call_function("levenshtein", left, right, max_distance)
    return 1 - try_divide(nullif(distance, lit(-1)), max_length)


def _is_sequence_match(title: str, candidate: str, threshold: float) -> bool:
    matcher = SequenceMatcher(None, title, candidate, autojunk=False)
    return matcher.quick_ratio() >= threshold and matcher.ratio() >= threshold


def find_first_sequence_match(
    title: Column, candidates: Column, threshold: float
) -> Column:
    """Return the 0-based index of the first candidate whose Ratcliff-Obershelp ratio meets ``threshold``, or null.

    The ratio is twice the number of characters in matching blocks divided by the combined length. Native expressions
    resolve pairs that are ruled out by length or where one title contains the other. Spark has no built-in for the
    rest, so unresolved candidates before the first native match go to a Python UDF, which stops at its first match.
    """

    def try_native_match(candidate: Column) -> Column:
        lengths = length(title), length(candidate)
        max_ratio = coalesce(try_divide(2 * least(*lengths), sum(lengths)), lit(1))
        can_match = candidate.isNotNull() & (max_ratio >= threshold)
        return when(~can_match, False).when(
            title.contains(candidate) | candidate.contains(title), True
        )

    def find_first_match(titles: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        match_indices = (
            (
                i
                for i, text in enumerate(row_candidates or ())
                if text and _is_sequence_match(query, text, threshold)
            )
            for query, row_candidates in zip(
                titles.to_pylist(), candidate_lists.to_pylist()
            )
        )
        return pa.array([next(indices, None) for indices in match_indices], pa.int32())

    native_idx = (
        nullif(
            array_position(transform(candidates, try_native_match), True), lit(0)
        ).cast("int")
        - 1
    )
    preceding = F.slice(candidates, 1, coalesce(native_idx, size(candidates)))
    unresolved = transform(
        preceding,
        lambda candidate: when(try_native_match(candidate).isNull(), candidate),
    )
    return coalesce(arrow_udf(find_first_match, "int")(title, unresolved), native_idx)


def band_width(num_titles: int) -> int:
    """Return the hashes per LSH band at which a title collides with about one of ``num_titles`` unrelated titles."""
    return max(
        _MIN_HASHES_PER_BAND,
        round(math.log(num_titles + 1, 1 / _RANDOM_TRIGRAM_OVERLAP)),
    )


def band_count(
    similarity: float, hashes_per_band: int, recall: float = BAND_RECALL
) -> int:
    """Return the LSH bands needed to reach ``recall`` for titles sharing a contiguous ``similarity`` fraction of text.

    The estimate assumes short titles, which lose the largest fraction of trigrams at the ends of the shared substring.
    """
    shared_length = similarity * _SHORT_TITLE_LENGTH
    jaccard = shared_length / (2 * (_SHORT_TITLE_LENGTH + 2) - shared_length)
    return math.ceil(math.log1p(-recall) / math.log1p(-(jaccard**hashes_per_band)))


def _hash_trigrams(
    titles: list[str], multiplier: np.uint64, offset: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of character trigram hashes for all titles, and each title's start index in it."""
    code_points = np.frombuffer(
        "".join(f"\0\0{text}" for text in [*titles, ""]).encode("utf-32-le"), "<u4"
    ).astype("u8")
    trigrams = (
        code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
    ) * multiplier + offset
    return trigrams ^ trigrams >> 32, np.cumsum(
        [0, *(len(text) + 2 for text in titles[:-1])]
    )


def _apply_title_udf(
    batch_func: Callable[[list[str]], np.ndarray], title: Column
) -> Column:
    def compute(titles: pa.Array) -> pa.Array:
        texts = titles.fill_null("").to_pylist()
        starts = range(0, len(texts), _TITLES_PER_BATCH)
        return to_lists(
            np.vstack(
                [
                    batch_func(texts[start : start + _TITLES_PER_BATCH])
                    for start in starts
                ]
            )
        )

    return arrow_udf(compute, "array<long>")(title)


def trigram_bands(title: Column, num_bands: int, hashes_per_band: int) -> Column:
    """Return an array of ``num_bands`` LSH keys, each combining several MinHashes of the title's character trigrams."""
    coeffs = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, hashes_per_band + 1), dtype=np.uint64
        )
        | 1
    )

    def compute_band_keys(titles: list[str]) -> np.ndarray:
        trigrams, starts = _hash_trigrams(titles, *coeffs[0, :2])
        keys = np.zeros((num_bands, len(titles)), np.uint64)
        for key, (band_multiplier, *hash_multipliers) in zip(keys, coeffs):
            for multiplier in hash_multipliers:
                key[:] = key * band_multiplier + np.minimum.reduceat(
                    trigrams * multiplier, starts
                )
        return keys.T.view(np.int64)

    return _apply_title_udf(compute_band_keys, title)


def trigram_sketch(title: Column) -> Column:
    """Return a bitset of ``SKETCH_WORDS`` longs in which each of the title's character trigrams sets one bit."""
    coeffs = np.random.default_rng(1).integers(2**64, size=3, dtype=np.uint64) | 1

    def compute_sketches(titles: list[str]) -> np.ndarray:
        trigrams, starts = _hash_trigrams(titles, *coeffs[:2])
        title_indices = np.repeat(
            np.arange(len(titles)), np.diff(starts, append=len(trigrams))
        )
        bits = np.zeros((len(titles), _SKETCH_BITS), np.bool_)
        bits[title_indices, (trigrams * coeffs[2] >> 48) % _SKETCH_BITS] = True
        return np.packbits(bits, axis=1).view(np.int64)

    return _apply_title_udf(compute_sketches, title)


def passes_sketch_filter(
    left: Sequence[Column],
    right: Sequence[Column],
    max_length: Column,
    similarity: float,
) -> Column:
    """Check whether two :func:`trigram_sketch` bitsets overlap enough to justify computing the edit distance.

    The required overlap, beyond random collisions, is a third lower than the fraction assumed by :func:`band_count`.
    If the longer title's length, ``max_length``, exceeds the sketch's bit count, it is unreliable and the pair passes.
    """

    def popcount(words: Sequence[Column]) -> Column:
        return sum(map(bit_count, words))

    min_overlap = (
        (1 - _SKETCH_TOLERANCE)
        * similarity
        * _SHORT_TITLE_LENGTH
        / (_SHORT_TITLE_LENGTH + 2)
    )
    left_bits = popcount(left)
    right_bits = popcount(right)
    shared_bits = popcount([a.bitwiseAND(b) for a, b in zip(left, right)])
    min_bits = (left_bits + right_bits) * (min_overlap / 2) + left_bits * right_bits * (
        (1 - min_overlap) / _SKETCH_BITS
    )
    return (shared_bits >= min_bits) | (max_length > _SKETCH_BITS)
