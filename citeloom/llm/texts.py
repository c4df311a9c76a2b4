"""Executor-side array utilities: text buffers, word splitting, window hashing and winnowing.

Tasks process Arrow batches in chunks of about 1 MB of text, so memory usage does not depend on partition size. A text
that exceeds the chunk size starts a new chunk and is never split.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_ROW_OVERHEAD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class TextBuffer(NamedTuple):
    """Texts stored in one contiguous byte buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Byte ranges of the words in a :class:`TextBuffer`: text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class FingerprintRuns(NamedTuple):
    """Run-length encoded fingerprints: in text ``row``, the ``count`` windows starting at ``first`` share ``key``.

    ``recurs`` flags runs whose fingerprint comes from more than one position, as in periodic text.
    """

    row: np.ndarray
    first: np.ndarray
    count: np.ndarray
    key: np.ndarray
    recurs: np.ndarray


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_to_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment sizes into each element's segment index and its position within that segment."""
    segment_idx = np.repeat(np.arange(len(sizes)), sizes)
    return segment_idx, np.arange(len(segment_idx)) - offsets(sizes)[segment_idx]


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def slice_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of a batch whose row ``sizes``, excluding the first row, total less than ``limit``."""
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        yield from slice_batch(
            batch,
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES,
            chunk_bytes,
        )


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """Convert a string or binary column to a :class:`TextBuffer`, treating nulls as empty texts."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(column) + 1, column.offset * 8)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def byte_class(predicate: Callable[[int], bool]) -> bytes:
    """Build a 256-entry lookup table for :func:`in_class`."""
    return bytes(map(predicate, range(256)))


def in_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
    return np.frombuffer(bytearray(data).translate(table), np.bool_)


NOT_WHITE_SPACE = byte_class(lambda byte: byte not in WHITE_SPACE)


def find_words(texts: TextBuffer, word_mask: np.ndarray) -> WordSpans:
    """Find words as maximal runs of bytes selected by ``word_mask``. Words never cross text boundaries."""
    continues_word = np.zeros(len(word_mask) + 1, np.bool_)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, texts.bounds))


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract byte ranges into a binary column. The ranges must be sorted and disjoint."""
    bounds = np.append(np.column_stack([starts, ends]).ravel(), len(data))
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).take(
        np.arange(0, len(bounds) - 1, 2)
    )


def sliding_byte_windows(
    data: np.ndarray, dtype: str = "<u8", padding: int = 0
) -> np.ndarray:
    """Return the 8-byte window at each position as an integer, after appending ``padding`` zero bytes to the data."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def word_hashes(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    windows = sliding_byte_windows(texts.data)
    lengths = words.ends - words.starts
    hashes = (
        windows[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64) * np.uint64(_GOLDEN)
    long_words = np.flatnonzero(lengths > 8)
    word_idx, lane = expand_to_indices((lengths[long_words] - 1) // 8)
    word_idx = long_words[word_idx]
    pos = words.starts[word_idx] + 8 * (lane + 1)
    np.add.at(
        hashes,
        word_idx,
        mix64(
            mix64(
                windows[pos]
                & _LOW_BYTE_MASKS[np.minimum(words.ends[word_idx] - pos, 8)]
            )
            + lane.view("u8")
        ),
    )
    return mix64(hashes)


def _doubling_steps(covered: int, width: int) -> Iterator[int]:
    while covered < width:
        step = min(covered, width - covered)
        covered += step
        yield step


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash every sliding window of ``width`` symbols, given hashes that each span ``covered`` symbols."""
    for level, step in enumerate(_doubling_steps(covered, width)):
        combined = hashes[:-step] * np.uint64(
            pow(_MIX_1, 2 * level + 1, 1 << 64) ^ level << 32
        )
        combined += hashes[step:]
        hashes = combined
    return hashes


def winnow(
    gram_hashes: np.ndarray, bounds: np.ndarray, gram: int, window: int
) -> FingerprintRuns:
    """Fingerprint each window of ``window`` symbols with the minimum hash of its n-grams of length ``gram``.

    A fingerprint depends only on the window's content, so identical windows always get the same one. Adjacent
    windows usually share a fingerprint and are returned as runs of at most ``window - gram + 1`` windows.
    """
    grams_per_window = window - gram + 1
    min_hashes = (gram_hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(gram_hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, grams_per_window):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    eligible_rows = np.flatnonzero(np.diff(bounds) >= window)
    is_boundary = np.ones(len(min_hashes) + 1, np.bool_)
    is_boundary[1:-1] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[bounds[eligible_rows]] = is_boundary[
        bounds[eligible_rows + 1] - window + 1
    ] = True
    run_bounds = np.flatnonzero(is_boundary)
    row = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
    in_bounds = run_bounds[:-1] + window <= bounds[row + 1]
    row = row[in_bounds]
    run_starts = run_bounds[:-1][in_bounds]
    run_ends = run_bounds[1:][in_bounds]
    key = gram_hashes[(min_hashes[run_starts] & _LOW_32_BITS_MASK).view(np.int64)]

    is_new_group = np.ones(len(key) + 1, np.bool_)
    is_new_group[1:-1] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    first_runs = np.flatnonzero(is_new_group[:-1])
    last_runs = np.flatnonzero(is_new_group[1:])
    group_idx, split_idx = expand_to_indices(
        -((run_starts[first_runs] - run_ends[last_runs]) // grams_per_window)
    )
    first_runs = first_runs[group_idx]
    last_runs = last_runs[group_idx]
    start = run_starts[first_runs] + split_idx * grams_per_window
    count = np.minimum(run_ends[last_runs] - start, grams_per_window)
    return FingerprintRuns(
        row[first_runs],
        start - bounds[row[first_runs]],
        count,
        key[first_runs],
        last_runs > first_runs,
    )
