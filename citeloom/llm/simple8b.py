"""Simple-8b encoding (Anh and Moffat, 2010) of token ids, in independently decodable blocks.

The top four bits of each 64-bit word select the number and width of the slots in the other sixty. A slot holds an id
plus one. Zero is the *escape* marker: a rare, large id is stored as the next entry of a separate array, so that it does
not widen neighbouring slots. No word crosses a block boundary, and offsets locate each block's words and escapes.
"""

from typing import NamedTuple

import numpy as np

from citeloom.llm.texts import offsets

# Slots per word and bits per slot for each of the sixteen selectors.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

IDS_PER_BLOCK = 1024
ESCAPE_BITS = 15

_SELECTOR_SHIFT = np.uint64(60)
_PADDED_ROW_LENGTH = IDS_PER_BLOCK + SLOTS[0]
_BLOCKS_PER_BATCH = 512


class EncodedIds(NamedTuple):
    """``count`` encoded ids. Block ``b`` begins at word ``word_offsets[b]`` and at escape ``escape_offsets[b]``."""

    count: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def _to_padded_rows(values: np.ndarray) -> np.ndarray:
    """Reshape to one row per block, zero-padded so that a block's last word cannot extend into the next block."""
    blocks = np.pad(values, (0, -len(values) % IDS_PER_BLOCK)).reshape(
        -1, IDS_PER_BLOCK
    )
    return np.pad(blocks, ((0, 0), (0, _PADDED_ROW_LENGTH - IDS_PER_BLOCK)))


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each position, return the selector with the most slots that fits the values starting there."""
    selectors = np.full(len(values), len(SLOTS) - 1, np.uint8)
    window_max = values
    for selector in range(len(SLOTS) - 2, -1, -1):
        extra_slots = SLOTS[selector] - SLOTS[selector + 1]
        window_max = np.maximum(window_max[:-extra_slots], window_max[extra_slots:])
        selectors[: len(window_max)] -= window_max < 1 << int(WIDTHS[selector])
    return selectors


def _pack(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack values greedily, vectorised across blocks. Return the packed words and the word count of each block."""
    values = blocks.ravel()
    selectors = _densest_selectors(values)
    is_word_start = np.zeros(len(values), np.bool_)
    cursors = np.arange(len(blocks)) * _PADDED_ROW_LENGTH
    block_ends = cursors + IDS_PER_BLOCK
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SLOTS[selectors[cursors]]
        cursors, block_ends = (
            cursors[cursors < block_ends],
            block_ends[cursors < block_ends],
        )
    word_starts = np.flatnonzero(is_word_start)
    selectors = selectors[word_starts]
    words = np.empty(len(word_starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        packed = np.full(len(word_indices), np.uint64(selector) << _SELECTOR_SHIFT)
        for slot in range(SLOTS[selector] if WIDTHS[selector] else 0):
            packed |= values[slot:][starts].astype(np.uint64) << np.uint64(
                slot * WIDTHS[selector]
            )
        words[word_indices] = packed
    return words, np.count_nonzero(is_word_start.reshape(blocks.shape), axis=1)


def encode(ids: np.ndarray, escape_bits: int = ESCAPE_BITS) -> EncodedIds:
    """Encode one or more ids below 2**32. Ids that would need a slot wider than ``escape_bits`` bits are escaped."""
    ids = ids.astype(np.uint32, copy=False)
    escape_threshold = (1 << min(escape_bits, 32)) - 1
    batch_size = _BLOCKS_PER_BATCH * IDS_PER_BLOCK
    batches = (
        (batch + np.uint32(1)) * (batch < escape_threshold)
        for batch in np.split(ids, range(batch_size, len(ids), batch_size))
    )
    words, word_counts = zip(*(_pack(_to_padded_rows(batch)) for batch in batches))
    escape_indices = np.flatnonzero(ids >= escape_threshold)
    word_offsets = offsets(np.concatenate(word_counts))
    escape_offsets = np.searchsorted(
        escape_indices, np.arange(len(word_offsets)) * IDS_PER_BLOCK
    )
    escapes = ids[escape_indices].astype(np.min_scalar_type(ids.max()))
    return EncodedIds(
        len(ids), word_offsets, escape_offsets, np.concatenate(words), escapes
    )


def _decode_blocks(encoded: EncodedIds, start_block: int, end_block: int) -> np.ndarray:
    bounds = encoded.word_offsets[start_block : end_block + 1].astype(np.int64)
    words = encoded.words[bounds[0] : bounds[-1]]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    word_starts = offsets(SLOTS[selectors])[:-1]
    word_starts += np.repeat(
        np.arange(end_block - start_block) * _PADDED_ROW_LENGTH
        - word_starts[bounds[:-1] - bounds[0]],
        np.diff(bounds),
    )
    blocks = np.zeros((end_block - start_block) * _PADDED_ROW_LENGTH, np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        packed = words[word_indices]
        starts = word_starts[word_indices]
        width = int(WIDTHS[selector])
        for slot in range(SLOTS[selector] if width else 0):
            blocks[slot:][starts] = packed >> np.uint64(slot * width) & np.uint64(
                (1 << width) - 1
            )
    values = blocks.reshape(-1, _PADDED_ROW_LENGTH)[:, :IDS_PER_BLOCK].ravel()[
        : encoded.count - start_block * IDS_PER_BLOCK
    ]
    ids = values - np.uint32(1)
    ids[values == 0] = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[end_block]
    ]
    return ids


def decode(encoded: EncodedIds, start: int = 0, end: int | None = None) -> np.ndarray:
    """Decode the ids at positions ``[start, end)``, by default all. Only blocks that overlap the range are read."""
    end = encoded.count if end is None else end
    start_block = start // IDS_PER_BLOCK
    end_block = -(-end // IDS_PER_BLOCK)
    batches = [
        _decode_blocks(encoded, block, min(block + _BLOCKS_PER_BATCH, end_block))
        for block in range(start_block, end_block, _BLOCKS_PER_BATCH)
    ]
    return np.concatenate([np.empty(0, np.uint32), *batches])[start % IDS_PER_BLOCK :][
        : end - start
    ]
