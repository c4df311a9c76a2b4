"""Blockwise suffix sorting of a single task's shard using a difference cover (Kärkkäinen, 2007).

For any two positions, some shift smaller than ``PERIOD`` maps both into the cover. Once the suffixes at cover positions
are ranked, two suffixes with the same first ``PERIOD`` bytes can be compared with two rank lookups, regardless of their
common prefix length. Only those ranks and one bucket of suffixes are held in memory at a time.
"""

from collections.abc import Iterator

import numpy as np

from citeloom.llm.texts import sliding_byte_windows

PERIOD = 64
# Minimum difference cover: the pairwise differences produce every residue modulo 64.
COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)
SUFFIXES_PER_BUCKET = 1 << 15

_SPLITTER_SAMPLES_PER_BUCKET = 64
_IN_COVER = np.isin(np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER)
_COMMON_SHIFT = (_IN_COVER[:, None] & _IN_COVER[None]).argmax(axis=2).astype(np.uint8)
_INDEX_IN_COVER = np.searchsorted(COVER, np.arange(PERIOD))


class _PartialSort:
    """Incremental multi-key sort. ``heads`` marks the start of each equal-key group; ``tied`` indexes the tied items."""

    def __init__(self, items: np.ndarray):
        self.items = items.copy()
        self.heads = np.zeros(len(items) + 1, np.bool_)
        self.heads[[0, -1]] = True
        self.tied = np.arange(len(items) if len(items) > 1 else 0)

    def tied_items(self) -> np.ndarray:
        return self.items[self.tied]

    def groups(self) -> np.ndarray:
        """Return the zero-based group id of each tied item."""
        return np.cumsum(self.heads[self.tied]) - 1

    def refine(self, keys: np.ndarray) -> None:
        """Sort within each group by the next sort key, given one key per tied item."""
        group_ids = self.groups()
        needs_sort = np.zeros(len(group_ids), np.bool_)
        needs_sort[
            group_ids[1:][(keys[1:] != keys[:-1]) & (group_ids[1:] == group_ids[:-1])]
        ] = True
        unsorted_idx = np.flatnonzero(needs_sort[group_ids])
        by_key = unsorted_idx[np.argsort(keys[unsorted_idx])]
        by_group = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(by_key))) & 0xFFFFFFFF
        ]
        positions = self.tied[unsorted_idx]
        keys = keys[by_group]
        self.items[positions] = self.items[self.tied[by_group]]
        self.heads[positions[1:][keys[1:] != keys[:-1]]] = True
        self.tied = self.tied[~(self.heads[self.tied] & self.heads[self.tied + 1])]


def _sort_by_one_period(byte_windows: np.ndarray, suffixes: np.ndarray) -> _PartialSort:
    sorter = _PartialSort(suffixes)
    for depth in range(0, PERIOD, 8):
        sorter.refine(byte_windows[sorter.tied_items() + depth].astype(np.uint64))
    return sorter


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _INDEX_IN_COVER[positions % PERIOD]


def _compute_cover_ranks(byte_windows: np.ndarray, length: int) -> np.ndarray:
    """Rank the suffixes at cover positions by prefix doubling. Shifting by ``PERIOD`` stays within the cover."""
    sample = np.add.outer(np.arange(0, length + PERIOD, PERIOD), COVER).ravel()
    sorter = _sort_by_one_period(byte_windows, sample)
    sorter.items = _sample_index(sorter.items)
    ranks = np.empty(len(sample), np.int32)
    step = len(COVER)
    while True:
        ranks[sorter.items] = np.cumsum(sorter.heads[:-1])
        if not len(sorter.tied):
            return ranks
        next_idx = sorter.tied_items() + step
        sorter.refine(
            np.where(
                next_idx < len(ranks), ranks.take(next_idx, mode="clip"), -next_idx
            )
        )
        step *= 2


def _break_ties(sorter: _PartialSort, ranks: np.ndarray) -> None:
    """Quicksort all tied groups at once, comparing each suffix with its group's pivot using the cover ranks."""
    while len(sorter.tied):
        suffixes = sorter.tied_items()
        group_ids = sorter.groups()
        boundaries = np.append(np.flatnonzero(sorter.heads[sorter.tied]), len(suffixes))
        pivots = suffixes[(boundaries[:-1] + boundaries[1:]) // 2][group_ids]
        shift = _COMMON_SHIFT[suffixes % PERIOD, pivots % PERIOD]
        sorter.refine(
            np.sign(
                ranks[_sample_index(suffixes + shift)]
                - ranks[_sample_index(pivots + shift)]
            )
        )


def iter_sorted_buckets(
    data: np.ndarray, suffixes: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
) -> Iterator[np.ndarray]:
    """Yield the suffix array for the given positions in ``data``, one bucket at a time.

    Suffixes with the same first eight bytes are in the same bucket.
    """
    byte_windows = sliding_byte_windows(data, ">u8", padding=3 * PERIOD)
    ranks = _compute_cover_ranks(byte_windows, len(data))
    prefixes = byte_windows[suffixes].astype(np.uint64)
    stride = max(1, bucket_size // _SPLITTER_SAMPLES_PER_BUCKET)
    splitters = np.unique(np.sort(prefixes[::stride])[:: bucket_size // stride])
    bucket_ids = np.searchsorted(splitters[1:], prefixes, "right").astype(
        np.min_scalar_type(len(splitters))
    )
    for bucket_id in range(len(splitters)):
        sorter = _sort_by_one_period(byte_windows, suffixes[bucket_ids == bucket_id])
        _break_ties(sorter, ranks)
        yield sorter.items
