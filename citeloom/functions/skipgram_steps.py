"""Executor-side NumPy routines for skip-gram training: SGD on a corpus partition and merging of weight updates."""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
from numpy.lib.stride_tricks import as_strided, sliding_window_view

NOISE_PER_PAIR = 5

_NOISE_WORDS = 16
_RUN_TOKENS = 16
_BATCH_TOKENS = 1024
_FEWEST_BATCHES = 64
_BATCHES_AT_ONCE = 32
_FULL_STEPS = 8
_LONGEST_STEP = 1.0


def compute_context_sizes(doc_ids: np.ndarray, window_sizes: np.ndarray) -> np.ndarray:
    """Count each token's left and right context within its window and document. ``doc_ids`` must be ascending."""
    sizes = np.zeros((2, len(doc_ids)), np.int16)
    for distance in range(1, window_sizes.max() + 1):
        same_doc = doc_ids[distance:] == doc_ids[:-distance]
        sizes[0, distance:] += same_doc
        sizes[1, :-distance] += same_doc
    return np.minimum(sizes, window_sizes, out=sizes)


def run_sgd(
    weights: np.ndarray,
    text: np.ndarray,
    sizes: np.ndarray,
    rates: tuple[float, float],
    rng: np.random.Generator,
) -> None:
    """Run SGD with negative sampling over ``text`` with the given context ``sizes``, updating ``weights`` in place.

    ``weights`` holds the input and output vectors. The learning rate decays linearly from ``rates[0]`` to ``rates[1]``.
    Neighbouring tokens share negative samples, so each batch needs only a few matrix multiplications.
    """
    vocab_size = weights.shape[1]
    window = max(int(sizes.max()), 1)
    run_size = max(_RUN_TOKENS, 2 * window)
    num_groups = max(
        min(len(text) // _FEWEST_BATCHES, _BATCH_TOKENS) // (2 * run_size), 1
    )
    batch_size = num_groups * 2 * run_size
    padding = -len(text) % batch_size
    batches = sliding_window_view(
        np.pad(text, (window, window + padding), mode="wrap"), batch_size + 2 * window
    )[::batch_size]
    sizes = np.pad(sizes, ((0, 0), (0, padding))).reshape(2, -1, 1, batch_size)
    offsets = np.arange(-window, window + 1, dtype=np.int16)[:, None]
    offsets[offsets == 0] = window + 1
    negatives = text[
        rng.integers(len(text), size=(len(batches), num_groups * _NOISE_WORDS))
    ]
    trainer = _BatchTrainer(
        np.ascontiguousarray(weights).reshape(2 * vocab_size, -1),
        num_groups,
        run_size,
        window,
    )

    for chunk_start in range(0, len(batches), _BATCHES_AT_ONCE):
        # Precompute the weight-independent inputs for a chunk of batches at a time.
        chunk = slice(chunk_start, chunk_start + _BATCHES_AT_ONCE)
        rows = np.hstack(
            [
                batches[chunk, window:-window],
                batches[chunk] + vocab_size,
                negatives[chunk] + vocab_size,
            ]
        )
        left_sizes, right_sizes = sizes[:, chunk]
        context_mask = (-left_sizes <= offsets) & (offsets <= right_sizes)
        negative_weights = (left_sizes + right_sizes) * np.float32(
            -NOISE_PER_PAIR / _NOISE_WORDS
        )
        for batch_idx, layers in enumerate(_group_by_occurrence(rows)):
            start = (chunk_start + batch_idx) * batch_size
            trainer.differentiate(
                rows[batch_idx], context_mask[batch_idx], negative_weights[batch_idx]
            )
            trainer.step(
                *layers, rate=rates[0] + (rates[1] - rates[0]) * start / len(text)
            )
    weights[:] = trainer.model.reshape(weights.shape)


def _chance_of_context(scores: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place, shifted so that a score of zero corresponds to random co-occurrence."""
    scores -= math.log(NOISE_PER_PAIR)
    scores *= 0.5
    np.tanh(scores, out=scores)
    scores += 1
    scores *= 0.5
    return scores


def _group_by_occurrence(
    rows: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]]:
    """Return each batch's distinct row indices, their counts, a permutation into layers, and the layer widths.

    Layer n holds the nth occurrence of each row. Rows within a layer are sorted by descending frequency, so each layer
    of gradients can be accumulated into the first with a single slice addition.
    """
    num_batches, size = rows.shape
    position_bits = size.bit_length()
    key_type = (
        np.int32 if int(rows.max()).bit_length() + position_bits < 32 else np.int64
    )
    keys = np.sort(
        rows.astype(key_type, copy=False) << position_bits
        | np.arange(size, dtype=key_type)
    )
    rows = keys >> position_bits
    positions = keys & ((1 << position_bits) - 1)
    is_first = np.ones(rows.shape, np.bool_)
    is_first[:, 1:] = rows[:, 1:] != rows[:, :-1]
    starts = np.flatnonzero(is_first)
    counts = np.diff(starts, append=rows.size)

    num_layers = counts.max()
    ranks = starts // size * num_layers + num_layers - counts
    rank_order = ranks.astype(np.min_scalar_type(num_batches * num_layers)).argsort(
        kind="stable"
    )
    starts = starts.take(rank_order)
    counts = counts.take(rank_order)
    widths = (
        np.bincount(ranks, minlength=num_batches * num_layers)
        .reshape(num_batches, num_layers)
        .cumsum(axis=1)[:, ::-1]
    )
    offsets = widths[:, 0].cumsum() - widths[:, 0]
    flat_widths = widths.ravel()
    group_ids = np.arange(rows.size) - (
        flat_widths.cumsum() - flat_widths - offsets.repeat(num_layers)
    ).repeat(flat_widths)
    permutations = positions.take(
        starts.take(group_ids)
        + np.tile(np.arange(num_layers), num_batches).repeat(flat_widths)
    )
    return zip(
        np.split(rows.take(starts).astype(np.intp), offsets[1:]),
        np.split(counts, offsets[1:]),
        permutations.reshape(rows.shape).astype(np.intp),
        [batch_widths[batch_widths > 0].tolist() for batch_widths in widths],
    )


class _BatchTrainer:
    """Trains ``model`` one mini-batch at a time using preallocated, reusable buffers.

    ``vectors`` and ``gradients`` hold a batch's model rows in this order: the input vectors of its tokens, the output
    vectors of its tokens plus one window on each side, and the output vectors of its negative samples.
    """

    def __init__(
        self, model: np.ndarray, num_groups: int, run_size: int, window: int
    ) -> None:
        num_runs = 2 * num_groups
        width = run_size + 2 * window
        num_diagonals = 2 * window + 1
        dimensions = model.shape[1]
        *split_points, num_rows = np.cumsum(
            [
                num_runs * run_size,
                num_runs * run_size + 2 * window,
                num_groups * _NOISE_WORDS,
            ]
        )
        self.model = model
        self.vectors, self.gradients = buffers = np.empty(
            (2, num_rows, dimensions), np.float32
        )
        inputs, (outputs, output_grads), negatives = np.split(
            buffers, split_points, axis=1
        )
        self.runs, self.of_runs = inputs.reshape(2, num_runs, run_size, dimensions)
        self.grouped = self.runs.reshape(num_groups, -1, dimensions)
        self.contexts = sliding_window_view(outputs, width, axis=0)[::run_size].mT
        self.of_contexts = output_grads[: num_runs * run_size].reshape(self.runs.shape)
        self.of_end = output_grads[num_runs * run_size :]
        self.others, self.of_others = negatives.reshape(
            2, num_groups, _NOISE_WORDS, dimensions
        )
        self.carried = np.zeros((num_runs + 1, run_size, dimensions), np.float32)

        self.scores = np.empty(
            (num_diagonals + _NOISE_WORDS, num_runs, run_size), np.float32
        )
        self.near, self.push = self.scores[:num_diagonals], self.scores[
            num_diagonals:
        ].reshape(num_groups, _NOISE_WORDS, -1)
        self.products, self.pull = np.zeros((2, num_runs, width, run_size), np.float32)
        # Only a diagonal band of each run's token-context dot products falls within the window.
        run_stride, context_stride, token_stride = self.pull.strides
        band = self.near.shape, (
            context_stride,
            run_stride,
            context_stride + token_stride,
        )
        self.near_products, self.near_pull = as_strided(
            self.products, *band
        ), as_strided(self.pull, *band)

    def differentiate(
        self, rows: np.ndarray, context_mask: np.ndarray, negative_weights: np.ndarray
    ) -> None:
        """Compute the ``gradients`` for a batch. ``context_mask`` has one row per offset and one column per token."""
        context_scores = self.near
        positive_coeffs = self.pull
        negative_coeffs = self.push
        # Use mode="clip" because take buffers its output in the default mode.
        self.model.take(rows, axis=0, out=self.vectors, mode="clip")
        np.matmul(self.contexts, self.runs.mT, out=self.products)
        np.matmul(self.others, self.grouped.mT, out=negative_coeffs)
        context_scores[:] = self.near_products
        _chance_of_context(self.scores)
        np.subtract(1, context_scores, out=context_scores)
        context_scores *= context_mask.reshape(context_scores.shape)
        self.near_pull[:] = context_scores
        negative_coeffs *= negative_weights.reshape(len(negative_coeffs), 1, -1)

        np.matmul(negative_coeffs, self.grouped, out=self.of_others)
        # The contexts of consecutive runs overlap, so carry the trailing gradients into the next run.
        run_size = self.runs.shape[1]
        overlap = len(self.of_end)
        np.matmul(
            positive_coeffs[:, run_size:, -overlap:],
            self.runs[:, -overlap:],
            out=self.carried[1:, :overlap],
        )
        np.matmul(positive_coeffs[:, :run_size], self.runs, out=self.of_contexts)
        self.of_contexts += self.carried[:-1]
        self.of_end[:] = self.carried[-1, :overlap]
        # The input vectors are no longer needed, so reuse their buffer for their negative-sample gradients.
        np.matmul(negative_coeffs.mT, self.others, out=self.grouped)
        np.matmul(positive_coeffs.mT, self.contexts, out=self.of_runs)
        self.of_runs += self.runs

    def step(
        self,
        rows: np.ndarray,
        counts: np.ndarray,
        order: np.ndarray,
        widths: list[int],
        rate: float,
    ) -> None:
        """Update each row with its summed gradients, damping words frequent in the batch to avoid overshooting."""
        layered_grads = self.gradients.take(
            order, axis=0, out=self.vectors, mode="clip"
        )
        for start, end in pairwise(accumulate(widths)):
            acc = layered_grads[: end - start]
            acc += layered_grads[start:end]
        updates = layered_grads[: len(rows)]
        scale = rate * np.minimum(_FULL_STEPS / counts, 1)
        scale /= np.maximum(
            scale * np.sqrt(np.vecdot(updates, updates)) / _LONGEST_STEP, 1
        )
        updates *= scale.astype(np.float32)[:, None]
        updates += self.model.take(
            rows, axis=0, out=self.gradients[: len(rows)], mode="clip"
        )
        # View each row as one opaque value so that it is written with a single copy.
        row_dtype = np.dtype((np.void, updates.strides[0]))
        self.model.view(row_dtype).put(rows, updates.view(row_dtype))


def merge_updates(updates: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Merge each group of updates into one, scaled so that orthogonal updates sum and identical ones count once."""
    sums = updates[starts]
    counts = np.diff(starts, append=len(updates))
    for offset in range(1, counts.max(initial=0)):
        sums[counts > offset] += updates[starts[counts > offset] + offset]
    sum_sq_norms = np.add.reduceat(np.vecdot(updates, updates), starts)
    merged_sq_norm = np.vecdot(sums, sums)
    return (
        sums
        * np.divide(
            sum_sq_norms,
            merged_sq_norm,
            out=np.ones_like(sum_sq_norms),
            where=merged_sq_norm > sum_sq_norms,
        )[..., None]
    )
