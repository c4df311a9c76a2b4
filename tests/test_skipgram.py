import random
import tracemalloc

import numpy as np
import pytest

from citeloom.functions import skipgram_steps
from citeloom.functions.skipgram_steps import (
    NOISE_PER_PAIR,
    compute_context_sizes,
    run_sgd,
    merge_updates,
)
from citeloom.operators import skipgram
from citeloom.operators.skipgram import SkipGram, fit_word2vec
from citeloom.sources.files import create_inline_table
from tests.support import rows


class FirstTokenNegativeSampler:
    def integers(self, _, size):
        return np.zeros(size, int)


@pytest.mark.parametrize(
    ("length", "window", "dimensions"),
    [(1, 5, 6), (45, 5, 7), (9000, 5, 6), (300, 12, 6)],
)
def test_batched_sgd_matches_per_pair_updates(length, window, dimensions, monkeypatch):
    monkeypatch.setattr("citeloom.functions.skipgram_steps._FULL_STEPS", length + 1000)
    rng = np.random.default_rng(3)
    learning_rate = 0.002 / length
    token_ids = rng.integers(30, size=length)
    doc_ids = np.sort(rng.integers(length // 20 + 1, size=length))
    window_sizes = rng.integers(1, window + 1, length)
    initial_weights = rng.normal(0, 0.5, (2, 30, dimensions)).astype(np.float32)
    expected = np.zeros(initial_weights.shape)
    for pos, word in enumerate(token_ids):
        for context_pos in range(
            max(pos - window_sizes[pos], 0), min(pos + window_sizes[pos] + 1, length)
        ):
            if context_pos != pos and doc_ids[context_pos] == doc_ids[pos]:
                for target, label, num_samples in (
                    (token_ids[context_pos], 1, 1),
                    (token_ids[0], 0, NOISE_PER_PAIR),
                ):
                    error = label - 1 / (
                        1
                        + NOISE_PER_PAIR
                        * np.exp(-initial_weights[0, word] @ initial_weights[1, target])
                    )
                    expected[0, word] += (
                        learning_rate * num_samples * error * initial_weights[1, target]
                    )
                    expected[1, target] += (
                        learning_rate * num_samples * error * initial_weights[0, word]
                    )

    weights = initial_weights.copy()
    run_sgd(
        weights,
        token_ids,
        compute_context_sizes(doc_ids, window_sizes),
        (learning_rate, learning_rate),
        FirstTokenNegativeSampler(),
    )
    assert np.allclose(weights - initial_weights, expected, rtol=0.03, atol=2e-5)


def test_sgd_does_not_diverge_on_high_frequency_word():
    rng, length = np.random.default_rng(4), 100_000
    token_ids = np.where(rng.random(length) < 0.9, 0, rng.integers(50, size=length))
    weights = rng.normal(0, 0.01, (2, 50, 100)).astype(np.float32)
    run_sgd(
        weights,
        token_ids,
        compute_context_sizes(np.arange(length) // 50, np.full(length, 5)),
        (0.025, 0.025),
        rng,
    )
    assert np.linalg.norm(weights, axis=2).max() < 10


def spy_on_batches(monkeypatch, measure, length=65_536):
    rng = np.random.default_rng(5)
    original_logistic = skipgram_steps._chance_of_context
    measurements = []

    def logistic_spy(scores):
        measurements.append(measure(scores))
        return original_logistic(scores)

    monkeypatch.setattr(skipgram_steps, "_chance_of_context", logistic_spy)
    token_ids = rng.integers(2000, size=length)
    weights = rng.normal(0, 0.01, (2, 2000, 100)).astype(np.float32)
    run_sgd(
        weights,
        token_ids,
        compute_context_sizes(np.arange(length) // 50, np.full(length, 5)),
        (0.025, 0.025),
        rng,
    )
    return measurements


def test_computes_probabilities_only_for_context_window_and_negative_samples(
    monkeypatch,
):
    assert sum(spy_on_batches(monkeypatch, np.size, length=4096)) == 4096 * (
        11 + skipgram_steps._NOISE_WORDS
    )


def test_batches_reuse_vector_buffers(monkeypatch):
    def measure_freed_bytes(_):
        current, peak = tracemalloc.get_traced_memory()
        tracemalloc.reset_peak()
        return peak - current

    tracemalloc.start()
    try:
        freed_bytes = spy_on_batches(monkeypatch, measure_freed_bytes)
    finally:
        tracemalloc.stop()
    assert (
        np.quantile(freed_bytes, 0.9)
        < np.empty((skipgram_steps._BATCH_TOKENS, 100), np.float32).nbytes
    )


@pytest.mark.parametrize("words", [1, 40, 3_000_000])
def test_group_by_occurrence_preserves_all_word_positions_in_order(words):
    rng = np.random.default_rng(7)
    batches = rng.choice(rng.integers(words, size=200, dtype=np.int32), (3, 1500))
    for batch, (unique_words, counts, order, group_sizes) in zip(
        batches, skipgram_steps._group_by_occurrence(batches), strict=True
    ):
        groups = np.split(order, np.cumsum(group_sizes)[:-1])
        assert np.array_equal(np.sort(unique_words.repeat(counts)), np.sort(batch))
        for i, word in enumerate(unique_words):
            assert [group[i] for group in groups if i < len(group)] == np.flatnonzero(
                batch == word
            ).tolist()


def test_merge_counts_identical_updates_once_and_sums_orthogonal_updates():
    updates = np.array([[2, 0], [2, 0], [2, 0], [1, 0], [0, 3], [0, 0]], np.float32)
    assert np.allclose(
        merge_updates(updates, np.array([0, 3, 5])), [[2, 0], [1, 3], [0, 0]]
    )


def test_duplicate_documents_are_balanced_across_shards(spark):
    documents_df = create_inline_table(
        spark, [(["a", "b"],)] * 4000 + [([],), (None,)], "tokens array<string>"
    )
    token_counts = [
        len(shard.text) // 4
        for shard in skipgram._shard_documents(documents_df, 8, seed=1).collect()
    ]
    assert sum(token_counts) == 8000 and max(token_counts) < 1200


def test_multi_round_training_covers_vocabulary_and_is_deterministic(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(6)
    texts = [
        ([f"{topic}-{rng.randrange(5)}" for _ in range(150)],)
        for topic in list(range(40)) * 3
    ]
    documents_df = create_inline_table(
        spark, [*texts, (["once"],), ([],), (None,)], "tokens array<string>"
    )
    config = SkipGram(dimensions=32, passes=2, partitions=3, tokens_per_share=4000)
    monkeypatch.setattr("citeloom.workspace.shared_folder", lambda _: str(tmp_path))
    first_run, second_run = (
        sorted(rows(fit_word2vec(documents_df.repartition(num_partitions), config)))
        for num_partitions in (1, 5)
    )
    assert first_run == second_run
    assert len(list((tmp_path / "citeloom").iterdir())) == 2

    topics = np.array([row[0].split("-")[0] for row in first_run])
    vectors = np.array([row[2] for row in first_run])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        len(topics) == 200
        and (
            topics[(unit_vectors @ unit_vectors.T - 3 * np.eye(200)).argmax(axis=1)]
            == topics
        ).all()
    )
