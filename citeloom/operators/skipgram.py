"""Train skip-gram word vectors, storing the weights in a table keyed by word.

Documents are hash-partitioned into shards of bounded size, identified by the ``share`` column. Each epoch processes all
shards, a few per round. A round joins each of its shards with the weights for that shard's words, trains each shard in
one task, and merges the updates by word. A task holds only its shard and the model rows that the shard uses.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from citeloom.functions.skipgram_steps import (
    compute_context_sizes,
    run_sgd,
    merge_updates,
)
from citeloom.functions.vectors import DIMENSIONS, to_lists, to_packed
from citeloom.operators.relational import number_copies
from citeloom.workspace import Scratch

_WORD_BATCH_SIZE = 256


@dataclass(frozen=True)
class SkipGram:
    """Hyperparameters for a training run.

    In each round, ``partitions`` tasks each train on one shard of the documents, and their updates are merged. This
    value affects the result, so it is never derived from the cluster or the corpus. Higher values train faster but
    give coarser updates. ``tokens_per_share`` bounds the shard size, so a larger corpus takes more rounds per epoch.
    Training is deterministic for the same settings.
    """

    dimensions: int = DIMENSIONS
    window: int = 5
    passes: int = 10
    min_count: int = 5
    learning_rate: float = 0.025
    seed: int = 444
    partitions: int = 8
    tokens_per_share: int = 8_000_000


def vocabulary(documents: DataFrame, min_count: int) -> DataFrame:
    """Return each ``word`` with at least ``min_count`` ``occurrences`` in the ``tokens`` column."""
    words = documents.select(explode("tokens").alias("word"))
    return (
        words.groupBy("word")
        .agg(count("*").alias("occurrences"))
        .filter(col("occurrences") >= min_count)
    )


def _unpack_weights(packed: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Decode a column of packed floats into an input and an output vector per row."""
    return np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), np.float32
    ).reshape(-1, 2, dimensions)


def _shard_documents(documents: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Return one row per shard with its distinct ``words``, dictionary-encoded ``text`` and document ``lengths``."""

    def encode_shard(shard: pa.Table) -> pa.Table:
        tokens = shard.sort_by("place")["tokens"].combine_chunks()
        encoded = tokens.flatten().dictionary_encode(null_encoding="encode")
        return pa.table(
            {
                "share": shard["share"][:1],
                "words": pa.array(
                    [encoded.dictionary.to_pylist()], pa.list_(pa.string())
                ),
                "text": [encoded.indices.to_numpy().astype(np.int32).tobytes()],
                "lengths": [
                    tokens.value_lengths().to_numpy().astype(np.int32).tobytes()
                ],
            }
        )

    # Assign shards by content hash so that they do not depend on how the input is stored or partitioned.
    numbered = number_copies(documents.select("tokens").filter(size("tokens") > 0))
    hashed = numbered.select(
        "tokens", xxhash64(lit(seed), "tokens", "copy_number").alias("place")
    )
    sharded = hashed.withColumn(
        "share", pmod("place", lit(num_shards)).cast("int")
    ).repartitionById(num_shards, "share")
    return sharded.groupBy("share").applyInArrow(
        encode_shard, "share int, words array<string>, text binary, lengths binary"
    )


def _init_weights(vocab: DataFrame, settings: SkipGram) -> DataFrame:
    """Initialize the ``state`` of each ``word`` with a small random input vector and a zero output vector."""

    def init_states(hashes: pa.Array) -> pa.Array:
        states = np.zeros((len(hashes), 2, settings.dimensions), np.float32)
        for state, seed in zip(states, hashes.to_numpy().view(np.uint64)):
            state[0] = (
                np.random.default_rng(seed).random(settings.dimensions) - 0.5
            ) / settings.dimensions
        return to_packed(states)

    return vocab.select(
        "word",
        arrow_udf(init_states, "binary")(xxhash64(lit(settings.seed), "word")).alias(
            "state"
        ),
    )


def _train_round(
    shards: DataFrame,
    states: DataFrame,
    round_idx: int,
    num_rounds: int,
    settings: SkipGram,
) -> DataFrame:
    """Run one training round and return each shard's weight update (``change``) for each ``word`` it contains."""
    lr_range = settings.learning_rate * (
        1 - round_idx / num_rounds
    ), settings.learning_rate * (1 - (round_idx + 1) / num_rounds)

    def train_shard(shard: pa.Table, word_states: pa.Table) -> pa.Table:
        if not len(word_states):
            return pa.schema({"word": pa.string(), "change": pa.binary()}).empty_table()
        word_states = word_states.sort_by("number")
        token_ids, lengths = (
            np.frombuffer(shard[name][0].as_buffer(), np.int32)
            for name in ("text", "lengths")
        )
        id_to_row = np.full(token_ids.max() + 1, -1, np.int32)
        id_to_row[word_states["number"].to_numpy()] = np.arange(len(word_states))
        tokens = id_to_row[token_ids]
        tokens, doc_ids = (
            tokens[tokens >= 0],
            np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[tokens >= 0],
        )

        rng = np.random.default_rng(
            [settings.seed % 2**64, round_idx, shard["share"][0].as_py()]
        )
        context_sizes = compute_context_sizes(
            doc_ids, rng.integers(1, settings.window + 1, len(tokens), np.int16)
        )
        initial_weights = _unpack_weights(word_states["state"], settings.dimensions)
        weights = initial_weights.swapaxes(0, 1).copy()
        run_sgd(weights, tokens, context_sizes, lr_range, rng)
        return pa.table(
            {
                "word": word_states["word"],
                "change": to_packed(weights.swapaxes(0, 1) - initial_weights),
            }
        )

    shards, states = (
        df.repartitionById(settings.partitions, "share").groupBy("share")
        for df in (shards, states)
    )
    return shards.cogroup(states).applyInArrow(
        train_shard, "word string, change binary"
    )


def _merge(model: DataFrame, updates: DataFrame, dimensions: int) -> DataFrame:
    """Apply a round's updates to the model, sorted per word so that rounding does not depend on arrival order."""

    def apply_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk
            for full_batch in batches
            for chunk in pa.table(full_batch).to_batches(_WORD_BATCH_SIZE)
        ):
            states = _unpack_weights(batch["state"], dimensions).copy()
            updated_rows, offsets = np.unique(
                pc.list_parent_indices(batch["changes"]).to_numpy(), return_index=True
            )
            states[updated_rows] += merge_updates(
                _unpack_weights(batch["changes"].flatten(), dimensions), offsets
            )
            yield pa.record_batch({"word": batch["word"], "state": to_packed(states)})

    by_word = (
        model.unionByName(updates, allowMissingColumns=True)
        .repartition("word")
        .groupBy("word")
    )
    aggregated = by_word.agg(
        F.max("state").alias("state"),
        sort_array(collect_list("change")).alias("changes"),
    )
    return aggregated.mapInArrow(apply_updates, "word string, state binary")


def fit_word2vec(documents: DataFrame, settings: SkipGram = SkipGram()) -> DataFrame:
    """Train on a materialized table's ``tokens`` and return each vocabulary ``word``, ``occurrences`` and ``weights``.

    Every epoch trains on every occurrence of every vocabulary word. Words below ``min_count`` are removed before
    context windows are built.
    """

    def extract_input_vectors(states: pa.Array) -> pa.Array:
        return to_lists(_unpack_weights(states, settings.dimensions)[:, 0])

    spark = documents.sparkSession
    with Scratch(spark, "skip-gram") as scratch, ExitStack() as checkpoint_stack:
        vocab = scratch.store(vocabulary(documents, settings.min_count).dropna())
        if vocab.isEmpty():
            return scratch.keep(
                vocab.withColumn("weights", lit(None).cast("array<float>"))
            )
        num_tokens = documents.agg(F.sum(array_size("tokens"))).first()[0]
        rounds_per_epoch = math.ceil(
            num_tokens / (settings.partitions * settings.tokens_per_share)
        )
        shards = scratch.store(
            _shard_documents(
                documents, rounds_per_epoch * settings.partitions, settings.seed
            )
        )
        shard_words = shards.select(
            "share", posexplode("words").alias("number", "word")
        )
        shard_vocab = scratch.store(shard_words.join(vocab, "word", "left_semi"))

        model, num_rounds = (
            _init_weights(vocab, settings),
            settings.passes * rounds_per_epoch,
        )
        for round_idx in range(num_rounds):
            first_shard = round_idx % rounds_per_epoch * settings.partitions
            in_round = col("share").between(
                first_shard, first_shard + settings.partitions - 1
            )
            states = shard_vocab.filter(in_round).join(
                model.hint("shuffle_hash"), "word"
            )
            updates = _train_round(
                shards.filter(in_round).drop("words"),
                states,
                round_idx,
                num_rounds,
                settings,
            )
            # Delete the previous round's checkpoint as soon as the new one is written.
            with checkpoint_stack.pop_all():
                round_scratch = checkpoint_stack.enter_context(
                    Scratch(spark, "word-weights")
                )
                model = round_scratch.store(_merge(model, updates, settings.dimensions))
        weights = arrow_udf(extract_input_vectors, "array<float>")("state")
        return scratch.keep(
            vocab.join(model, "word").select(
                "word", "occurrences", weights.alias("weights")
            )
        )
