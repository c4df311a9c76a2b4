"""Executor-side tokenization using a tokenizer file from the ``tokenizers`` library."""

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from citeloom.llm.texts import (
    NOT_WHITE_SPACE,
    find_words,
    in_class,
    iter_text_chunks,
    slice_batch,
    extract_byte_ranges,
    to_text_buffer,
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
WORD_CACHE_SIZE = 650_000

_LATIN_LETTERS = [
    letter
    for letter in map(chr, range(0x250))
    if letter.isalpha() and len(letter.lower()) == 1
]
_PROBE_TEXT = " Two  words,\tTHEN\nit's 3.5 -\r\nÉté?!\x0b&\x0cunbelievably Straße. camelCase### a1 end: "


def default_tokenizer_path() -> str:
    """Return the default tokenizer's path in the directory given by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _WordIds(dict):
    """Lazily populated cache of packed token ids per word, for tokenizers that encode words independently.

    Normalization and pre-tokenization dominate tokenizer run time. A word of Latin letters is a single pre-token and
    can be normalized character by character, so it is passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokens = {
            letter: tokenizer.pre_tokenizer.pre_tokenize_str(normalize(letter))
            for letter in _LATIN_LETTERS
        }
        self._spelling = {
            ord(letter): splits[0][0]
            for letter, splits in pre_tokens.items()
            if len(splits) == 1
        }
        self._plain = re.compile(
            f"([{''.join(map(chr, self._spelling))}]+)([!#$%&*,.:;?]*)"
        ).fullmatch
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._ignores_case = normalize("A") == "a"

    def __missing__(self, word: bytes) -> bytes:
        latin_match = self._plain(text := word.decode(errors="replace"))
        if not latin_match:
            ids = array(
                "i", self._tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()
        elif latin_match[2]:
            ids = self[latin_match[1].encode()] + self[latin_match[2].encode()]
        elif self._ignores_case and word.lower() != word:
            ids = self[word.lower()]
        else:
            ids = array(
                "i", [token.id for token in self._merge(text.translate(self._spelling))]
            ).tobytes()
        self[word] = ids
        return ids

    @classmethod
    def if_faithful(cls, tokenizer: Tokenizer) -> "_WordIds | None":
        """Return a cache if per-word and full-text encoding agree on a probe text with all added tokens, else None."""
        if tokenizer.pre_tokenizer is None:
            return None
        added_samples = (
            f"{token.content} x{token.content}."
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        cache = cls(tokenizer)
        probe = " ".join([_PROBE_TEXT, "".join(_LATIN_LETTERS), *added_samples])
        expected_ids = array(
            "i", tokenizer.encode(probe, add_special_tokens=False).ids
        ).tobytes()
        return (
            cache
            if expected_ids == b"".join(cache[word] for word in probe.encode().split())
            else None
        )

    def make_room(self) -> None:
        """Evict the newest entries when the cache exceeds its limit, since frequent words tend to be cached early."""
        if len(self) > WORD_CACHE_SIZE:
            while len(self) > WORD_CACHE_SIZE * 3 // 4:
                self.popitem()


class DocumentEncoder:
    """Encode ``(doc_id, text)`` batches as ``(doc_id, ids)``, appending ``end_id`` and treating null texts as empty.

    The tokenizer file is read on the driver and broadcast. If the tokenizer encodes words independently, each Python
    worker caches the ids of up to ``WORD_CACHE_SIZE`` words, which avoids most BPE merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str | None = None,
        end_id: int = END_ID,
    ):
        tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
            encoding="utf-8"
        )
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer_json})
        self._end_id = end_id

    def _worker_state(self) -> dict:
        # Workers reuse the broadcast value across tasks, so any state added here is reused too.
        state = self._shared.value
        if "tokenizer" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            state.update(tokenizer=tokenizer, words=_WordIds.if_faithful(tokenizer))
        return state

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            state = self._worker_state()
            if state["words"] is None:
                ids, ends = _encode_by_text(state["tokenizer"], chunk["text"])
            else:
                ids, ends = _encode_by_word(state["words"], chunk["text"])
            bounds = np.append(0, ends + np.arange(1, len(ends) + 1))
            id_lists = pa.ListArray.from_arrays(
                bounds, np.insert(ids, ends, self._end_id)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": id_lists})


def _encode_by_text(
    tokenizer: Tokenizer, column: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    encodings = tokenizer.encode_batch_fast(
        [text.decode(errors="replace") for text in texts], add_special_tokens=False
    )
    id_lists = [encoding.ids for encoding in encodings]
    return np.fromiter(chain.from_iterable(id_lists), np.int32), np.cumsum(
        [len(ids) for ids in id_lists]
    )


def _encode_by_word(cache: _WordIds, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = to_text_buffer(column)
    words = find_words(texts, in_class(texts.data, NOT_WHITE_SPACE))
    dict_encoded = extract_byte_ranges(
        texts.data, words.starts, words.ends
    ).dictionary_encode()
    packed_ids = list(
        map(cache.__getitem__, dict_encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    cache.make_room()
    id_buffer = to_text_buffer(
        pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
    )
    return id_buffer.data.view(np.int32), id_buffer.bounds[words.bounds[1:]] // 4


def rebatch_by_tokens(
    batches: Iterable[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with slightly more than ``target_tokens`` tokens in ``ids``, preserving order."""
    buffer, buffered_tokens = [], 0

    def flush_buffer() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        pa.default_memory_pool().release_unused()
        return combined

    for batch in batches:
        for chunk in slice_batch(
            batch, batch["ids"].value_lengths().to_numpy(), target_tokens // 8 + 1
        ):
            buffer.append(chunk)
            buffered_tokens += len(chunk["ids"].flatten())
            if buffered_tokens >= target_tokens:
                buffered_tokens = 0
                yield flush_buffer()
    if buffer:
        yield flush_buffer()
