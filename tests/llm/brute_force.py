"""Brute-force reference implementations of the operators, for ``(doc_id, text)`` pairs that fit in memory."""

import functools
import hashlib
import random
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import xxhash
from tokenizers import Tokenizer

from citeloom.llm.tokenizing import default_tokenizer_path

load_tokenizer = functools.cache(Tokenizer.from_file)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def as_bytes(text):
    return (text or "").encode()


def generate_text(seed, n_words):
    """Generate a text of ``n_words`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def repeated_bytes(documents, length=400):
    texts = [as_bytes(text) for _, text in documents]
    counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(documents, texts):
        mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                mask[i : i + length] = True
        deduped = np.frombuffer(text, np.uint8)[~mask].tobytes()
        yield doc_id, len(text), int(mask.sum()), sum(
            removed for removed, _ in groupby(mask.tolist())
        ), sha256(deduped)


def later_passages(documents, k=13):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, as_bytes(text).split())
        for doc_id, text in documents
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(ranked_docs):
        for i in range(len(words) - k + 1):
            min_rank_by_ngram.setdefault(tuple(words[i : i + k]), rank)
    for (doc_id, _), (rank, words) in zip(documents, ranked_docs):
        duplicate_starts = [
            i
            for i in range(len(words) - k + 1)
            if min_rank_by_ngram[tuple(words[i : i + k])] < rank
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(k)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), sha256(
            b" ".join(remaining_words)
        )


def contamination(documents, benchmark_items, ngram_size=10):
    def tokenize(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", as_bytes(text).lower())

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[i : i + ngram_size])].add(item_id)
    indexed_sizes = set(map(len, ngram_index))
    for doc_id, text in documents:
        words = tokenize(text)
        hits = set()
        item_ids = set()
        for size in indexed_sizes:
            for i in range(len(words) - size + 1):
                if (ngram := tuple(words[i : i + size])) in ngram_index:
                    hits.update(range(i, i + size))
                    item_ids |= ngram_index[ngram] - {None}
        yield doc_id, len(words), len(hits), len(item_ids), sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ), bool(hits)


def simhash(text, shingle_size=3):
    words = as_bytes(text).lower().split()
    shingles = [
        b" ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def hamming_components(fingerprints, distance):
    """Map each fingerprint to its connected component, linking pairs within the given Hamming distance."""
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(list(components), 2):
        if ((left ^ right) % 2**64).bit_count() <= distance and components[
            left
        ] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def simhash_groups(documents, distance=2):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in documents]
    components = hamming_components({fp for _, fp in fingerprints}, distance)
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, f"{fp:016x}", min(ids, default=None)


def token_ids(texts, tokenizer_path=None):
    tokenizer = load_tokenizer(tokenizer_path or default_tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def token_stream(documents):
    documents, offset = sorted(documents), 0
    for (doc_id, _), ids in zip(documents, token_ids(text for _, text in documents)):
        yield doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        offset += len(ids)
