"""Batch fuzzy lookup of words in a lexicon, by intersecting their Levenshtein automata with the lexicon's trie.

Each word's automaton is stored as one bitset per edit distance ``e``: bit ``i`` is set if the current trie prefix is
within ``e`` edits of the word's first ``i`` letters. The trie is traversed once, advancing the automata of all active
words in one vectorized step per node. A branch is pruned when no word can match any of its terms.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citeloom.llm.texts import expand_to_indices, to_text_buffer

STEM_WILDCARD = "*"
MAX_EDITS = 2
MAX_TERM_LETTERS = 27
NO_TERM = -1

_AUTOMATON_LETTERS = MAX_TERM_LETTERS + MAX_EDITS + 1
_MASKS_PER_BATCH = 1 << 23


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 0 for stems and terms of up to four letters, 1 for up to eight, otherwise 2."""
    return 0 if term.endswith(STEM_WILDCARD) else min((len(term) - 1) // 4, MAX_EDITS)


@dataclass
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    edits_below: int = 0


class LexiconTrie:
    """Trie of lowercase terms, given in priority order. A term ending in ``*`` is a stem and matches by prefix."""

    def __init__(self, terms: Sequence[str]):
        if any(
            not 0 < len(term.removesuffix(STEM_WILDCARD)) <= MAX_TERM_LETTERS
            for term in terms
        ):
            raise ValueError(f"A term has 1 to {MAX_TERM_LETTERS} letters")
        self._terms, self._root = list(terms), _Node()
        letters = sorted(
            {letter for term in terms for letter in term.removesuffix(STEM_WILDCARD)}
        )
        self._alphabet = pa.array(map(ord, letters), pa.uint32())
        letter_to_idx = {letter: i for i, letter in enumerate(letters)}
        for term_idx, term in enumerate(terms):
            node = self._root
            for letter in term.removesuffix(STEM_WILDCARD):
                node = node.children.setdefault(letter_to_idx[letter], _Node())
                node.edits_below = max(node.edits_below, allowed_edits(term))
            node.terms.append(term_idx)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest term (or ``NO_TERM``) and the edit distance to it.

        An edit is an insertion, deletion, substitution or transposition of two adjacent letters.
        """
        batch_size = _MASKS_PER_BATCH // (len(self._alphabet) + 1)
        batch_ranks = [
            self._best_ranks(words.slice(start, batch_size))
            for start in range(0, len(words), batch_size)
        ]
        edits, term_idx = np.divmod(
            np.concatenate([np.empty(0, np.int64), *batch_ranks]), len(self._terms) + 1
        )
        return np.where(edits > MAX_EDITS, NO_TERM, term_idx), np.minimum(
            edits, MAX_EDITS
        )

    def _letter_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build bitmasks indexed by ``[letter, word]``, with bit ``i + 1`` set if the letter is at position ``i``."""
        code_points = np.frombuffer(
            to_text_buffer(words).data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        letter_idx = (
            pc.index_in(code_points, self._alphabet)
            .fill_null(len(self._alphabet))
            .to_numpy()
        )
        word_idx, positions = expand_to_indices(lengths)
        masks = np.zeros((len(self._alphabet) + 1) * len(words), np.uint32)
        np.add.at(
            masks,
            letter_idx * len(words) + word_idx,
            np.uint32(2) << np.minimum(positions, 31).astype(np.uint32),
        )
        return masks.reshape(-1, len(words))

    def _best_ranks(self, words: pa.Array) -> np.ndarray:
        lengths = pc.utf8_length(words).to_numpy()
        masks = self._letter_masks(words, lengths)
        # Clamp the accepting state of longer words to the last bit, which no non-stem term can reach.
        accept_masks = np.uint32(1) << np.minimum(lengths, _AUTOMATON_LETTERS).astype(
            np.uint32
        )
        best_ranks = np.full(len(words), (MAX_EDITS + 1) * (len(self._terms) + 1))

        def record_matches(
            term_idx: int, active_words: np.ndarray, states: list[np.ndarray]
        ) -> None:
            term = self._terms[term_idx]
            for edits in range(allowed_edits(term) + 1):
                match_bits = (
                    states[edits]
                    if term.endswith(STEM_WILDCARD)
                    else states[edits] & accept_masks[active_words]
                )
                matched_words = active_words[match_bits != 0]
                best_ranks[matched_words] = np.minimum(
                    best_ranks[matched_words], edits * (len(self._terms) + 1) + term_idx
                )

        def traverse(
            node: _Node,
            active_words: np.ndarray,
            states: list[np.ndarray],
            swaps: list[np.ndarray],
        ) -> None:
            for letter_idx, child in node.children.items():
                mask = masks[letter_idx][active_words]
                next_states = [states[0] << 1 & mask]
                for lower_state, state, swap in zip(
                    states, states[1 : child.edits_below + 1], swaps
                ):
                    next_states.append(
                        state << 1 & mask
                        | lower_state
                        | (lower_state | next_states[-1]) << 1
                        | swap & mask << 1
                    )
                pending_swaps = [
                    lower_state << 2 & mask
                    for lower_state in states[: child.edits_below]
                ]
                active_idx = np.flatnonzero(next_states[-1] != 0)
                if len(active_idx):
                    selection = (
                        active_idx
                        if len(active_idx) < len(active_words)
                        else slice(None)
                    )
                    next_states = [state[selection] for state in next_states]
                    for term_idx in child.terms:
                        record_matches(term_idx, active_words[selection], next_states)
                    traverse(
                        child,
                        active_words[selection],
                        next_states,
                        [swap[selection] for swap in pending_swaps],
                    )

        initial_states = [
            np.full(len(words), (2 << edits) - 1, np.uint32)
            for edits in range(MAX_EDITS + 1)
        ]
        traverse(
            self._root,
            np.arange(len(words)),
            initial_states,
            [np.zeros(len(words), np.uint32)] * MAX_EDITS,
        )
        return best_ranks
