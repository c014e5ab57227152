"""Fuzzy-match every word of a text against a lexicon.

A word's Levenshtein automaton is intersected with the trie of the terms: after each character, the
state is the set of reachable trie nodes, each with its minimum edit distance. States recur across
words, so they are built lazily and their transitions are cached in a table. All words in a batch
then advance through that table in vectorized steps.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Symbols treated as part of a word when they appear between its letters, as in "w*rd".
MASK_CHARS = "*@$!"
MAX_STATES = 100_000

_CODE_POINT_TABLE_SIZE = 0x20000
_UNBUILT, _DEAD, _START = -1, 0, 1


class Term(NamedTuple):
    """A lowercase lexicon entry. A stem also matches all words that begin with it."""

    text: str
    is_stem: bool = False


class TokenizedTexts(NamedTuple):
    """Lowercased, newline-joined texts with word offsets and each text's first word index."""

    text: str
    code_points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray
    first_words: np.ndarray

    def spelled(self, start_index: int, end_index: int) -> list[str]:
        """Return the words from `start_index` (inclusive) to `end_index` (exclusive)."""
        spans = zip(
            self.starts[start_index:end_index].tolist(),
            self.ends[start_index:end_index].tolist(),
        )
        return [self.text[start:stop] for start, stop in spans]


class WordSplitter:
    """Tokenizer that extracts runs of letters, digits and interior `MASK_CHARS`."""

    def __init__(self):
        self.is_letter = np.array(
            [chr(code).isalnum() for code in range(_CODE_POINT_TABLE_SIZE + 1)]
        )
        self.is_mask = np.isin(np.arange(128), [ord(char) for char in MASK_CHARS])

    def split(self, texts: Iterable[bytes]) -> TokenizedTexts:
        """Tokenize UTF-8 texts into lowercase words."""
        lowercase_texts = [text.decode(errors="replace").lower() for text in texts]
        joined = "\n".join(["", *lowercase_texts, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        is_alnum = self.is_letter.take(code_points, mode="clip")
        boundaries = 1 + np.flatnonzero(is_alnum[1:] != is_alnum[:-1])
        starts, ends = boundaries[::2], boundaries[1::2]
        gap_start, gap_end = ends[:-1], starts[1:]
        mask_gaps = np.flatnonzero(
            self.is_mask.take(code_points[gap_start], mode="clip")
        )
        ends_with_mask = self.is_mask.take(
            code_points[gap_end[mask_gaps] - 1], mode="clip"
        )
        mask_gaps = mask_gaps[
            ends_with_mask & (gap_end[mask_gaps] - gap_start[mask_gaps] <= 2)
        ]
        starts = np.delete(starts, mask_gaps + 1)
        ends = np.delete(ends, mask_gaps)
        offsets = np.cumsum([1, *(len(text) + 1 for text in lowercase_texts)])
        return TokenizedTexts(
            joined, code_points, starts, ends, offsets, np.searchsorted(starts, offsets)
        )


def max_edit_distance(term: str) -> int:
    """Return the maximum Levenshtein distance at which a word still matches `term`."""
    return min(2, len(term) // 4)


class LexiconAutomaton:
    """Lazily built DFA that finds each word's closest term and its edit distance."""

    def __init__(self, terms: Iterable[Term]):
        self.terms = list(terms)
        alphabet = sorted({char for term in self.terms for char in term.text})
        # Characters that appear in no term are equivalent and share id 0.
        self.numbers = np.zeros(2 + max(map(ord, alphabet), default=0), np.int32)
        self.numbers[[ord(char) for char in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.width = len(alphabet) + 1
        self.longest = max(
            (len(text) + max_edit_distance(text) for text, _ in self.terms), default=0
        )

        self.children: list[dict[int, int]] = [{}]
        self.slack, self.ending = [0], {}
        for term_id, term in enumerate(self.terms):
            path = [0]
            for char_id in self.numbers[[ord(char) for char in term.text]].tolist():
                path.append(
                    self.children[path[-1]].setdefault(char_id, len(self.children))
                )
                if path[-1] == len(self.children):
                    self.children.append({})
                    self.slack.append(0)
            for node in path:
                self.slack[node] = max(self.slack[node], max_edit_distance(term.text))
            if term.is_stem or path[-1] not in self.ending:
                self.ending[path[-1]] = term_id
        self._forget()

    def match(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word indices, term indices and edit distances of all matches."""
        if len(self.states) > MAX_STATES:
            self._forget()
        final_states = np.zeros(len(words.starts), np.int32)
        word_ids = np.arange(len(final_states))
        positions = words.starts
        ends = words.ends
        states = np.full(len(final_states), _START, np.int32)
        # Characters beyond the longest term plus its allowed edits cannot change the result.
        for _ in range(self.longest + 1):
            transitions = states * self.width + self.numbers.take(
                words.code_points[positions], mode="clip"
            )
            states = self.table[transitions]
            if (is_unbuilt := states == _UNBUILT).any():
                for transition in np.unique(transitions[is_unbuilt]).tolist():
                    next_state = self._step(*divmod(transition, self.width))
                    self.table[transition] = next_state
                states = self.table[transitions]
            final_states[word_ids], positions = states, positions + 1
            active = np.flatnonzero((states != _DEAD) & (positions < ends))
            word_ids = word_ids[active]
            positions = positions[active]
            ends = ends[active]
            states = states[active]
        edits, term_ids = np.array(self.verdicts).T
        matched = np.flatnonzero(term_ids[final_states] >= 0)
        return matched, term_ids[final_states[matched]], edits[final_states[matched]]

    def _step(self, state: int, char_id: int) -> int:
        stem_id, nodes = self.states[state]
        reachable: dict[int, int] = {}
        for node, edits in nodes:
            self._reach(reachable, node, edits + 1)
            for label, child in self.children[node].items():
                self._reach(reachable, child, edits + (label != char_id))
        return self._state(stem_id, reachable)

    def _reach(self, reachable: dict[int, int], node: int, edits: int) -> None:
        """Add a node and the descendants reachable by deleting characters from the term."""
        if edits <= self.slack[node] and edits < reachable.get(node, edits + 1):
            reachable[node] = edits
            for child in self.children[node].values():
                self._reach(reachable, child, edits + 1)

    def _state(self, stem_id: int, reachable: dict[int, int]) -> int:
        """Get or create a state and return its id. `stem_id` is the word's matched stem, or -1."""
        candidates = [
            (edits, self.ending[node])
            for node, edits in reachable.items()
            if node in self.ending
        ]
        candidates = [
            (edits, i)
            for edits, i in candidates
            if edits <= max_edit_distance(self.terms[i].text)
        ]
        stem_id = next(
            (i for edits, i in candidates if not edits and self.terms[i].is_stem),
            stem_id,
        )
        key = (stem_id, tuple(sorted(reachable.items())))
        if key not in self.numbered:
            self.numbered[key] = len(self.states)
            self.states.append(key)
            self.verdicts.append(
                (0, stem_id) if stem_id >= 0 else min(candidates, default=(0, -1))
            )
            if len(self.table) < len(self.states) * self.width:
                self.table = np.append(self.table, np.full_like(self.table, _UNBUILT))
        return self.numbered[key]

    def _forget(self) -> None:
        self.states, self.numbered, self.verdicts = [], {}, []
        self.table = np.full(self.width, _UNBUILT, np.int32)
        self._state(-1, {})
        self._reach(start_nodes := {}, 0, 0)
        self._state(-1, start_nodes)
