"""Streaming Viterbi segmentation for SentencePiece models.

Characters are read one at a time, and each boundary stores one backpointer: the last piece of the
best segmentation ending there. Lookback is bounded by the maximum piece length, so only the paths
from the last few boundaries survive. Everything before the point where these paths converge is
final: its ids are emitted and it is dropped from the window.

For a unigram model, the best path maximises the sum of scores. A BPE model's scores are merge
ranks, so summing them would produce different ids from those the model was trained on. Its lattice
scores *transitions* instead: a piece may follow another only if applying the merges to their
concatenated text reproduces the same two pieces. Exactly one path to each boundary consists only of
valid transitions, and that path is the BPE encoding. See Berglund and van der Merwe, "Formalizing
BPE Tokenization" (NCMA 2023).
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

# A unigram model scores unknown characters as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
# The state and transition caches are cleared between texts once they exceed this many entries.
MAX_CACHE_ENTRIES = 1_000_000


class Piece:
    """A lattice edge. An out-of-vocabulary character may map to multiple ids."""

    def __init__(self, text: str, ids: Sequence[int], score: float):
        self.text = text
        self.size = len(text)
        self.backwards = ids[::-1]
        self.score = score
        self.may_follow: dict[Piece, bool] = {}


class _PrefixState:
    """The longest suffix of the input so far that is a prefix of some piece."""

    def __init__(self, text: str, suffix_pieces: list[Piece]):
        self.text, self.endings = text, suffix_pieces
        self.after: dict[str, _PrefixState] = {}


class Segmenter:
    """Encodes normalised text as token ids. Unknown characters fall back to `byte_ids`, if given."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        is_bpe: bool,
        unknown_id: int,
        byte_ids: Sequence[int] = (),
    ):
        self.ids = ids
        self.scores = scores
        self.by_merges = is_bpe
        self.unknown_id = unknown_id
        self.byte_ids = byte_ids
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.max_piece = max(map(len, ids))
        self.beginnings = {
            text[:end] for text in ids for end in range(1, len(text) + 1)
        }
        self.nothing = Piece("", (), 0.0)
        self._forget()

    def stream(self, chars: Iterable[str]) -> Iterator[list[int]]:
        """Yield token ids as they become final, consuming `chars` with a short lookahead."""
        if self.remembered > MAX_CACHE_ENTRIES:
            self._forget()
        state = self.start
        is_bpe = self.by_merges
        flush_threshold = self.max_piece
        # For each boundary in the window: the piece that ends there, and the score of its path.
        window, path_scores = [self.nothing], [0.0]
        for char in chars:
            state = state.after.get(char) or self._step(state, char)
            if is_bpe:
                for best in state.endings:
                    allowed = best.may_follow.get(window[-best.size])
                    if allowed or (
                        allowed is None and self._allows(window[-best.size], best)
                    ):
                        break
            else:
                best = max(
                    state.endings,
                    key=lambda piece: path_scores[-piece.size] + piece.score,
                )
                path_scores.append(path_scores[-best.size] + best.score)
            window.append(best)

            if len(window) > flush_threshold:
                if convergence_point := _find_convergence_point(
                    window, len(state.text)
                ):
                    yield _backtrack_ids(window, convergence_point)
                    del window[:convergence_point], path_scores[:convergence_point]
                # Back off while paths fail to converge, e.g. in a long run of one character.
                flush_threshold = max(self.max_piece, len(window) + len(window) // 4)
        yield _backtrack_ids(window, len(window) - 1)

    def _step(self, state: _PrefixState, char: str) -> _PrefixState:
        text = state.text + char
        while len(text) > 1 and text not in self.beginnings:
            text = text[1:]
        if text not in self.contexts:
            suffixes = (text[start:] for start in range(len(text)))
            suffix_pieces = [
                self._piece(suffix)
                for suffix in suffixes
                if suffix in self.ids or suffix == char
            ]
            self.contexts[text] = _PrefixState(text, suffix_pieces)
        self.remembered += 1
        return state.after.setdefault(char, self.contexts[text])

    def _piece(self, text: str) -> Piece:
        if text not in self.pieces:
            if text in self.ids:
                ids = [self.ids[text]]
            elif self.byte_ids:
                ids = [self.byte_ids[byte] for byte in text.encode()]
            else:
                ids = [self.unknown_id]
            self.pieces[text] = Piece(
                text, ids, self.scores.get(text, self.unknown_score)
            )
        return self.pieces[text]

    def _allows(self, previous: Piece, piece: Piece) -> bool:
        """Return whether BPE-encoding the concatenated text reproduces the two pieces.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        symbols = list(previous.text + piece.text)
        get_score = self.scores.get
        while len(symbols) > 1:
            merge_scores = [
                get_score(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            best_idx = merge_scores.index(max(merge_scores))
            if merge_scores[best_idx] == -math.inf:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        self.remembered += 1
        expected = [previous.text, piece.text] if previous.size else [piece.text]
        return piece.may_follow.setdefault(previous, symbols == expected)

    def _forget(self) -> None:
        self.pieces: dict[str, Piece] = {}
        self.contexts: dict[str, _PrefixState] = {}
        self.start, self.remembered = _PrefixState("", []), 0


def _find_convergence_point(window: list[Piece], prefix_length: int) -> int:
    """Return the last boundary shared by all paths that a later piece could extend."""
    heads = set(range(len(window) - 1 - prefix_length, len(window)))
    while len(heads) > 1:
        heads.remove(last := max(heads))
        heads.add(last - window[last].size)
    return heads.pop()


def _backtrack_ids(window: list[Piece], boundary: int) -> list[int]:
    ids = []
    while boundary:
        piece = window[boundary]
        ids += piece.backwards
        boundary -= piece.size
    return ids[::-1]
