"""Streaming subword tokenisation using a Viterbi search over a short sliding window.

Each character boundary stores the last piece of the best path ending there. Later pieces can only start within the
maximum piece length of the newest boundary. Once the paths traced back from all those boundaries converge, everything
before the convergence point is final, so it is emitted and dropped from the window.

A unigram model scores a path by summing its piece scores. A BPE model has no such scores, but its output is the
unique path on which every adjacent pair of pieces is unchanged when re-encoded in isolation (Berglund and van der
Merwe, 2023). The same search finds that path by treating each transition as either zero-cost or disallowed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick

# A unigram model scores an out-of-vocabulary character as its lowest score minus this penalty.
UNKNOWN_PENALTY = 10.0

_NEIGHBOUR_CACHE_SIZE = 2048


@dataclass(slots=True, eq=False)
class Piece:
    text: str
    ids: tuple[int, ...]
    score: float
    may_follow: dict[str, bool] = field(default_factory=dict)


def _backtrack(pieces: list[Piece], boundary: int) -> list[int]:
    """Return the token ids on the best path from the start of the window to ``boundary``."""
    ids = []
    while boundary:
        piece = pieces[boundary]
        ids += piece.ids[::-1]
        boundary -= len(piece.text)
    return ids[::-1]


def _find_convergence_point(pieces: list[Piece], num_survivors: int) -> int:
    """Return the latest boundary shared by all paths traced back from the last ``num_survivors`` boundaries."""
    heads = set(range(len(pieces) - num_survivors, len(pieces)))
    while len(heads) > 1:
        latest = max(heads)
        heads.remove(latest)
        heads.add(latest - len(pieces[latest].text))
    return heads.pop()


class StreamingViterbi:
    """Streaming encoder for unigram and BPE models.

    ``vocabulary`` maps each piece to its id and score. ``encode_unknown`` returns the ids for an out-of-vocabulary
    character. Scores are BPE merge priorities if ``merges`` is true, and log probabilities otherwise.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, tuple[int, float]],
        encode_unknown: Callable[[str], tuple],
        merges: bool,
    ):
        self.longest = max(map(len, vocabulary))
        self._scores = {text: score for text, (_, score) in vocabulary.items()}
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._spell, self._merges = encode_unknown, merges
        self._start = Piece("", (), 0.0)
        self._automaton = ahocorasick.Automaton()
        for text, (token_id, score) in vocabulary.items():
            self._automaton.add_word(text, Piece(text, (token_id,), score))
        for character in set("".join(vocabulary)) - vocabulary.keys():
            self._automaton.add_word(character, self._unknown(character))
        self._automaton.make_automaton()

    def _unknown(self, character: str) -> Piece:
        return Piece(character, self._spell(character), self._unknown_score)

    def _merged(self, text: str) -> list[str]:
        """Split ``text`` into pieces by applying BPE merges, highest priority first and leftmost on ties."""
        parts, get_score = list(text), self._scores.get
        while True:
            pair_scores = [
                get_score(left + right, -math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if max(pair_scores, default=-math.inf) == -math.inf:
                return parts
            best = pair_scores.index(max(pair_scores))
            parts[best : best + 2] = [parts[best] + parts[best + 1]]

    def _stay_apart(self, prev_text: str, piece: Piece) -> bool:
        if len(piece.may_follow) >= _NEIGHBOUR_CACHE_SIZE:
            piece.may_follow.clear()
        piece.may_follow[prev_text] = self._merged(prev_text + piece.text) == list(
            filter(None, (prev_text, piece.text))
        )
        return piece.may_follow[prev_text]

    def encode(self, chunks: Iterable[str]) -> Iterator[list[int]]:
        """Encode the concatenated chunks, yielding batches of token ids as they become final."""
        merges = self._merges
        max_piece_length = self.longest
        pieces, scores = [self._start], [0.0]
        tail, window_limit = "", 2 * max_piece_length
        for chunk in chunks:
            # Rescan the tail for pieces that start in it. The first ``processed`` characters already have a boundary.
            text, processed = tail + chunk, len(tail)
            for end_index, piece in self._automaton.iter(text):
                if end_index < processed and (merges or end_index < len(tail)):
                    continue
                if end_index > processed:
                    yield self._flush(pieces, scores, text[processed:end_index])
                    processed = end_index
                elif end_index == processed and len(pieces) > window_limit:
                    convergence_point = _find_convergence_point(
                        pieces, max_piece_length
                    )
                    yield _backtrack(pieces, convergence_point)
                    del pieces[:convergence_point], scores[:convergence_point]
                    window_limit = 2 * len(pieces)
                start = len(pieces) + end_index - processed - len(piece.text)
                if merges:
                    allowed = piece.may_follow.get(pieces[start].text)
                    if allowed or (
                        allowed is None and self._stay_apart(pieces[start].text, piece)
                    ):
                        pieces.append(piece)
                        processed += 1
                elif end_index == processed:
                    pieces.append(piece)
                    scores.append(scores[start] + piece.score)
                    processed += 1
                elif scores[start] + piece.score > scores[-1]:
                    pieces[-1], scores[-1] = piece, scores[start] + piece.score
            if processed < len(text):
                yield self._flush(pieces, scores, text[processed:])
            tail = text[max(0, len(text) - max_piece_length + 1) :]
        yield _backtrack(pieces, len(pieces) - 1)

    def _flush(
        self, pieces: list[Piece], scores: list[float], unknown: str
    ) -> list[int]:
        """Return the ids of the best path followed by those of the ``unknown`` characters, and reset the window.

        No piece contains these characters, so all paths converge before them.
        """
        ids = _backtrack(pieces, len(pieces) - 1) + [
            token_id for character in unknown for token_id in self._spell(character)
        ]
        pieces[:], scores[:] = [self._start], [0.0]
        return ids
