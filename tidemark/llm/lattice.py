"""Probability of words as the sum over all ways to cut them into vocabulary pieces.

A word's first piece is drawn from the pieces that start words; each further
piece, or the word's end, from the others.  A forward recursion in log space
over byte positions adds up all segmentations.  Every single byte is a piece
too, so no word is impossible.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidemark.llm.wordhash import U64, HashTable, hash_strings, prefix_hashes, span_hashes

_FIRST = U64(0x5851F42D4C957F2D)
BLOCK_BYTES = 1 << 17


@dataclass
class Lattice:
    """Pieces with log probabilities; ``first`` marks those that start a word, ``end`` the word's end."""

    pieces: list[bytes]
    first: np.ndarray
    logp: np.ndarray
    end: float

    def __post_init__(self) -> None:
        keys = hash_strings(self.pieces)
        self.table = HashTable(np.where(self.first, keys ^ _FIRST, keys), bits=20)
        self.sizes = np.unique([len(p) for p in self.pieces]).tolist()

    def _arcs(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Per piece length: log probability and number of the piece at every byte, or -inf and -1."""
        prefix, room = prefix_hashes(data), np.repeat(end, end - start)
        opening = np.zeros(len(data), bool)
        opening[start] = True
        out = []
        for size in self.sizes:
            at = np.flatnonzero(np.arange(len(data)) + size <= room)
            if not len(at):
                break
            keys = span_hashes(prefix, at, at + size)
            found, piece = self.table.find(np.where(opening[at], keys ^ _FIRST, keys))
            logp, number = np.full(len(data), -np.inf), np.full(len(data), -1)
            logp[at[found]], number[at[found]] = self.logp[piece], piece
            out.append((size, logp, number))
        return out

    def score(self, words: list[bytes]) -> np.ndarray:
        """Natural log probability of each word."""
        return self._run(words, None)[0]

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``counts`` copies of the words."""
        return self._run(words, counts)[1]

    def _run(self, words: list[bytes], counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        length = np.array([len(w) for w in words], np.int64)
        order = np.argsort(-length, kind="stable")
        result, used = np.zeros(len(words)), np.zeros(len(self.pieces))
        at = 0
        while at < len(order):
            upto = at + max(1, int(np.searchsorted(np.cumsum(length[order[at:at + BLOCK_BYTES]]), BLOCK_BYTES)))
            part, at = order[at:upto], upto
            size = length[part]
            end = np.cumsum(size)
            start = end - size
            data = np.frombuffer(b"".join([words[i] for i in part]), np.uint8)
            arcs = self._arcs(data, start, end)
            # One more cell than bytes per word: cell 0 is the word's beginning.
            cell = start + np.arange(len(part))
            ahead = np.full(len(data) + len(part), -np.inf)
            ahead[cell] = 0
            rank = -size
            for i in range(1, int(size[0]) + 1):
                live = int(np.searchsorted(rank, -i, "right"))
                terms = [ahead[cell[:live] + i - k] + logp[start[:live] + i - k] for k, logp, _ in arcs if k <= i]
                ahead[cell[:live] + i] = np.logaddexp.reduce(terms, axis=0)
            total = ahead[cell + size]
            result[part] = total + self.end
            if counts is not None:
                self._add_expected(arcs, ahead, total, cell, start, size, counts[part], used)
        return result, used

    @staticmethod
    def _add_expected(arcs, ahead, total, cell, start, size, counts, used) -> None:
        """Add every arc's posterior probability times its word's count to ``used``."""
        behind = np.full(len(ahead), -np.inf)
        behind[cell + size] = 0
        for i in range(int(size[0]) - 1, -1, -1):
            live = int(np.searchsorted(-size, -i, "left"))
            terms = []
            for k, logp, _ in arcs:
                to = np.minimum(i + k, size[:live])
                terms.append(np.where(i + k <= size[:live], behind[cell[:live] + to] + logp[start[:live] + i], -np.inf))
            behind[cell[:live] + i] = np.logaddexp.reduce(terms, axis=0)
        word = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(word)) + word
        for k, logp, number in arcs:
            at = np.flatnonzero(number >= 0)
            gain = np.exp(ahead[place[at]] + logp[at] + behind[place[at] + k] - total[word[at]]) * counts[word[at]]
            used += np.bincount(number[at], gain, len(used))


def normalised(pieces: list[bytes], first: np.ndarray, weight: np.ndarray, words: float) -> Lattice:
    """A lattice whose probabilities are proportional to ``weight``; ``words`` weighs the word's end."""
    inner = weight[~first].sum() + words
    logp = np.where(first, np.log(weight) - np.log(weight[first].sum()), np.log(weight) - np.log(inner))
    return Lattice(pieces, first, logp, float(np.log(words) - np.log(inner)))


def vocabulary_lattice(scored: list[tuple[str, float]]) -> Lattice:
    """Start from a vocabulary's own scores; ``▁`` opens a word, ASCII letters are lower-cased.

    Scores are log probabilities, or negative ranks (as byte-pair vocabularies
    have), which are read as a Zipf distribution.
    """
    ranked = min((s for _, s in scored), default=0) < -1000
    weights: dict[tuple[bytes, bool], float] = {(bytes([b]), f): 1e-7 for b in range(256) for f in (True, False)}
    for piece, score in scored:
        text = piece.removeprefix("▁").encode().lower()
        if text and b"\xe2\x96\x81" not in text:
            key = text, piece.startswith("▁")
            weights[key] = weights.get(key, 0) + (1 / (2 - score) if ranked else float(np.exp(score)))
    first = np.array([f for _, f in weights])
    weight = np.array(list(weights.values()))
    return normalised([p for p, _ in weights], first, weight, weight[first].sum())
