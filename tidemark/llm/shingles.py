"""Distinct word shingles of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidemark.llm.wordhash import U64, Words, mix, words

_ROLL = U64(0xA24BAED4963EE407)


def _sequence_hash(hashes: np.ndarray, size: int, count: int) -> np.ndarray:
    """Hash of the ``size`` words from each of the first ``count`` positions."""
    out = np.full(count, size, U64)
    for k in range(size):
        out = out * _ROLL + hashes[k:k + count]
    return mix(out)


def window_hashes(block: Words, size: int) -> np.ndarray:
    """One hash per word position; positions whose window leaves the text are meaningless."""
    return _sequence_hash(block.hash, size, max(len(block.hash) - size + 1, 0))


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, sorted distinct shingle hashes) for every text.

    A text of fewer than ``size`` words has its whole sequence as one shingle;
    a text without words has none.
    """
    for block in words(column):
        windows = window_hashes(block, size)
        first = block.first.tolist()
        for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            if b - a >= size:
                yield block.row + i, np.unique(windows[a:b - size + 1])
            else:
                yield block.row + i, _sequence_hash(block.hash[a:b], b - a, min(b - a, 1))
