"""Words of whole Arrow text columns as 64-bit hashes, computed on byte arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with ASCII letters lower-cased.  Texts are
processed in blocks of about a megabyte, so memory does not follow the size of
an Arrow batch; one text longer than a block makes a longer block.

Two different words share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
U64 = np.uint64
_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
_CODE = mix(np.arange(1, 257, dtype=U64) * U64(_STEP))


class Powers:
    """Powers of an odd base modulo 2**64, and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, U64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << int(n).bit_length()
            inverse = pow(_BASE, -1, 1 << 64)
            for name, base in (("up", _BASE), ("down", inverse)):
                steps = np.full(size, base, U64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=U64))
        return self.up, self.down


_POWERS = Powers()


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``span_hashes`` turns it into hashes of spans."""
    up, _ = _POWERS.get(len(data) + 1)
    out = np.zeros(len(data) + 1, U64)
    np.cumsum(_CODE[data] * up[:len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end); equal for equal bytes wherever they stand."""
    _, down = _POWERS.get(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(U64) * U64(_STEP))


def hash_strings(values: list[bytes]) -> np.ndarray:
    """The same hashes for single byte strings, as given (not lower-cased)."""
    if not values:
        return np.zeros(0, U64)
    ends = np.cumsum([len(v) for v in values])
    starts = np.concatenate([[0], ends[:-1]])
    return span_hashes(prefix_hashes(np.frombuffer(b"".join(values), np.uint8)), starts, ends)


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, text offsets within them) for runs of whole texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """The words of consecutive texts: text ``i`` owns words ``first[i]:first[i+1]``."""

    row: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def words(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    for row, raw, offsets in blocks(column, block_bytes):
        data = FOLD[raw]
        inside = ~SEPARATOR[data]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        before[edges] = False
        start = np.flatnonzero(inside & ~before)
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        edges = offsets[1:][offsets[1:] > 0] - 1
        after[edges] = False
        end = np.flatnonzero(inside & ~after) + 1
        first = np.searchsorted(start, offsets)
        yield Words(row, data, start, end, span_hashes(prefix_hashes(data), start, end), first)


class HashTable:
    """Sorted 64-bit keys behind a bit table that rejects most absent ones quickly."""

    def __init__(self, keys: np.ndarray, bits: int = 22) -> None:
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.shift = U64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[(self.keys >> self.shift).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the hashes that are keys, and the position of each one's key."""
        at = np.flatnonzero(self.seen[(hashes >> self.shift).astype(np.int64)])
        if not len(at) or not len(self.keys):
            return at[:0], at[:0]
        wanted = hashes[at]
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[place] == wanted
        return at[found], self.order[place[found]]
