"""Documents that contain benchmark passages, with up to a few characters changed.

A passage may begin anywhere in a benchmark item.  A text region within
``EDITS`` edits of a passage shares a known number of byte q-grams with it, all
of them near one diagonal (text position minus item position).  So shared
q-grams are counted in overlapping diagonal bands, within the length of a
passage.  Where there are enough, a banded alignment goes from a shared q-gram in
both directions, as far as the edits allow.  All candidates are aligned
together, so wording that many items share costs little per item.

White space counts as one space and ASCII letters are compared in lower case.
Edits are whole characters.  Lengths are bytes in UTF-8, so a passage in a
script with wider characters, which say more each, has fewer of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.wordhash import FOLD, SEPARATOR, HashTable, blocks, prefix_hashes, span_hashes

GRAM = 12
PASSAGE = 96
EDITS = 5
# Shorter items must occur without any edit.
SHORTEST_EDITED = 48
BENCHMARK_BYTES = 16 << 20
BAND = 8 * EDITS
# Shared q-grams and alignments looked at together.
MOST_HITS = 1 << 20
MOST_ALIGNED = 1 << 15


def normalise(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with single spaces, and the new text offsets."""
    blank = SEPARATOR[data]
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    out = FOLD[data[keep]]
    out[SEPARATOR[out]] = 32
    kept = np.concatenate([[0], np.cumsum(keep)])
    return out, kept[offsets]


class Characters:
    """The characters of concatenated UTF-8 texts as numbers, with their sizes and texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        opens = (data & 0xC0) != 0x80
        start = np.flatnonzero(opens)
        self.size = np.diff(np.append(start, len(data)))
        self.code = data[start].astype(np.int32)
        for k in (1, 2, 3):
            longer = np.flatnonzero(self.size > k)
            self.code[longer] |= data[start[longer] + k].astype(np.int32) << 8 * k
        self.before = np.append(0, np.cumsum(opens)).astype(np.int32)
        self.offsets = self.before[offsets]

    def take(self, at: np.ndarray, text: np.ndarray, otherwise: int) -> np.ndarray:
        """Characters number ``at``, or ``otherwise`` where that lies outside the text."""
        inside = (at >= self.offsets[text]) & (at < self.offsets[text + 1])
        return np.where(inside, self.code[np.where(inside, at, 0)], otherwise)


class Items:
    """Benchmark items and the q-grams they consist of."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        ids, texts = [], []
        for item, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            data, _ = normalise(data, np.array([0, len(data)]))
            data = data.tobytes().strip()
            if len(data) >= GRAM:
                ids.append(item)
                texts.append(data)
        self.item = np.array(ids, np.int64)
        size = np.array([len(x) for x in texts], np.int64)
        self.start = np.append(0, np.cumsum(size))
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.characters = Characters(data, self.start)
        width = np.array([1 + sum(max(x) >= lead for lead in (0xC2, 0xE0, 0xF0)) for x in texts], np.int64)
        self.passage = np.minimum(size, PASSAGE)
        self.edits = np.where(size < SHORTEST_EDITED, 0, EDITS)
        self.least = np.maximum(self.passage - GRAM + 1 - self.edits * (GRAM - 1 + width), 1)
        grams = size - GRAM + 1
        owner = np.repeat(np.arange(len(size)), grams)
        place = np.arange(grams.sum()) - np.repeat(np.cumsum(grams) - grams, grams)
        start = self.start[owner] + place
        hashes = span_hashes(prefix_hashes(data), start, start + GRAM)
        order = np.argsort(hashes, kind="stable")
        self.owner, self.place = owner[order].astype(np.int32), place[order].astype(np.int32)
        known, first = np.unique(hashes[order], return_index=True)
        self.grams, self.first = HashTable(known), np.append(first, len(order))

    def hits(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Shared q-grams as (text position, item number, position in the item).

        They come in windows that overlap by more than a passage, so each
        passage is whole in one of them.
        """
        n = max(len(data) - GRAM + 1, 0)
        start = np.arange(n)
        at, gram = self.grams.find(span_hashes(prefix_hashes(data), start, start + GRAM)) if n else (start, start)
        count = self.first[gram + 1] - self.first[gram]
        total = np.append(0, np.cumsum(count))
        begin, end = 0, 0
        while end < len(at):
            end = max(int(np.searchsorted(total, total[begin] + MOST_HITS, "right")) - 1,
                      int(np.searchsorted(at, at[begin] + 2 * (PASSAGE + BAND))))
            times = count[begin:end]
            entry = np.repeat(self.first[gram[begin:end]] - np.cumsum(times) + times, times) + np.arange(times.sum())
            yield np.repeat(at[begin:end], times), self.owner[entry], self.place[entry]
            if end < len(at):
                begin = int(np.searchsorted(at, at[end] - PASSAGE - BAND))


def _reach(items: Items, item: np.ndarray, place: np.ndarray, texts: Characters, text: np.ndarray,
           position: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Most characters, and bytes, of the item from ``place`` on that 0 to ``EDITS`` edits turn into the text.

    All arrays have a row per alignment; ``place`` and ``position`` number
    characters.  A ``step`` of 1 goes right, -1 left.  Cell b of a row is the
    distance with b - ``EDITS`` more characters of the text than of the item.
    """
    count, size = np.zeros((2, len(item), EDITS + 1), np.int64)
    shift = np.arange(2 * EDITS + 1)
    row = np.tile(np.where(shift < EDITS, 2 * EDITS, shift - EDITS), (len(item), 1))
    live, room = np.arange(len(item)), items.passage[item] + 4
    ahead = np.stack([texts.take(position + step * k, text, -1) for k in range(-EDITS, EDITS + 1)], axis=1)
    done = 0
    while len(live):
        at = place[live] + step * done
        letter = items.characters.take(at, item[live], -2)
        new = row + (ahead != letter[:, None])
        new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(new - shift, axis=1) + shift
        bytes_here = items.characters.size[np.clip(at, 0, len(items.characters.size) - 1)]
        within = (row.min(axis=1)[:, None] <= np.arange(EDITS + 1)) & (letter != -2)[:, None]
        within &= (size[live, -1] + bytes_here <= room[live])[:, None]
        count[live] += within
        size[live] += within * bytes_here[:, None]
        done += 1
        on = within[:, -1]
        live, row = live[on], row[on]
        following = texts.take(position[live] + step * (done + EDITS), text[live], -1)
        ahead = np.column_stack([ahead[on, 1:], following])
    return count, size


def _matched(items: Items, item: np.ndarray, place: np.ndarray, texts: Characters, text: np.ndarray,
             position: np.ndarray) -> np.ndarray:
    """Characters, up to ``PASSAGE``, of a passage through each shared q-gram; 0 where there is none."""
    place, position = items.characters.before[items.start[item] + place], texts.before[position]
    before, bytes_before = _reach(items, item, place - 1, texts, text, position - 1, -1)
    after, bytes_after = _reach(items, item, place, texts, text, position, 1)
    best, row = np.zeros(len(item), np.int64), np.arange(len(item))
    for edits in range(EDITS + 1):
        rest = items.edits[item] - edits
        enough = (rest >= 0) & (bytes_before[:, edits] + bytes_after[row, rest] >= items.passage[item])
        best = np.maximum(best, np.where(enough, before[:, edits] + after[row, rest], 0))
    return np.minimum(best, PASSAGE)


def _likely(items: Items, text: np.ndarray, item: np.ndarray, place: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Shared q-grams that begin a diagonal band with enough of them for a passage."""
    diagonal = position - place
    likely = np.zeros(len(position), bool)
    # Edits shift the diagonal by up to four bytes each, so one of two overlapping bands holds them all.
    for shift in (0, BAND // 2):
        band = (diagonal + shift) // BAND
        order = np.lexsort((place, band, item, text))
        last = np.arange(len(order)) + items.least[item[order]] - 1
        order, last = order[last < len(order)], order[last[last < len(order)]]
        same = (text[order] == text[last]) & (item[order] == item[last]) & (band[order] == band[last])
        near = place[last] - place[order] <= items.passage[item[order]] - GRAM
        likely[order[same & near]] = True
    at = np.flatnonzero(likely)
    at = at[np.lexsort((place[at], diagonal[at], item[at], text[at]))]
    # Adjacent q-grams on one diagonal lead to the same alignment.
    key = np.column_stack([text[at], item[at], diagonal[at], place[at]])
    return at[np.append(True, (key[1:] != key[:-1] + [0, 0, 0, 1]).any(axis=1))[:len(at)]]


def _find(items: Items, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """(text, item, matched characters) of every item with a verified passage in a block of texts."""
    texts, found = None, {}
    for position, item, place in items.hits(data):
        text = np.searchsorted(offsets, position, "right") - 1
        inside = position + GRAM <= offsets[text + 1]
        position, item, place, text = position[inside], item[inside], place[inside], text[inside]
        likely = _likely(items, text, item, place, position)
        if len(likely) and texts is None:
            texts = Characters(data, offsets)
        for i in range(0, len(likely), MOST_ALIGNED):
            at = likely[i:i + MOST_ALIGNED]
            size = _matched(items, item[at], place[at], texts, text[at], position[at])
            hit = np.flatnonzero(size)
            for pair in zip(text[at[hit]].tolist(), items.item[item[at[hit]]].tolist(), size[hit].tolist(), strict=True):
                found[pair[:2]] = max(found.get(pair[:2], 0), pair[2])
    return [(i, item, size) for (i, item), size in found.items()]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of doc_id and item_id where the text holds a passage of the item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  A passage is
    any ``PASSAGE`` bytes of an item, or the whole of a shorter one, which must
    occur literally if under ``SHORTEST_EDITED`` bytes.  Items under ``GRAM``
    bytes, a word or two, occur everywhere and are not looked for.  The
    benchmark is processed in parts of a fixed size, each against all texts.

    Null and empty texts hold nothing.  A document or item that appears twice
    gives each pair once; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for passages in _benchmark_parts(docs, benchmark):
        part = docs.mapInArrow(_pairs(passages), "doc_id long, item_id long, matched_chars long")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("matched_chars").alias("matched_chars"))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text holds no passage of ``benchmark``, with all their columns."""
    for passages in _benchmark_parts(docs, benchmark):
        docs = docs.mapInArrow(_clean_rows(passages), docs.schema)
    return docs


def _benchmark_parts(docs: DataFrame, benchmark: DataFrame) -> Iterator[Broadcast]:
    """Broadcast items of the benchmark, in parts of at most about ``BENCHMARK_BYTES``."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    part, held = [], 0
    for item, text in items.toLocalIterator():
        part.append((item, text))
        held += len(text or "")
        if held > BENCHMARK_BYTES:
            yield docs.sparkSession.sparkContext.broadcast(Items(part))
            part, held = [], 0
    yield docs.sparkSession.sparkContext.broadcast(Items(part))


def _pairs(shared: Broadcast):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = shared.value
        for batch in batches:
            ids = batch.column("doc_id")
            for row, raw, offsets in blocks(batch.column("text")):
                leaks = _find(passages, *normalise(raw, offsets))
                if leaks:
                    rows, found, sizes = zip(*leaks, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array([row + i for i in rows])), pa.array(found, pa.int64()),
                         pa.array(sizes, pa.int64())], ["doc_id", "item_id", "matched_chars"])
    return search


def _clean_rows(shared: Broadcast):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = shared.value
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            for row, raw, offsets in blocks(batch.column(batch.schema.get_field_index("text"))):
                clean[[row + i for i, _, _ in _find(passages, *normalise(raw, offsets))]] = False
            yield batch.filter(pa.array(clean))
    return keep


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item whose passage it contains."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"))
