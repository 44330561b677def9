"""Word sequences that occur together more often than their parts suggest.

Every phrase that is frequent in the corpus has only frequent parts.  A sample
proposes the phrases that look frequent.  One pass over all texts then counts
every phrase whose two longest parts were proposed: the proposals and, as far
as they occur, those just beyond them (the negative border).  It counts them by
hash, as most of the border is rare, and so finds all that can be frequent.
The next pass counts these by their words.  Where one of them is a word or
border phrase that the sample did not propose, phrases that contain it were not
counted yet; they are now, and if one is frequent, one more pass follows for
those that contain it in turn.  That ends after as many passes as the longest
phrase has words, mostly earlier, and misses nothing.

What was proposed or found frequent is held as a bitmap over hashes, of a fixed
size for any corpus.  Phrases that share a bit or a hash can only make a pass
count more than it needs to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.wordhash import FOLD, U64, blocks, mix, prefix_hashes, span_hashes
from tidemark.session import scratch_dir

LONGEST = 4
BLOCK_BYTES = 1 << 22
BITMAP_BITS = 26
SHARES = 64
_ROLL = U64(0xA24BAED4963EE407)
_PIECE_END = np.zeros(256, bool)
_PIECE_END[list(b".,;:!?\n\x0b\x0c\r")] = True
_BREAK = _PIECE_END.copy()
_BREAK[list(b" \t")] = True


class Bitmap:
    """A set of 64-bit hashes, by their highest bits; also says yes to hashes that share them."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = data
        self.shift = U64(64 - (len(data) * 8).bit_length() + 1)

    @classmethod
    def of(cls, hashes: DataFrame, bits: int = BITMAP_BITS) -> Bitmap:
        """The ``hash`` column as a bitmap, put together by Spark in pieces of 4 KB."""
        at = F.shiftrightunsigned("hash", 64 - bits) + 1
        pieces = (hashes.select(F.bitmap_bucket_number(at).alias("piece"), F.bitmap_bit_position(at).alias("bit"))
                  .groupBy("piece").agg(F.bitmap_construct_agg("bit").alias("data")).collect())
        data = np.zeros((max((1 << bits) // 32768, 1), 4096), np.uint8)
        for piece in pieces:
            data[piece["piece"] - 1] = np.frombuffer(piece["data"], np.uint8)
        return cls(data.ravel())

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes >> self.shift).astype(np.int64)
        return (self.data[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


@dataclass
class Level:
    """The distinct phrases of one length in a block, and the one at each word (-1: none admitted).

    A phrase is the one without its last word (``head``, in the level before)
    and its last word (``last``, in the first level).
    """

    words: int
    at: np.ndarray
    lang: np.ndarray
    head: np.ndarray
    last: np.ndarray
    hash: np.ndarray
    known: np.ndarray
    count: np.ndarray


@dataclass
class Known:
    """Which phrases a pass builds on, and which an earlier pass has dealt with.

    Phrases that ``before`` admitted are not counted again, unless ``again``
    is set and they are in ``now``.
    """

    now: Bitmap | None = None
    before: Bitmap | None = None
    again: bool = False

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return np.ones(len(hashes), bool) if self.now is None else self.now.holds(hashes)


def _dictionary_hashes(words: pa.StringArray) -> np.ndarray:
    edges = np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1]
    return span_hashes(prefix_hashes(np.frombuffer(words.buffers()[2], np.uint8)[:edges[-1]]), edges[:-1], edges[1:])


def count_phrases(texts: pa.Array, langs: pa.DictionaryArray, longest: int,
                  known: Known) -> Iterator[tuple[pa.StringArray, list[Level]]]:
    """Per block of texts, its distinct words and the levels of phrases whose longest parts are known."""
    lang_hash, row_lang = _dictionary_hashes(langs.dictionary), langs.indices.to_numpy().astype(np.int64)
    for row, raw, offsets in blocks(texts, BLOCK_BYTES):
        data = FOLD[raw]
        inside = ~_BREAK[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = inside[edges]
        start = np.flatnonzero(begins)
        if not len(start):
            continue
        text = np.searchsorted(offsets, start, "right") - 1
        piece = text + np.searchsorted(np.flatnonzero(_PIECE_END[data]), start)
        letters = data[inside]
        edges = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(start), pa.py_buffer(edges), pa.py_buffer(letters)).dictionary_encode()
        word, kinds = pd.factorize(row_lang[row + text] << 32 | words.indices.to_numpy())
        lang, spelling = kinds >> 32, kinds & 0xFFFFFFFF
        hashes = mix(_dictionary_hashes(words.dictionary)[spelling] * _ROLL + lang_hash[lang])
        member, admitted = known.holds(hashes), np.full(len(word), known.before is not None)
        count = np.bincount(word[~admitted | (known.again & member[word])], minlength=len(kinds))
        levels = [Level(1, word, lang, spelling, spelling, hashes, member, count)]
        for size in range(2, longest + 1):
            shorter = levels[-1]
            left, right = shorter.at[:-1], shorter.at[1:]
            whole = np.zeros(len(left), bool)
            whole[:len(piece) - size + 1] = piece[size - 1:] == piece[:len(piece) - size + 1]
            place = np.flatnonzero(whole & (left >= 0) & (right >= 0))
            place = place[shorter.known[left[place]] & shorter.known[right[place]]]
            code, kinds = pd.factorize(left[place] << 32 | word[place + size - 1])
            head, last = kinds >> 32, kinds & 0xFFFFFFFF
            hashes = mix(shorter.hash[head] * _ROLL + levels[0].hash[last])
            member, earlier = known.holds(hashes), np.zeros(len(word), bool)
            if known.before is not None:
                old = known.before.holds(shorter.hash)
                earlier[place] = admitted[place] & admitted[place + 1] & old[left[place]] & old[right[place]]
            admitted, at = earlier, np.full(len(word), -1, np.int64)
            at[place] = code
            count = np.bincount(code[~admitted[place] | (known.again & member[code])], minlength=len(kinds))
            levels.append(Level(size, at, shorter.lang[head], head, last, hashes, member, count))
        yield words.dictionary, levels


def _langs(batch: pa.RecordBatch) -> pa.DictionaryArray:
    return batch.column("lang").fill_null("und").dictionary_encode()


def likely_phrases(docs: DataFrame, least: float, proposed: Bitmap | None = None) -> Bitmap:
    """Every phrase, of those whose longest parts were ``proposed``, that can occur ``least`` times.

    Without ``proposed`` all phrases count.  Counts travel in arrays, one per
    block and range of hashes, with 32 bits of each hash below its range; there
    are several ranges for every shuffle partition of the session, so that one
    of them fits a task.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(None if proposed is None else proposed.data)
    range_bits = (4 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    ranges, unsent = np.arange(1 << range_bits, dtype=U64), U64(32 - range_bits)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known(None if shared.value is None else Bitmap(shared.value))
        for batch in batches:
            for _, levels in count_phrases(batch.column("text"), _langs(batch), LONGEST, known):
                hashes, count = (np.concatenate([getattr(level, name) for level in levels]) for name in ("hash", "count"))
                order = np.argsort(hashes)
                hashes = hashes[order]
                edges = np.append(np.searchsorted(hashes, ranges << U64(64 - range_bits)), len(hashes)).astype(np.int32)
                sent = (hashes >> unsent).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranges.astype(np.int32)), pa.ListArray.from_arrays(edges, sent),
                     pa.ListArray.from_arrays(edges, count[order].astype(np.int32))], ["range", "hashes", "counts"])

    def frequent(table: pa.Table) -> pa.Table:
        sent, count = (pc.list_flatten(table.column(name)).to_numpy() for name in ("hashes", "counts"))
        start = U64(table.column("range")[0].as_py()) << U64(64 - range_bits)
        hashes = start | sent.view(np.uint32).astype(U64) << unsent
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
        total = np.add.reduceat(count[order].astype(np.int64), first) if len(first) else count
        return pa.table({"hash": hashes[first[total >= least]].view(np.int64)})
    return Bitmap.of(docs.mapInArrow(counted, "range int, hashes array<int>, counts array<int>")
                     .groupBy("range").applyInArrow(frequent, "hash long"))


def _spelled(words: pa.StringArray, levels: list[Level], some: np.ndarray) -> pa.StringArray:
    """The phrases ``some`` of the last of these levels, their words joined by spaces."""
    parts = []
    for level in reversed(levels[1:]):
        parts.append(words.take(pa.array(levels[0].last[level.last[some]])))
        some = level.head[some]
    parts.append(words.take(pa.array(levels[0].last[some])))
    return pc.binary_join_element_wise(*reversed(parts), " ")


def spelled_phrases(docs: DataFrame, least: int, now: Bitmap, before: Bitmap, again: bool) -> DataFrame:
    """Exact counts of the phrases that this pass deals with and that occur ``least`` times or more.

    Columns lang, phrase, words, known (in ``now``), hash (0 if known) and a, the count.  If
    ``again`` is set, a row without a phrase counts all words of a language.
    """
    context = docs.sparkSession.sparkContext
    maps = context.broadcast((now.data, before.data))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known(*map(Bitmap, maps.value), again)
        for batch in batches:
            langs = _langs(batch)
            for words, levels in count_phrases(batch.column("text"), langs, LONGEST, known):
                for level in levels:
                    some = np.flatnonzero(level.count)
                    yield pa.RecordBatch.from_arrays(
                        [langs.dictionary.take(pa.array(level.lang[some])), _spelled(words, levels[:level.words], some),
                         pa.array(np.full(len(some), level.words, np.int32)),
                         pa.array(np.where(level.known, 0, level.hash.view(np.int64))[some]),
                         pa.array(level.known[some]), pa.array(level.count[some])],
                        ["lang", "phrase", "words", "hash", "known", "count"])
                if again:
                    total = np.bincount(levels[0].lang[levels[0].at])
                    held = np.flatnonzero(total)
                    yield pa.RecordBatch.from_arrays(
                        [langs.dictionary.take(pa.array(held)), pa.nulls(len(held), pa.string()),
                         pa.array(np.zeros(len(held), np.int32)), pa.array(np.zeros(len(held), np.int64)),
                         pa.array(held >= 0), pa.array(total[held])],
                        ["lang", "phrase", "words", "hash", "known", "count"])
    return (docs.mapInArrow(counted, "lang string, phrase string, words int, hash long, known boolean, count long")
            .groupBy("lang", "phrase").agg(F.first("words").alias("words"), F.first("hash").alias("hash"),
                                           F.first("known").alias("known"), F.sum("count").alias("a"))
            .filter(F.col("a") >= least))


def frequent_phrases(docs: DataFrame, least: int = 30, sample_share: float = 0.2) -> DataFrame:
    """Every phrase of up to four words that occurs ``least`` times or more in a language.

    ``docs`` has text and lang.  Returns lang, phrase, words and a, the exact
    number of occurrences; one row per language has no phrase and the number of
    its words.  The sample decides only how many passes it takes.
    """
    docs = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    # A third of the expected count is enough, so that few frequent phrases go unproposed.
    before = likely_phrases(docs.sample(sample_share, seed=1), max(2, least * sample_share / 3))
    now, again, found = likely_phrases(docs, least, before), True, None
    while True:
        path = scratch_dir(docs.sparkSession, "phrases")
        spelled_phrases(docs, least, now, before, again).write.parquet(path)
        counted = docs.sparkSession.read.parquet(path)
        found = counted if found is None else found.unionByName(counted)
        surprises = counted.filter(~F.col("known") & (F.col("words") < LONGEST))
        if surprises.isEmpty():
            return found.select("lang", "phrase", "words", "a")
        before, now, again = now, Bitmap(now.data | Bitmap.of(surprises).data), False


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, sample_share: float = 0.2) -> DataFrame:
    """Each language's ``top`` phrases of two to four words that hold together most.

    ``docs`` has text and lang.  Letters A-Z are lower-cased; punctuation and
    line ends divide texts into pieces, spaces and tabs pieces into words.  A
    phrase that occurs ``a`` times is cut in two where its parts, occurring l
    and r times, bind least: its score is floor(2000000 * a / (l + r)) there.
    Phrases that stand in one longer phrase for at least 80 % of their
    occurrences are left out.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    Null texts are empty; a null lang counts as ``und``; repeated rows count
    every time; an empty table gives an empty result.
    """
    found = frequent_phrases(docs, least, sample_share)
    phrases = found.filter("words > 1")
    inner = F.expr("""flatten(transform(sequence(2, words - 1), m ->
        transform(sequence(1, words - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))""")
    around = (phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = phrases.join(around, ["lang", "phrase"], "left").filter(
        "longer is null or 100 * cast(longer as decimal(20)) < 80 * cast(a as decimal(20))")
    cuts = (free.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("tail", F.expr("substring_index(phrase, ' ', k - words)")))
    heads = found.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = found.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    score = F.expr("2000000 * cast(a as decimal(20)) div (cast(l as decimal(20)) + cast(r as decimal(20)))")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share first, so that no task orders all phrases of a language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    best = (scored.withColumn("share", share)
            .withColumn("rank", F.row_number().over(W.partitionBy("lang", "share").orderBy(*order)))
            .filter(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top))
    words = found.filter("phrase is null").select("lang", F.col("a").alias("n"))
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 closest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
