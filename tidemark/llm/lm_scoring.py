"""Log probability of whole texts under a subword lattice learned from the corpus.

A text is its words, then one end token.  The words of the learning documents
are counted, and the pieces of an existing subword vocabulary are weighted by
how often they are expected in those words.  A word's probability sums over
all its segmentations into pieces; a word that was counted has one more arc,
the whole word, which takes its discounted relative frequency.

Texts of different kinds, such as languages, share few words.  So a hash of
the kind deals the learning texts to ``KIND_GROUPS`` groups, each with its own
word frequencies: how a kind is treated does not depend on how common it is.
The groups back off to the frequencies of all texts, and a text's probability
sums over the groups: the kind of the scored text is not looked at.

Words are scored once each, however often they occur.  The most frequent ones,
at most ``FREQUENT_WORDS``, are sent to all tasks; the others are joined.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.lattice import Lattice, normalised, vocabulary_lattice
from tidemark.llm.wordhash import U64, HashTable, words
from tidemark.session import checkpoint_root

FREQUENT_WORDS = 1 << 18
DISCOUNT = 0.5
KIND_GROUPS = 64
# Probability of the end token where nothing was counted; words share the rest.
END = 1e-3
BLOCK_BYTES = 1 << 22


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each block of texts, per kind of learning text, with their counts."""
    for batch in batches:
        kinds = np.asarray(batch.column("kind")).astype(np.int64)
        for block in words(batch.column("text"), BLOCK_BYTES):
            if not len(block.hash):
                continue
            kind = np.repeat(kinds[block.row:block.row + len(block.first) - 1], np.diff(block.first))
            _, at, count = np.unique(block.hash + (kind + 1).astype(U64), return_index=True, return_counts=True)
            data = block.data.tobytes()
            text = [data[a:b] for a, b in zip(block.start[at].tolist(), block.end[at].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(block.hash[at].view(np.int64)), pa.array(text, pa.binary()),
                                              pa.array(kind[at]), pa.array(count.astype(np.int64))],
                                             ["hash", "word", "kind", "seen"])


def count_words(docs: DataFrame, kinds: int) -> DataFrame:
    """Every word of ``docs`` (text, kind): hash, word, seen in learning texts, and by_kind.

    A kind of -1 marks texts that are not learned from.
    """
    found = docs.mapInArrow(_word_counts, "hash long, word binary, kind long, seen long")

    def count(kind: Column) -> Column:
        return F.sum(F.when(kind, F.col("seen")).otherwise(0))
    return found.groupBy("hash", "word").agg(
        count(F.col("kind") >= 0).alias("seen"),
        F.array(*[count(F.col("kind") == k) for k in range(kinds)]).cast("array<long>").alias("by_kind"))


def fit_lattice(counts: DataFrame, lattice: Lattice, rounds: int = 2) -> Lattice:
    """Weight the lattice's pieces by their expected counts in the counted words."""
    counts = counts.filter("seen > 0").select("word", "seen")
    for _ in range(rounds):
        shared = counts.sparkSession.sparkContext.broadcast(lattice)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            used, total = None, 0
            for batch in batches:
                seen = np.asarray(batch.column("seen"))
                part = shared.value.expected(batch.column("word").to_pylist(), seen)
                used, total = part if used is None else used + part, total + int(seen.sum())
            if used is not None:
                piece = np.flatnonzero(used)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(piece, -1)), pa.array(np.append(used[piece], total))],
                                                 ["piece", "used"])
        found = (counts.mapInArrow(expect, "piece long, used double").groupBy("piece").agg(F.sum("used").alias("used"))
                 .toPandas())
        if found.empty:
            return lattice
        weight = np.full(len(lattice.pieces), 1e-3)
        weight[found["piece"][found["piece"] >= 0]] += found["used"][found["piece"] >= 0]
        lattice = normalised(lattice.pieces, lattice.first, weight, float(found["used"][found["piece"] < 0].iloc[0]))
    return lattice


def _discounted(seen: np.ndarray, tokens: int, kinds: int, otherwise: np.ndarray) -> np.ndarray:
    """Log relative frequencies, whose discounted mass goes to ``otherwise`` (also a log probability)."""
    if not tokens:
        return otherwise
    with np.errstate(divide="ignore"):
        own = np.log(np.maximum(seen - DISCOUNT, 0) / tokens)
    return np.logaddexp(own, np.log(DISCOUNT * kinds / tokens) + otherwise)


def _score_words(counts: DataFrame, lattice: Lattice, totals: list[tuple[int, int]]) -> DataFrame:
    """Log10 probability of every word under each kind: hash, seen, logp."""
    shared = counts.sparkSession.sparkContext.broadcast(lattice)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = shared.value.score(batch.column("word").to_pylist()) + np.log1p(-END)
            general = _discounted(np.asarray(batch.column("seen")), *totals[0], spelled)
            seen = batch.column("by_kind").flatten().to_numpy().reshape(batch.num_rows, -1)
            logp = np.column_stack([_discounted(seen[:, k], *totals[k + 1], general) for k in range(len(totals) - 1)])
            logp = logp / np.log(10)
            offsets = np.arange(len(logp) + 1, dtype=np.int32) * logp.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("hash"), batch.column("seen"),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(logp.ravel()))], ["hash", "seen", "logp"])
    return counts.mapInArrow(score, "hash long, seen long, logp array<double>")


def _score_texts(frequent):
    """Per text: words, sums over its frequent words, and the hashes of all others."""
    names = ["doc_id", "words", "known", "logs", "logp", "rare"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, seen, logp = frequent.value
        table = HashTable(keys)
        logs = np.log10(seen + 1.0)
        for batch in batches:
            for block in words(batch.column("text")):
                texts = len(block.first) - 1
                text = np.repeat(np.arange(texts), np.diff(block.first))
                at, key = table.find(block.hash)
                other = np.ones(len(text), bool)
                other[at] = False
                offsets = np.append(0, np.cumsum(np.bincount(text[other], minlength=texts)))
                known, log = (np.bincount(text[at], x[key], texts) for x in (seen > 0, logs))
                by_kind = np.column_stack([np.bincount(text[at], x[key], texts) for x in logp])
                starts = np.arange(texts + 1, dtype=np.int32) * len(logp)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.row, texts), pa.array(np.diff(block.first)),
                     pa.array(known.astype(np.int64)), pa.array(log.astype(float)),
                     pa.ListArray.from_arrays(pa.array(starts), pa.array(by_kind.ravel().astype(float))),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                              pa.array(block.hash[other].view(np.int64)))], names)
    return score


def _kinds(docs: DataFrame, learn: Column, kind: Column) -> tuple[DataFrame, list[int]]:
    """Mark every text with the number of its group, -1 if not learned from, and count the groups' texts."""
    group = F.pmod(F.xxhash64(kind.cast("string")), F.lit(KIND_GROUPS)).cast("int")
    sizes = {r["kind"]: r["count"] for r in docs.filter(learn).groupBy(group.alias("kind")).count().collect()}
    used = sorted(sizes)
    number = F.get(F.array(*[F.lit(used.index(g) if g in sizes else -1) for g in range(KIND_GROUPS)]), group)
    marked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                         F.when(F.coalesce(learn, F.lit(False)), number).otherwise(-1).cast("long").alias("kind"))
    return marked, [sizes[g] for g in used]


def _frequent(scored: DataFrame) -> DataFrame:
    """The words seen most often, at most ``FREQUENT_WORDS``, cut where a histogram of the counts says."""
    level = F.floor(F.log2(F.col("seen") + 1) * 16)
    held, least = 0, None
    for row in scored.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > FREQUENT_WORDS:
            break
        least = row["level"]
    return scored.filter(F.lit(False) if least is None else level >= least)


def score_likelihood(docs: DataFrame, learn: Column, vocabulary: list[tuple[str, float]],
                     kind: Column | None = None) -> DataFrame:
    """Log10 probability of every row's text under models learned where ``learn`` holds.

    ``vocabulary`` lists pieces with their scores, ``kind`` tells kinds of
    learning texts apart.  Returns doc_id, n_tokens, n_known (tokens seen in
    learning), train_tokens, base_score (a word model with one added to every
    count) and score (the lattice).

    Null and empty texts are one end token.  Without any learning text, the
    vocabulary's own scores decide.  Rows may repeat a doc_id or lack it.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    marked, sizes = _kinds(docs, learn, F.lit("") if kind is None else kind)
    sizes = sizes or [0]
    ends, kinds = sum(sizes), len(sizes)
    counts = count_words(marked.select("text", "kind"), kinds).checkpoint()
    sums = counts.agg(
        F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.col("seen") > 0),
        *[x for k in range(kinds) for x in (F.coalesce(F.sum(F.get("by_kind", F.lit(k))), F.lit(0)),
                                            F.count_if(F.get("by_kind", F.lit(k)) > 0))]).first()
    totals = [(sums[2 * i] + n, sums[2 * i + 1] + (n > 0)) for i, n in enumerate([ends, *sizes])]
    lattice = fit_lattice(counts, vocabulary_lattice(vocabulary))
    scored = _score_words(counts, lattice, totals).checkpoint()
    top = _frequent(scored).select(
        "hash", "seen", *[F.get("logp", F.lit(k)).alias(f"logp_{k}") for k in range(kinds)]).toArrow()
    columns = [column.to_numpy() for column in top.columns]
    frequent = spark.sparkContext.broadcast((columns[0].view(U64), columns[1], columns[2:]))
    texts = (marked.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .mapInArrow(_score_texts(frequent), "doc_id long, words long, known long, logs double, "
                                                 "logp array<double>, rare array<long>")
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rare = (texts.select("row", F.explode("rare").alias("hash")).groupBy("row", "hash").agg(F.count("*").alias("times"))
            .join(scored, "hash").groupBy("row")
            .agg(F.sum(F.when(F.col("seen") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                 F.sum(F.col("times") * F.log10(F.col("seen") + 1)).alias("rare_logs"),
                 F.array(*[F.sum(F.col("times") * F.get("logp", F.lit(k))) for k in range(kinds)]).alias("rare_logp")))
    return _combine(texts.drop("rare").join(rare, "row", "left"), totals, ends, sizes)


def _combine(texts: DataFrame, totals: list[tuple[int, int]], ends: int, sizes: list[int]) -> DataFrame:
    """Add the end token and sum the probability over the kinds."""
    tokens, words_known = totals[0]
    general = _discounted(np.array([ends]), tokens, words_known, np.log([END]))
    logp = []
    for k, n in enumerate(sizes):
        end = float(_discounted(np.array([n]), *totals[k + 1], general)[0] / np.log(10))
        prior = float(np.log10((n + 1) / (sum(sizes) + len(sizes))))
        logp.append(F.get("logp", F.lit(k)) + F.coalesce(F.get("rare_logp", F.lit(k)), F.lit(0.0)) + end + prior)
    n_tokens = F.col("words") + 1
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + float(np.log10(ends + 1))
    best = F.array_max("by_kind")
    score = best + F.log10(F.aggregate("by_kind", F.lit(0.0), lambda a, x: a + F.pow(F.lit(10.0), x - best)))
    return texts.withColumn("by_kind", F.array(*logp)).select(
        "doc_id", n_tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - n_tokens * float(np.log10(tokens + words_known + 1))).alias("base_score"), score.alias("score"))


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Ordinary pieces and scores of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def document_likelihoods(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of all documents, learned from six sevenths of them.

    ``vocabulary`` is the path of a SentencePiece model; by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (score_likelihood(docs, ~held_out, read_pieces(path), kind=F.col("lang"))
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
