"""Toxicity from two Kneser-Ney character models, one of toxic and one of ordinary text.

Each model predicts a letter of a word from up to ``ORDER`` letters before it.
Where a class has seen little, its discounted mass goes to continuation counts
of a shorter context that both classes share, so a rare expression moves the
comparison only as far as the labelled texts support.  The difference of the
two log-likelihoods, normalised by text length, becomes a score from 0 to 1 by
a logistic curve fitted on labelled texts that the models have not seen.  The
same texts decide, by cross-validation, whether letters that both models find
about equally likely count too.

Only the text is used.  The models are fitted on a bounded number of labelled
texts (``most_labelled`` per class); every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.wordhash import U64, HashTable, Words, prefix_hashes, span_hashes, words
from tidemark.session import checkpoint_root

ORDER = 6
DISCOUNT = 0.75
# Choices for the least difference of log probabilities at which a letter counts; at 0 all do.
LEAST_RATIOS = (0.0, 1.0, 2.0, 3.0, 4.0, 5.0)
FOLDS = 5
_AT_START = U64(0x5851F42D4C957F2D)
_SHORTER = 3


def _events(block: Words, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per letter of every word: hash with its context, hash of the context, and its text."""
    sizes = block.end - block.start
    at = np.repeat(block.start - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    word_start = np.repeat(block.start, sizes)
    begin = np.maximum(at - order, word_start)
    first = np.where(begin == word_start, _AT_START, U64(0))
    prefix = prefix_hashes(block.data)
    text = np.repeat(np.arange(len(block.first) - 1), np.diff(np.searchsorted(at, np.append(
        block.start, len(block.data))[block.first])))
    return span_hashes(prefix, begin, at + 1) ^ first, span_hashes(prefix, begin, at) ^ first, text


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per class of letters in context, with the shorter context each backs off to."""
    names = ["event", "context", "short_event", "short_context", "toxic", "seen"]
    for batch in batches:
        toxic = np.asarray(batch.column("toxic")).astype(np.int64)
        for block in words(batch.column("text")):
            event, context, text = _events(block, ORDER)
            short_event, short_context, _ = _events(block, _SHORTER)
            label = toxic[block.row + text]
            _, at, seen = np.unique(event ^ label.astype(U64), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x[at].view(np.int64)) for x in (event, context, short_event, short_context)),
                 pa.array(label[at]), pa.array(seen.astype(np.int64))], names)


@dataclass
class ToxicityModel:
    """Log ratios of toxic to ordinary probability, for known letters in context and for others."""

    events: HashTable
    event_ratio: np.ndarray
    contexts: HashTable
    context_ratio: np.ndarray
    weights: np.ndarray
    least: float

    def features(self, column: pa.Array, least: tuple[float, ...]) -> np.ndarray:
        """Per text and ``least`` ratio: mean log ratio per letter, the total per square root of letters, and 1."""
        out = np.zeros((len(column), len(least), 3))
        out[:, :, 2] = 1
        for block in words(column):
            event, context, text = _events(block, ORDER)
            ratio = np.zeros(len(event))
            found, at = self.events.find(event)
            ratio[found] = self.event_ratio[at]
            unknown = np.ones(len(event), bool)
            unknown[found] = False
            unknown = np.flatnonzero(unknown)
            found, at = self.contexts.find(context[unknown])
            ratio[unknown[found]] = self.context_ratio[at]
            texts = len(block.first) - 1
            letters = np.maximum(np.bincount(text, minlength=texts), 1)
            for i, x in enumerate(least):
                total = np.bincount(text, np.where(np.abs(ratio) >= x, ratio, 0), texts)
                out[block.row:block.row + texts, i, 0] = total / letters * 100
                out[block.row:block.row + texts, i, 1] = total / np.sqrt(letters)
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        return _probability(self.features(column, (self.least,))[:, 0], self.weights)


def _ratios(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log ratios of the classes' Kneser-Ney probabilities, for counted letters and for others in each context."""
    keys = ["event", "context", "short_event", "short_context"]
    table = counts.groupBy(*keys).agg(*[F.sum(F.when(F.col("toxic") == c, F.col("seen")).otherwise(0)).alias(f"seen_{c}")
                                        for c in (0, 1)]).checkpoint()
    events = table.groupBy("short_event").agg(F.count("*").alias("into"))
    shorter = table.groupBy("short_context").agg(F.count("*").alias("into_any"))
    contexts = table.groupBy("context").agg(
        *[x for c in (0, 1) for x in (F.sum(f"seen_{c}").alias(f"total_{c}"),
                                      F.count_if(F.col(f"seen_{c}") > 0).alias(f"kinds_{c}"))])

    def rest(c: int) -> Column:
        total = F.col(f"total_{c}")
        return F.when(total > 0, DISCOUNT * F.col(f"kinds_{c}") / F.greatest(total, F.lit(1))).otherwise(1.0)
    contexts = contexts.withColumn("unseen", F.log(rest(1)) - F.log(rest(0)))
    shared = F.col("into") / F.col("into_any")
    logs = [F.log(F.greatest(F.col(f"seen_{c}") - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"total_{c}"), F.lit(1))
                  + rest(c) * shared) for c in (0, 1)]
    known = (table.join(contexts, "context").join(events, "short_event").join(shorter, "short_context")
             .select("event", (logs[1] - logs[0]).alias("ratio"), "unseen"))
    return known.checkpoint(), contexts.select("context", "unseen").checkpoint()


def _model(known: DataFrame, others: DataFrame, least: float) -> ToxicityModel:
    """Collect the ratios that count; smaller ones only where they keep a letter from passing for unseen."""
    telling = F.abs("unseen") >= least
    known = known.filter((F.abs("ratio") >= least) | telling).select("event", "ratio").toArrow()
    others = others.filter(telling).toArrow()
    return ToxicityModel(HashTable(known["event"].to_numpy().view(U64)), known["ratio"].to_numpy(),
                         HashTable(others["context"].to_numpy().view(U64)), others["unseen"].to_numpy(),
                         np.array([0.0, 1.0, 0.0]), least)


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def _balance(y: np.ndarray) -> np.ndarray:
    """Weights that give both classes the same total."""
    return np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, both classes weighted alike, with a light ridge."""
    share = _balance(y)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = _probability(x, weights)
        slope = x.T @ (share * (y - p)) - 0.1 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def _unseen_loss(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> float:
    """Log loss of every fold under the curve fitted on the others, both classes weighted alike."""
    p = np.zeros(len(y))
    for k in range(FOLDS):
        p[fold == k] = _probability(x[fold == k], _fit_curve(x[fold != k], y[fold != k]))
    return float(-(_balance(y) * np.log(np.where(y == 1, p, 1 - p))).mean())


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None,
                 most_labelled: int = 8_000) -> ToxicityModel | None:
    """Fit on labelled texts of ``docs`` (doc_id, text); ``labels`` has doc_id and toxic.

    At most ``most_labelled`` texts of each class are used, chosen by a hash of
    their id.  A third of them fits the curve, the rest the models.  Rows with
    a null label or id, or labelled both ways, are not used.  Returns None when
    a class has no labelled text.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.filter("doc_id is not null and toxic is not null")
    known = known.filter(learn) if learn is not None else known
    known = (known.groupBy("doc_id").agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").alias("most"))
             .filter("toxic = most").withColumn("draw", F.xxhash64("doc_id", F.lit("draw"))))
    parts = [known.filter(F.col("toxic") == c).orderBy("draw", "doc_id").limit(most_labelled) for c in (0, 1)]
    chosen = parts[0].unionByName(parts[1]).select("doc_id", "toxic", (F.pmod("draw", F.lit(3)) == 0).alias("curve"),
                                                   F.pmod(F.xxhash64("draw"), F.lit(FOLDS)).alias("fold"))
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("text", "toxic", "curve", "fold"))
    counts = (texts.filter("not curve").select("text", "toxic")
              .mapInArrow(_count_events, "event long, context long, short_event long, short_context long, "
                                         "toxic long, seen long"))
    if chosen.select("toxic").distinct().count() < 2:
        return None
    known, others = _ratios(counts)
    shared = docs.sparkSession.sparkContext.broadcast(_model(known, others, LEAST_RATIOS[0]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = shared.value.features(batch.column("text"), LEAST_RATIOS)
            yield pa.RecordBatch.from_arrays([pa.array(list(x.reshape(len(x), -1)), pa.list_(pa.float64())),
                                              batch.column("toxic"), batch.column("fold")], ["x", "toxic", "fold"])
    curve = (texts.filter("curve").select("text", "toxic", "fold")
             .mapInArrow(describe, "x array<double>, toxic int, fold long").toArrow())
    y, fold = curve["toxic"].to_numpy().astype(float), curve["fold"].to_numpy()
    if len(np.unique(y)) < 2:
        return _model(known, others, LEAST_RATIOS[0])
    x = np.array(curve["x"].to_pylist()).reshape(len(y), len(LEAST_RATIOS), 3)
    best = int(np.argmin([_unseen_loss(x[:, i], y, fold) for i in range(len(LEAST_RATIOS))]))
    model = _model(known, others, LEAST_RATIOS[best])
    model.weights = _fit_curve(x[:, best], y)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row of ``docs``.

    Null and empty texts are scored like a text that says nothing either way.
    Without a model every text scores 0.
    """
    docs = docs.drop("toxicity")
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(column))],
                                             [*batch.schema.names, "toxicity"])
    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled two thirds of ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = fit_toxicity(docs, labels, ~held_out)
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
