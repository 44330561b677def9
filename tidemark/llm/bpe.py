"""Exact byte-pair encoding by dynamic programming over a word's prefixes.

Every prefix of a word has exactly one encoding, so one last token.  The
tokens that end at a position come from an automaton over the vocabulary,
longest first; one of them is the last token if it can follow the last token
of the prefix before it, that is, if merging the two tokens' text from scratch
leaves the boundary between them.  Following the last tokens back from the end
gives the ids, in time that grows with the word's length, not its square.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import types
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_WORDS = 200_000
KEPT_PAIRS = 1_000_000
PAIR = 20


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a tokenizer file, as JSON text."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for token, i in ids.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.parts = [(i, i) for i in range(size)]
        self.joined: dict[int, int] = {}
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            whole = ids[left + right]
            self.parts[whole] = ids[left], ids[right]
            self.joined.setdefault(ids[left] << PAIR | ids[right], whole)
        self.automaton = ahocorasick.Automaton()
        for i in ids.values():
            self.automaton.add_word(self.bytes[i].decode("latin-1"), (len(self.bytes[i]), i))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}

    def follows(self, left: int, right: int) -> bool:
        """Whether encoding the text of both tokens together gives just these two.

        Undoes the merges around the boundary from the latest to the earliest.
        A pair that stands at the boundary and merges earlier than the merge
        undone last would have crossed it.
        """
        a, b, limit, fits = left, right, len(self.parts), True
        while True:
            whole = self.joined.get(a << PAIR | b)
            if whole is not None and whole < limit:
                fits = False
                break
            inner_a, inner_b = self.parts[a][1], self.parts[b][0]
            if inner_a == a and inner_b == b:
                break
            if inner_b == b or (inner_a != a and a > b):
                a, limit = inner_a, a
            else:
                b, limit = inner_b, b + 1
        if len(self.fits) >= KEPT_PAIRS:
            self.fits.clear()
        self.fits[left << PAIR | right] = fits
        return fits

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one word, given as a text of bytes."""
        last = [-1] * (len(word) + 1)
        fits = self.fits
        for end, (size, token) in self.automaton.iter(word):
            end += 1
            if last[end] >= 0:
                continue
            if end > size:
                before = last[end - size]
                fit = fits.get(before << PAIR | token)
                if not (self.follows(before, token) if fit is None else fit):
                    continue
            last[end] = token
        out, end = [], len(word)
        while end:
            out.append(last[end])
            end -= len(self.bytes[last[end]])
        return tuple(reversed(out))


class Codec(dict):
    """Encodes and decodes whole texts; the words met most recently are remembered."""

    def __init__(self, source: str) -> None:
        super().__init__()
        self.older: dict[str, tuple[int, ...]] = {}
        self.vocabulary = Vocabulary(source)
        special = sorted(self.vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.older.get(word) or self.vocabulary.encode_word(word.encode().decode("latin-1"))
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text; special tokens written in it keep their own id."""
        if self.special is None or not self.special.search(text):
            return list(chain.from_iterable(map(self.__getitem__, WORDS.findall(text))))
        ids: list[int] = []
        for i, part in enumerate(self.special.split(text)):
            if i % 2:
                ids.append(self.vocabulary.special[part])
            else:
                ids.extend(chain.from_iterable(map(self.__getitem__, WORDS.findall(part))))
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.vocabulary.bytes.__getitem__, ids)).decode("utf-8", "replace")


def worker_codec(source: str) -> Codec:
    """The codec of this Python worker, kept from one task to the next."""
    kept = sys.modules.setdefault("tidemark_worker_codecs", types.ModuleType("tidemark_worker_codecs")).__dict__
    name = hashlib.sha256(source.encode()).hexdigest()
    if name not in kept:
        kept[name] = Codec(source)
    return kept[name]


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``token_ids`` (array of int) to ``docs``; ``vocabulary`` is a tokenizer file's text.

    Null and empty texts have no tokens.  Every other column stays, except an
    earlier ``token_ids``, which is replaced.
    """
    source = docs.sparkSession.sparkContext.broadcast(vocabulary)
    docs = docs.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(source.value)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [codec.encode(text or "") for text in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.list_(pa.int32()))],
                                                 [*part.schema.names, "token_ids"])
    schema = StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType()))])
    return docs.mapInArrow(encode, schema)


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text, decode the ids and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by commas) and
    decoded_sha256 (the decoded text).  Null texts count as empty; each row
    keeps its own result, also where a doc_id is null or repeated.
    """
    source = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(source.value)
        names = [str(i) for i in range(len(codec.vocabulary.bytes))]
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column("text"):
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                encoded.append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()),
                                              pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of all documents.

    ``tokenizer`` is the path of a byte-level BPE file; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary(path))
