"""Byte-pair encoding of bytes as a reduction over a balanced tree, and back.

A word is encoded by encoding its halves and joining the results.  The tokens
around the seam may have to change, so a window there is merged from scratch.
A sequence of tokens is the encoding of its bytes exactly if every two
neighbours are: if merging the bytes of both from scratch gives these two.  So
the window grows, on each side, until its outer tokens pass this test with the
tokens beyond; those can no longer change.  Joining is associative, and a word
of any length takes a number of joins that grows with its length.  Decoding
concatenates the tokens' bytes up a tree of the same kind.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tidemark.llm.bpe import WORDS

REMEMBERED = 1 << 18
SHORT = 16
BRANCHES = 64


def _near_words() -> re.Pattern:
    """``WORDS`` for texts of code points below 65536, which the ``re`` module splits several times faster.

    It has no classes for letters and numbers, so they are listed as ranges.
    """
    plane = "".join(map(chr, range(0x10000)))
    letters, numbers, spaces = ("".join(f"{run[0]}-{run[-1]}" for run in regex.findall(rf"\p{{{kind}}}+", plane))
                                for kind in ("L", "N", "White_Space"))
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                      f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


NEAR_WORDS = _near_words()
FAR = re.compile("[\U00010000-\U0010ffff]")


def split_words(text: str) -> list[str]:
    """The pieces of a text that are encoded separately."""
    far = not text.isascii() and FAR.search(text)
    return (WORDS if far else NEAR_WORDS).findall(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids, from a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class _Words(dict):
    """The ids of each word as 32-bit integers in a row; the latest ``REMEMBERED`` words and as many before them stay."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]) -> None:
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or array("i", self.encode(word)).tobytes()
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class TreeCodec:
    """Encodes texts to token ids and decodes them to bytes.

    ``ranks`` must hold every single byte.  The results for short pieces,
    pairs of tokens and words are remembered, at least the latest ``REMEMBERED`` of each.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        # The same by position; a rank without a token has a 0, which cannot be joined to bytes.
        self.leaves = np.zeros(max(self.token) + 1, object)
        for rank, token in self.token.items():
            self.leaves[rank] = token
        self.pair = lru_cache(REMEMBERED)(self._pair)
        self.short = lru_cache(REMEMBERED)(self._halves)
        self.words = _Words(self._word)

    def merge(self, text: bytes) -> tuple[int, ...]:
        """Encode from scratch: merge the neighbours of lowest rank, the leftmost first."""
        size, ranks = len(text), self.ranks
        end = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        queue = [(ranks[text[i:i + 2]], i, i + 2) for i in range(size - 1) if text[i:i + 2] in ranks]
        heapq.heapify(queue)
        while queue:
            _, start, stop = heapq.heappop(queue)
            seam = end[start]
            if not seam or seam == size or end[seam] != stop:
                continue
            end[start], end[seam] = stop, 0
            if stop < size:
                before[stop] = start
                rank = ranks.get(text[start:end[stop]])
                if rank is not None:
                    heapq.heappush(queue, (rank, start, end[stop]))
            if start:
                rank = ranks.get(text[before[start]:stop])
                if rank is not None:
                    heapq.heappush(queue, (rank, before[start], stop))
        return tuple(ranks[text[i:stop]] for i, stop in enumerate(end) if stop)

    def _pair(self, left: int, right: int) -> tuple[int, ...]:
        return self.merge(self.token[left] + self.token[right])

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of the bytes of two encodings in a row."""
        seam = (left[-1], right[0])
        kept, taken, middle = len(left) - 1, 1, self.pair(*seam)
        if middle == seam:
            return left + right
        while True:
            left_stable = not kept or self.pair(left[kept - 1], middle[0]) == (left[kept - 1], middle[0])
            right_stable = taken == len(right) or self.pair(middle[-1], right[taken]) == (middle[-1], right[taken])
            if left_stable and right_stable:
                return left[:kept] + middle + right[taken:]
            if not left_stable:
                kept = max(2 * kept - len(left), 0)
            if not right_stable:
                taken = min(2 * taken, len(right))
            middle = self.merge(self.decode(left[kept:] + right[:taken]))

    def _halves(self, text: bytes) -> tuple[int, ...]:
        if len(text) == 1:
            return (self.ranks[text],)
        half = len(text) // 2
        encode = self.short if len(text) <= 2 * SHORT else self._halves
        return self.join(encode(text[:half]), encode(text[half:]))

    def _word(self, word: str) -> tuple[int, ...]:
        text = word.encode()
        whole = self.ranks.get(text)
        return self._halves(text) if whole is None else (whole,)

    def packed(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers in a row."""
        return b"".join(map(self.words.__getitem__, split_words(text)))

    def encode(self, text: str) -> list[int]:
        return array("i", self.packed(text)).tolist()

    def decode(self, ids: list[int] | tuple[int, ...]) -> bytes:
        return self.concatenate(list(map(self.token.__getitem__, ids)))

    def concatenate(self, parts: list[bytes]) -> bytes:
        while len(parts) > 1:
            parts = [b"".join(parts[i:i + BRANCHES]) for i in range(0, len(parts), BRANCHES)]
        return parts[0] if parts else b""


def _encoded(codec: TreeCodec, texts: pa.Array) -> pa.Array:
    packed = [codec.packed(text.as_py() or "") for text in texts]
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _decoded(codec: TreeCodec, lists: pa.Array) -> pa.Array:
    ids = lists.flatten().to_numpy()
    if (ids < 0).any():
        raise ValueError("negative token id")
    tokens = codec.leaves[ids].tolist()
    ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(), dtype=np.int64).tolist()
    return pa.array([codec.concatenate(tokens[start:end]) for start, end in zip([0, *ends], ends)], pa.binary())


def _with_column(docs: DataFrame, ranks: dict[bytes, int], source: str, name: str, kind, convert) -> DataFrame:
    """Add ``name``, made from the values of ``source`` by ``convert(codec, values)``."""
    # A worker keeps its copy of the broadcast from task to task, and the codec with what it remembers in it.
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})
    docs = docs.drop(name)

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        codec = held.get("codec") or held.setdefault("codec", TreeCodec(held["ranks"]))
        for batch in batches:
            at = batch.schema.get_field_index(source)
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, convert(codec, part.column(at))],
                                                 [*part.schema.names, name])
    return docs.mapInArrow(converted, StructType([*docs.schema.fields, StructField(name, kind)]))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``token_ids`` (array of int), the encoding of ``text``.

    Null and empty texts have no tokens.  Texts have no length limit.  Every
    row and every other column stays, repeated ones too, except an earlier
    ``token_ids``, which is replaced.
    """
    return _with_column(docs, ranks, "text", "token_ids", ArrayType(IntegerType()), _encoded)


def decode_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that ``token_ids`` stand for; none for null.

    Every row and every other column stays, except an earlier ``decoded``,
    which is replaced.
    """
    return _with_column(docs, ranks, "token_ids", "decoded", BinaryType(), _decoded)


def round_trip_digests(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by commas) and
    decoded_sha256.  ``ranks`` is the path of a rank file; by default
    ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    coded = decode_tokens(encode_texts(docs, vocabulary).drop("text"), vocabulary)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
