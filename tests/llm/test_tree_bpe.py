import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from tidemark.llm import tree_bpe
from tidemark.llm.bpe import WORDS
from tidemark.llm.tree_bpe import TreeCodec, decode_tokens, encode_texts, read_ranks, split_words

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_multi_50k.tiktoken"))


def test_encoding_equals_the_tiktoken_library(ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, draw = TreeCodec(ranks), random.Random(1)
    letters = [*"abAB '’\n\t\r\x85　\x00  12٣漢é😀.,!-_", "the", "ing", "'ll", "<|endoftext|>", "aaaa"]
    long = ["a" * 3001, "ab" * 999, " " * 500 + "x", "=-" * 700, "漢字" * 600, "".join(draw.choices("abcdefghij", k=9000))]
    for text in ["", *long, *("".join(draw.choices(letters, k=draw.randint(0, 50))) for _ in range(2000))]:
        ids = codec.encode(text)
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_fast_splitting_equals_the_pattern():
    plane = [chr(i) for i in range(0x10000) if not 0xD800 <= i < 0xE000]
    draw = random.Random(3)
    for text in ["".join(plane), " ".join(plane), "a".join(plane), "7".join(plane), "𝒜".join(plane[::9]), "", "it's 'd 'll'x  \n x"]:
        assert split_words(text) == WORDS.findall(text)
    for _ in range(2000):
        text = "".join(draw.choices([*" '\t\x85\u3000", "'re", "Ⅷ", "²", "é", "漢", "𐍈", "😀", *draw.choices(plane, k=9)], k=30))
        assert split_words(text) == WORDS.findall(text)


def test_forgotten_words_are_encoded_again(ranks, monkeypatch):
    monkeypatch.setattr(tree_bpe, "REMEMBERED", 2)
    codec, text = TreeCodec(ranks), "one thrice two onety thrice four one fivefold " * 3
    whole = [i for word in WORDS.findall(text) for i in codec.merge(word.encode())]
    assert codec.encode(text) == whole
    assert len(codec.words) <= 2 and len(codec.words.older) <= 2


def test_joining_is_associative(ranks):
    codec, draw = TreeCodec(ranks), random.Random(2)
    for _ in range(300):
        a, b, c = (codec.merge("".join(draw.choices("abcent h", k=draw.randint(1, 9))).encode()) for _ in range(3))
        whole = codec.merge(codec.decode(a + b + c))
        assert codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c)) == whole


def test_odd_rows_keep_their_columns(spark, ranks):
    docs = spark.createDataFrame([(1, "hello wörld", 3), (1, "hello wörld", 3), (2, None, 4), (None, "", None)],
                                 "doc_id long, text string, token_ids int").withColumnRenamed("doc_id", "decoded_id")
    coded = decode_tokens(encode_texts(docs, ranks), ranks)
    assert coded.columns == ["decoded_id", "text", "token_ids", "decoded"]
    assert sorted(hashlib.sha256(r.decoded).hexdigest() for r in coded.collect()) == sorted(
        hashlib.sha256(t.encode()).hexdigest() for t in ("hello wörld", "hello wörld", "", ""))
    assert encode_texts(docs.limit(0), ranks).count() == 0
    missing = spark.createDataFrame([(None,)], "token_ids array<int>")
    assert decode_tokens(missing, ranks).first().decoded == b""


def test_columns_of_ids_decode_to_their_bytes(spark, ranks):
    ids = [ranks[bytes([i])] for i in range(256)]
    rows = spark.createDataFrame([([i],) for i in ids] + [(ids,)], "token_ids array<bigint>")
    assert [bytes(r.decoded) for r in decode_tokens(rows, ranks).collect()] == [*(bytes([i]) for i in range(256)), bytes(range(256))]
    gap = TreeCodec({bytes([i]): 2 * i for i in range(256)})
    for unknown in (-1, 3, 511):
        with pytest.raises((ValueError, TypeError, IndexError)):
            tree_bpe._decoded(gap, pa.array([[unknown]]))
