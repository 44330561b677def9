"""Benchmark passages compared with a plain search that tries every passage everywhere."""

import random

import numpy as np

from tidemark.llm.decontamination import EDITS, PASSAGE, benchmark_leaks


def letters(draw: random.Random, n: int) -> str:
    return "".join(draw.choices("abcdefghij", k=n))


def holds_passage(item: str, text: str) -> bool:
    """Whether some passage of the item is within the allowed edits of any part of the text."""
    goal = np.frombuffer(text.encode(), np.uint8)
    steps = np.arange(len(goal) + 1)
    for start in range(max(len(item) - PASSAGE, 0) + 1):
        row = np.zeros(len(goal) + 1, int)
        for letter in item[start:start + PASSAGE].encode():
            new = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (goal != letter)))
            row = np.minimum.accumulate(new - steps) + steps
            if row.min() > EDITS:
                break
        else:
            return True
    return False


def test_the_same_passages_as_a_plain_search(spark):
    draw = random.Random(5)
    items = [letters(draw, n) for n in (60, 96, 130, 150)]
    texts = []
    for i in range(48):
        item = items[i % 4]
        begin = draw.randrange(max(len(item) - PASSAGE, 0) + 1)
        quote = list(item[begin:begin + PASSAGE + draw.randrange(8)])
        for _ in range(draw.randrange(3, 9)):
            at = draw.randrange(len(quote))
            quote[at:at + draw.randrange(2)] = draw.choice(["", "x", "y"])
        texts.append(letters(draw, 30) + "".join(quote) + letters(draw, 30))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(i, k) for i, text in enumerate(texts) for k, item in enumerate(items) if holds_passage(item, text)}
    assert 10 < len(found) < 48


def test_wording_shared_by_many_items_proves_nothing(spark):
    draw = random.Random(6)
    prompt = letters(draw, 68)
    items = [(i, prompt + letters(draw, 80)) for i in range(500)]
    texts = [(1, " ".join(prompt + letters(draw, 60) for _ in range(60))), (2, f"{letters(draw, 40)} {items[77][1]}")]
    found = benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(2, 77)]


def test_short_items_count_when_quoted_literally(spark):
    texts = [(1, "so: What  is the tallest peak?"), (2, "so: what is the smallest peak?"), (3, "a"), (4, None)]
    benchmark = [(1, "what is the tallest peak?"), (2, "a"), (3, None)]
    found = benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                            spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.matched_chars) for r in found] == [(1, 1, 25)]
