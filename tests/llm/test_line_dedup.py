import random
import re

import pytest

from tidemark.llm import line_dedup
from tidemark.llm.line_dedup import drop_repeated_lines

IDEOGRAPH = r"[一-鿿]"


def count_words(line):
    return max(len(re.findall(rf"{IDEOGRAPH}|[^\s一-鿿]+", line)), 1)


def without_repeats(rows, min_words):
    """Compare every run of lines with every earlier run of the same length."""
    texts = [(d, [x.strip(" ") for x in t.split("\n")]) for d, t in sorted(rows)]
    places, result = {}, {}
    for n, (_, lines) in enumerate(texts):
        full = [x for x in lines if x]
        for i in range(len(full)):
            for j in range(i + 1, len(full) + 1):
                places.setdefault(tuple(full[i:j]), []).append((n, i))
    for n, (doc, lines) in enumerate(texts):
        at = [i for i, x in enumerate(lines) if x]
        full, gone = [lines[i] for i in at], set()
        for i in range(len(full)):
            for j in range(i + 1, len(full) + 1):
                m, k = places[tuple(full[i:j])][0]
                if sum(map(count_words, full[i:j])) >= min_words and (m < n or k + j - i <= i):
                    gone.update(range(i, j))
        stay = [i for i in range(len(lines)) if not any(a <= i <= b for a, b in deleted_spans(sorted(gone), at))]
        result[doc] = "\n".join(lines[i] for i in stay)
    return result


def deleted_spans(gone, at):
    spans = []
    for x in gone:
        if spans and spans[-1][1] == x - 1:
            spans[-1][1] = x
        else:
            spans.append([x, x])
    return [(at[a], at[b]) for a, b in spans]


def deduplicated(spark, rows, min_words=10):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: r.text for r in drop_repeated_lines(docs, min_words).collect()}


@pytest.mark.parametrize(("min_words", "hot_share"), [(1, 0.001), (5, 0.05), (10, 1), (16, 0.05)])
def test_random_documents_match_brute_force(spark, monkeypatch, min_words, hot_share):
    monkeypatch.setattr(line_dedup, "HOT_SHARE", hot_share)
    draw = random.Random(min_words)
    lines = ["a b c d", "e f g", "h i j k", "l", "m n o p q r s t u v w", "", "x y", "一二三四五"]
    rows = [(i, "\n".join(draw.choices(lines[:draw.randint(2, len(lines))], k=draw.randint(0, 9)))) for i in range(60)]
    assert deduplicated(spark, rows, min_words) == without_repeats(rows, min_words)


def test_a_copy_goes_whole_though_its_beginning_stands_still_earlier(spark):
    a, b, c = "one two three four", "five six seven", "eight nine ten eleven"
    rows = [(1, f"{a}\n{b}"), (2, f"{a}\n{b}\n{c}"), (3, f"{a}\n{b}\n{c}")]
    assert deduplicated(spark, rows) == {1: rows[0][1], 2: rows[1][1], 3: ""}


def test_letters_count_where_words_are_not_spaced(spark):
    text = "\n".join(chr(0x4E00 + i) * 5 for i in range(3))
    assert deduplicated(spark, [(1, text), (2, text)]) == {1: text, 2: ""}


def test_empty_table_and_missing_values(spark):
    assert deduplicated(spark, []) == {}
    text = "a b c d e f g h i j k"
    assert deduplicated(spark, [(None, text), (1, None), (2, text)]) == {None: text, 1: None, 2: ""}


def test_a_line_in_every_document_is_found_everywhere(spark):
    line = "all rights reserved by the owner of this page and nobody else"
    rows = [(i, f"{line}\nown {i}") for i in range(500)]
    assert deduplicated(spark, rows) == {0: rows[0][1], **{i: f"own {i}" for i in range(1, 500)}}
