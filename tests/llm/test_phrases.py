import random
import re
from collections import Counter

import pytest

from tidemark.llm import phrases
from tidemark.llm.phrases import collocations, frequent_phrases


def count_all(rows):
    """Every phrase of one to four words per language, counted in plain Python."""
    counts = {}
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                found.update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts


def best_phrases(rows, least, top):
    out = []
    for lang, counts in count_all(rows).items():
        frequent, ranked = {p: a for p, a in counts.items() if a >= least and " " in p}, []
        for phrase, a in frequent.items():
            if any(f" {phrase} " in f" {longer} " and longer != phrase and 100 * f >= 80 * a for longer, f in frequent.items()):
                continue
            words = phrase.split(" ")
            parts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (left, right) = min((2000000 * a // sum(p), k, p) for k, p in enumerate(parts))
            ranked.append((-score, -a, phrase.encode(), left, right))
        n = sum(a for p, a in counts.items() if " " not in p)
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "é", "É", "x y", "a-b", *(f"w{i}" for i in range(30))]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "! "]
    texts = ["".join(draw.choice(words) + draw.choice(ends) + ("New  York City " if draw.random() < 0.1 else "")
                     for _ in range(draw.randint(0, 60))) for _ in range(400)]
    langs = ["en", "en", "de", None]
    return [(t, draw.choice(langs)) for t in texts] + [(None, "en"), ("", None), (" .. ", "fr"), ("one two", "fr")] + [
        ("same words again and again", "de")] * 40


@pytest.mark.parametrize("share", [0.0, 0.3])
def test_collocations_match_brute_force(spark, monkeypatch, rows, share):
    """Also without any sample, where every phrase is found by going on from the border."""
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 3000)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, phrase string").repartition(3)
    found = collocations(docs, least=5, top=25, sample_share=share)
    assert sorted(map(tuple, found.collect())) == best_phrases(rows, 5, 25)


def test_a_crowded_bitmap_changes_no_count(spark, monkeypatch, rows):
    monkeypatch.setattr(phrases.Bitmap.of.__func__, "__defaults__", (15,))
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = {(r.lang, r.phrase): r.a for r in frequent_phrases(docs, 5).filter("words > 0").collect()}
    assert found == {(lang, p): a for lang, counts in count_all(rows).items() for p, a in counts.items() if a >= 5}


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
