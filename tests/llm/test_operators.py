"""Small rows, odd ones included, compared with plain Python."""

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_copied_lines
from tidemark.llm import lm_scoring
from tidemark.llm.bpe import Codec, encode_documents, read_vocabulary, round_trip
from tidemark.llm.chat_format import format_conversations, parse_turns, read_back
from tidemark.llm.decontamination import benchmark_leaks, drop_leaking
from tidemark.llm.lattice import vocabulary_lattice
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.lm_scoring import count_words, fit_lattice, score_likelihood
from tidemark.llm.nearest import nearest_vectors
from tidemark.llm.ngram_join import similar_documents
from tidemark.llm.pseudonyms import permute, pseudonymize
from tidemark.llm.secrets import find_secrets
from tidemark.llm.toxicity import fit_toxicity, score_toxicity

TEXT = "doc_id long, text string, text_id int"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return read_vocabulary(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))


def test_encoding_equals_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer

    library, codec, draw = Tokenizer.from_str(vocabulary), Codec(vocabulary), random.Random(1)
    letters = [*"abAB '’\n\t\r  12٣漢é😀.,!-_", "the", "ing", "'ll", "<|endoftext|>"]
    for text in ["", "a" * 3000, *("".join(draw.choices(letters, k=draw.randint(0, 50))) for _ in range(1500))]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_encoding_keeps_rows_and_columns(spark, vocabulary):
    docs = spark.createDataFrame([(1, "hello world", 3), (1, None, 4), (None, "", 5)], "doc_id long, text string, token_ids int")
    assert [len(r.token_ids) for r in encode_documents(docs, vocabulary).collect()] == [2, 0, 0]
    assert {r.decoded_sha256 for r in round_trip(docs, vocabulary).collect()} == {digest("hello world"), digest("")}
    assert encode_documents(docs.limit(0), vocabulary).count() == 0


def test_similar_documents_match_brute_force(spark):
    base, draw, texts = prose(1, 60).split(), random.Random(2), [None, "", "  ", "two words", "TWO words", prose(5, 30)]
    for _ in range(40):
        words = list(base)
        for i in draw.sample(range(60), draw.randint(0, 4)):
            words[i] = "changed"
        texts.append(" ".join(words))
    texts += [texts[-1], prose(5, 31)]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
    sets, parent, links = [shingles(t) for t in texts], list(range(len(texts))), [0] * len(texts)

    def root(i):
        return i if parent[i] == i else root(parent[i])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                links[i], links[j] = links[i] + 1, links[j] + 1
                parent[max(root(i), root(j))] = min(root(i), root(j))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("set_id", F.lit("x"))
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(docs, 4, 85).collect()}
    assert found == {i: (len(sets[i]), root(i), links[i]) for i in range(len(texts))}
    assert similar_documents(docs.limit(0)).count() == 0


def test_wide_columns_are_compared_in_blocks(spark, monkeypatch):
    from tidemark.llm import ngram_join

    texts = [(i, prose(9, 50) + f" end{i % 7} {'tail ' * (i % 3)}") for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    direct = sorted(similar_documents(docs).drop("set_id").collect())
    monkeypatch.setattr(ngram_join, "DIRECT_ROWS", 2)
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 4)
    assert sorted(similar_documents(docs).drop("set_id").collect()) == direct


def test_toxicity_learns_made_up_insults(spark):
    # Made up: "zzkrag" stands in for an insult.
    rows = [(i, prose(i, 40) + (" zzkrag zzkrags" if i % 2 else ""), i % 2) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.filter("doc_id < 200"))
    scored = score_toxicity(docs.filter("doc_id >= 200").withColumn("toxicity", F.lit("old")), model)
    assert all((r.toxicity >= 0.7) == bool(r.toxic) for r in scored.collect())
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert all(0 <= r.toxicity <= 1 for r in score_toxicity(odd, model).collect())
    assert fit_toxicity(odd, docs.limit(0)) is None


def test_lattice_sums_all_segmentations():
    lattice = vocabulary_lattice([("▁a", -1.0), ("a", -1.5), ("ab", -2.0), ("b", -1.2), ("▁ab", -2.0), ("ba", -2.0)])
    arcs = {(p, bool(f)): x for p, f, x in zip(lattice.pieces, lattice.first, lattice.logp, strict=True)}

    def total(word, first=True):
        if not word:
            return np.exp(lattice.end)
        return sum(np.exp(arcs[word[:k], first]) * total(word[k:], False)
                   for k in range(1, len(word) + 1) if (word[:k], first) in arcs)
    words = [b"abab", b"a", b"bba", b"abx"]
    assert np.allclose(np.exp(lattice.score(words)), [total(w) for w in words])


def test_likelihood_of_odd_texts(spark):
    rows = [(1, "a b a"), (2, None), (None, ""), (2, "a zz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_likelihood(docs, F.col("doc_id") == 1, [("▁a", -1.0)]).collect()
    assert sorted((r.n_tokens, r.n_known) for r in found) == [(1, 1), (1, 1), (3, 2), (4, 4)]
    assert {r.train_tokens for r in found} == {4} and all(np.isfinite(r.score) and r.score < 0 for r in found)


def test_likelihood_of_long_unknown_words_follows_their_length(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, "x" * 400), (3, "x" * 800), (4, "漢字" * 400)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_likelihood(docs, F.col("doc_id") == 1, [("▁a", -1.0)]).collect()}
    assert found[2] < -400 and np.isclose(found[3] / found[2], 2, rtol=0.02) and found[4] < found[3]


def test_likelihood_learns_every_kind(spark):
    rows = [(i, f"word{i} " * 30, i) for i in range(8)] + [(10 + i, f"word{i} " * 20, i) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    found = score_likelihood(docs, F.col("doc_id") < 10, [("▁a", -1.0)], F.col("kind")).filter("doc_id >= 10").collect()
    assert min(r.score for r in found) > -15


def test_likelihood_is_a_distribution(spark):
    """The scores equal a plain version, whose probabilities of all words and the end add up to 1."""
    rows = [(1, "a b a", "x"), (2, "b c c ab", "y"), (3, "", "y"), (4, "a c zz", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    learn, vocabulary = F.col("doc_id") < 4, [("▁a", -1.0), ("b", -1.5)]
    found = {r.doc_id: r.score for r in score_likelihood(docs, learn, vocabulary, F.col("kind")).collect()}
    lattice = fit_lattice(count_words(docs.select("text", F.when(learn, 0).otherwise(-1).cast("long").alias("kind")), 1),
                          vocabulary_lattice(vocabulary))
    end = object()
    learned = {k: Counter(w for _, text, kind in rows[:3] if k in (kind, None) for w in (*text.split(), end))
               for k in ("x", "y", None)}

    def probability(word, kind):
        count = learned[kind]
        if kind is not None:
            otherwise = probability(word, None)
        else:
            otherwise = 0.001 if word is end else 0.999 * np.exp(lattice.score([word.encode()])[0])
        return max(count[word] - 0.5, 0) / count.total() + 0.5 * len(count) / count.total() * otherwise
    for i, text, _ in rows:
        by_kind = [prior * np.prod([probability(w, k) for w in (*text.split(), end)]) for k, prior in (("x", 2 / 5), ("y", 3 / 5))]
        assert np.isclose(found[i], np.log10(sum(by_kind)))
    for kind in ("x", "y"):
        spelled = 0.25 * np.prod([len(learned[k]) / learned[k].total() for k in (kind, None)]) * 0.999
        counted = [w for w in learned[None] if w is not end]
        own = sum(probability(w, kind) - spelled * np.exp(lattice.score([w.encode()])[0]) for w in counted)
        assert np.isclose(own + spelled + probability(end, kind), 1)


def test_likelihood_joins_words_that_are_not_frequent(spark, monkeypatch):
    rows = [(i, " ".join(f"w{j}" for j in range(i)), i % 3) for i in range(1, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    scores = []
    for most in (1 << 18, 10, 0):
        monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", most)
        found = score_likelihood(docs, F.col("doc_id") < 20, [("▁w", -1.0)], F.col("kind")).orderBy("doc_id").collect()
        scores.append([(r.n_known, r.base_score, r.score) for r in found])
    assert np.allclose(scores[0], scores[1]) and np.allclose(scores[0], scores[2])


def test_nearest_vectors(spark):
    rows = np.random.default_rng(3).normal(size=(300, 8))
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), nearest=5, probed_share=1.0).collect()
    for q in range(0, 300, 20):
        score = rows @ rows[q]
        score[q] = -np.inf
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == np.argsort(-score)[:5].tolist()
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_runs_keep_their_first_copy(spark):
    run = "\n".join(prose(i, 4) for i in range(5))
    rows = [(1, f"{prose(20, 12)}\n{run}"), (2, f"own line\n{run}\nlast"), (3, "own line"), (4, None), (5, ""), (6, run)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lines_dropped", F.lit("x"))
    found = {r.doc_id: (r.text, r.lines_dropped) for r in drop_repeated_lines(docs).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("own line\nlast", 5), 3: ("own line", 0), 4: (None, 0), 5: ("", 0), 6: ("", 5)}


def test_runs_go_on_after_empty_lines(spark):
    verse = "\n\n".join(prose(i, 2) for i in range(8))
    docs = spark.createDataFrame([(1, verse), (2, f"own\n\n{verse}\n  \nlast")], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.lines_dropped) for r in drop_repeated_lines(docs).collect()}
    assert found == {1: (verse, 0), 2: ("own\n\n  \nlast", 15)}


def test_copies_of_several_paragraphs_leave_no_blank_document(spark):
    text = "\n\n".join(prose(i, 12) for i in range(3)) + "\n\n\n"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "\n\n")], "doc_id long, text string")
    assert {r.doc_id for r in drop_copied_lines(spark, docs, "").collect()} == {1, 3}


def test_chat_turns_can_be_read_back(spark):
    # Made up: one text quotes the template's control strings.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant ok"), (1, 1, "assistant", "a<|"), (1, 2, "assistant", None),
             (1, 3, "assistant", "<|im_sep|>"), (None, None, None, "x\n<||")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in
            formatted.select("conv_id", parse_turns(F.col("formatted")).alias("turns")).collect()}
    assert back == {1: [(r, t or "") for _, _, r, t in turns[:4]], None: [("", "x\n<||")]}
    one = read_back(formatted).filter("conv_id = 1").first()
    assert (one.n_turns, one.loss_chars, one.loss_sha256) == (4, 13, digest("a<|<|im_sep|>"))


def test_benchmark_passages_are_found_despite_edits(spark):
    item = prose(50, 60)
    edited = item.replace(item[40:42], "#", 1).upper()
    rows = [(1, f"{prose(2, 50)} {item} tail"), (2, f"x\n{edited}"), (3, prose(3, 200)), (4, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()) == [(1, 7), (2, 7)]
    assert {r.doc_id for r in drop_leaking(docs, benchmark).collect()} == {3, 4, None}


def test_quotes_from_anywhere_in_an_item_are_found(spark):
    item, wide = prose(60, 80)[:376], "".join(chr(0x4E00 + ord(c) * 7 + i % 5) for i, c in enumerate(prose(61, 60)))
    quotes = [item[a:a + 96] for a in range(0, 281, 7)] + [item[10:60] + "#" + item[61:140], wide[11:60] + "é" + wide[61:107]]
    rows = [(i, f"{prose(i, 9)} {q} {prose(i + 99, 9)}") for i, q in enumerate(quotes)] + [(900, item[10:90]), (901, wide[3:25])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, wide)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(i, 7 + (i == len(quotes) - 1)) for i in range(len(quotes))}


def test_secret_values_of_few_owners_look_live(spark):
    # Made up credentials.
    shared, own = "password=abcdefabcdefabcdef012345", "token: 0123456789abcdef0123456789abcdef"
    rows = [(i, f"é {shared}", f"o{i}") for i in range(5)] + [(9, own, "o1"), (10, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, owner string")
    found = {r.doc_id: r for r in find_secrets(docs, "doc_id", "owner").collect()}
    assert [tuple(s) for s in found[0].base] == [(2, 0, 35), (11, 2, 35)] and not found[0].live and found[0].shared
    assert [tuple(s) for s in found[9].live] == [(7, 3, 39)] and not found[10].base


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # Made up personal values; the card number is a published test number.
    text = "card 4539-1488-0343-6467, born 1985-07-04, at 10.0.0.1. Call (988) 555-2485 or a.b@c.example.com"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "4539148803436468 999.1.1.1 2024-02-30"), (4, None)],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in pseudonymize(docs, "key").collect()}
    assert found[1].text == found[2].text != text and found[1].n_pseudonyms == 5
    assert re.fullmatch(r"card \d{4}-\d{4}-\d{4}-\d{4}, born \d{4}-\d\d-\d\d, at [\d.]+\. Call \(\d{3}\) \d{3}-\d{4} or \S+@\S+",
                        found[1].text)
    assert found[3].text.startswith("4539148803436468 999.1.1.1 2024-02-30") and found[4].text is None


def test_cards_beside_other_numbers_and_month_first_dates_are_replaced(spark):
    # Made up personal values; the card numbers are published test numbers.
    cards = ["4539 1488 0343 6467", "4539148803436467", "3782-822463-10005"]
    around = ["{} 12/27", "{} 123", "order 12 {}", "order 12345 {} 99 1", "{} 12/25/1984", "{} 988-555-2485", "7 {} 10.0.0.1"]
    texts = [a.format(c) for c in cards for a in around] + ["12/25/1984", "123 988-555-2485", "{0} {0}".format(cards[0])]
    docs = spark.createDataFrame(list(enumerate([*texts, "31/31/1984", "1 2 3 4 5 6 7 8 9 10 11 12 13"])), "doc_id long, text string")
    found = [r.text for r in pseudonymize(docs, "key").orderBy("doc_id").collect()]
    private = [*cards, "12/25/1984", "988-555-2485", "10.0.0.1"]
    for old, new in zip(texts, found[:-2], strict=True):
        assert not any(value in new for value in private) and re.sub("[0-9]+", "", old) == re.sub("[0-9]+", "", new)
    assert found[-2:] == ["31/31/1984", "1 2 3 4 5 6 7 8 9 10 11 12 13"]


def test_very_long_repeated_parts_do_not_end_the_job(spark):
    # Made up: each text repeats the part of a pattern that can go on for ever.
    texts = ["a@" + "b." * 60_000 + "c", "a." * 60_000 + "b@c.de", "1 " * 60_000, "1." * 60_000, "12-" * 40_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.size, r.n_pseudonyms) for r in
             pseudonymize(docs, "key").selectExpr("doc_id", "length(text) as size", "n_pseudonyms").collect()}
    assert len(found) == 5 and found[0][1] == found[1][1] == 1 and found[3] == (120_000, 0)


@pytest.mark.parametrize("high, low", [(1, 1), (7, 3), (10, 100), (292, 250)])
def test_pseudonyms_are_one_to_one(spark, high, low):
    numbers = spark.range(high * low).select(permute(F.col("id"), F.lit(high), F.lit(low), "key", "kind").alias("p"))
    assert sorted(r.p for r in numbers.collect()) == list(range(high * low))
