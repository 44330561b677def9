import random
from collections import Counter

import pytest

from corpus_pipeline import drop_contaminated, drop_toxic, keep_one_of_similar

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "su") for b in ("ran", "vel", "dit", "mon", "pas", "gul")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture
def folder(spark, tmp_path):
    # Made up: the insult and the benchmark item exist only in this test.
    docs = [(i, prose(i, 40) + (" zzgrumpf" if i % 2 else "")) for i in range(200)]
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(999, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), spark.createDataFrame(docs, "doc_id long, text string")


def test_one_row_of_each_group_stays(spark):
    text = prose(1, 60)
    near = text + " end"
    rows = [(1, text, 5), (1, text, 5), (None, text, 6), (1, prose(2, 60), 7), (3, near, 8), (4, "", 9), (4, "", 9), (None, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = keep_one_of_similar(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter(rows[i] for i in (0, 3, 5, 6, 7))


def test_empty_table_has_no_near_duplicates(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert keep_one_of_similar(spark, docs, "").count() == 0


def test_toxic_documents_go(spark, folder):
    path, docs = folder
    left = {r.doc_id % 2 for r in drop_toxic(spark, docs, path).collect()}
    assert left == {0}


def test_documents_with_benchmark_passages_go(spark, folder):
    path, _ = folder
    rows = [(1, f"{prose(5, 20)} {prose(999, 40)}"), (2, prose(6, 50)), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in drop_contaminated(spark, docs, path).collect()} == {2, 3}
