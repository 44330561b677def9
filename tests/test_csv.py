"""CSV records with quoted line breaks, found by many tasks in one file."""

import csv
import io
import random

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.sources.csv import load_csv
from tidemark.specs import TableSpec

COLUMNS = ["id", "title", "message"]
NOTES = TableSpec(name="notes", schema=StructType([StructField(c, StringType()) for c in COLUMNS]), key=("id",))


@pytest.fixture
def small_splits(spark):
    """Files are divided every few hundred bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "300b", "spark.sql.files.openCostInBytes": "1b"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def write(path, rows, end):
    """Text quoted, inner quotes doubled, missing values as empty fields."""
    with open(path, "wb") as file:
        file.write(("﻿id,title,message" + end).encode())
        for row in rows:
            file.write((",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) + end).encode())


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_is_read_by_many_tasks_with_the_same_rows(spark, tmp_path, small_splits, end):
    draw = random.Random(1)
    letters = ["a", "é", '"', ",", "\n", "\r\n", "\n\n", " ", "x" * 40, "\r"]
    rows = [(str(i), draw.choice([None, "", "t"]), "".join(draw.choices(letters, k=draw.randint(0, 12)))) for i in range(300)]
    # A field longer than several parts of the file, holding lines that look like records.
    rows[150] = ("150", None, '\n"1","2","3"' * 120)
    write(tmp_path / "notes.csv", rows, end)
    text = (tmp_path / "notes.csv").read_bytes().decode("utf-8-sig")
    assert [r[2] for r in csv.reader(io.StringIO(text, newline=""))][1:] == [r[2] for r in rows]
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    typed, bad, violations = load_csv(spark, str(tmp_path / "notes.csv"), NOTES)
    assert sorted(map(tuple, typed.collect()), key=lambda r: int(r[0])) == rows
    assert bad.count() == violations.count() == 0


def test_rows_with_a_wrong_field_count_are_set_aside(spark, tmp_path, small_splits):
    lines = ["id,title,message", "1,a,b", "2,a", '3,"x\ny",b,c', "", "4,,", '5,"",z']
    (tmp_path / "notes.csv").write_text("\n".join(lines))
    typed, bad, _ = load_csv(spark, str(tmp_path), NOTES)
    assert sorted(map(tuple, typed.collect())) == [("1", "a", "b"), ("4", None, None), ("5", "", "z")]
    assert sorted(r[0] for r in bad.collect()) == ["2,a", '3,"x\ny",b,c']


def test_a_file_with_only_a_header_has_no_rows(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("id,title,message\r\n")
    assert load_csv(spark, str(tmp_path), NOTES)[0].count() == 0
