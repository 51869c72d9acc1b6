"""One CSV file read by many tasks gives the rows that one task reads. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from oratio.schema import EMOTIONS
from oratio.sources.csv import read_csv_corpus, read_large_csv_corpus

HEADER = ["row_id", "Date", "Speaker_name", "Speaker_party_name", '"Text"', *EMOTIONS]


def _quoted(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


@pytest.fixture(scope="module")
def file(tmp_path_factory):
    draw = random.Random(8)
    parts = ["said", ",", "\n", "\n\n", '"', '""', "\\", " ", "\r\n", "Ő", "“", "x" * 50]
    records = [",".join(HEADER)]
    for i in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(40)))
        fields = [str(i), "2020-01-01", _quoted("Doe, Ada"), draw.choice(["Red", "", '""', '"NA"']), _quoted(text), *"12345"]
        records.append(",".join(fields[: draw.choice([10] * 30 + [7, 5])] + ["surplus"] * (draw.random() < 0.02)))
    records.insert(900, ",".join(['900000,2020-01-01,A,B', _quoted("long\n" * 30_000), *"12345"]))
    path = tmp_path_factory.mktemp("large") / "corpus.csv"
    path.write_bytes(("\n".join([*records[:50], "", *records[50:]]) + "\n").encode())
    return str(path)


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


@pytest.mark.parametrize("part_bytes", [2_000, 40_000, 100_000_000])
def test_rows_are_those_of_one_task(spark, file, part_bytes):
    expected = _rows(read_csv_corpus(spark, file))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        if part_bytes == 2_000:
            assert spark.read.text(file).rdd.getNumPartitions() > 100
        found = read_large_csv_corpus(spark, file)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.set("spark.sql.files.openCostInBytes", cost)
    assert _rows(found) == expected and len(expected) == 3001
    assert "spark.sql.files.minPartitionNum" not in dict(spark.conf.getAll)


def test_windows_line_ends_and_several_files(spark, tmp_path):
    for n in range(3):
        lines = [",".join(HEADER), f'{n},2020-01-01,A,B,"one\ntwo",1,2,3,4,5', "", f"{n + 10},2020-01-01,A,B,short"]
        (tmp_path / f"{n}.csv").write_bytes("\r\n".join(lines).encode())
    found = read_large_csv_corpus(spark, str(tmp_path)).collect()
    assert sorted((r.row_id, r.Text, r._corrupt_record is None) for r in found) == [(0, "one\ntwo", True), (1, "one\ntwo", True), (2, "one\ntwo", True)] + [(n, "short", False) for n in (10, 11, 12)]


def test_another_header_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(HEADER) + "\n1,2020-01-01,A,B,t,1,2,3,4,5\n")
    (tmp_path / "b.csv").write_text(",".join(reversed(HEADER)) + "\n1,2,3,4,5,t,B,A,2020-01-01,1\n")
    with pytest.raises(Exception, match="unexpected header"):
        read_large_csv_corpus(spark, str(tmp_path)).collect()
