"""Loads of files without row ids and with broken lines."""

from __future__ import annotations

from oratio.functions.dates import parse_written_date
from oratio.operators.keys import assign_dense_ids
from oratio.plans import load, reports
from oratio.session import work_dir

HEADER = "Date,Speaker_name,Speaker_party_name,Text,anger,disgust,fear,joy,sadness"


def test_load_without_row_ids_accounts_for_every_line(spark, tmp_path):
    lines = [
        HEADER,
        "2020-01-02,Ada,Red,one,2,0,0,0,0",
        "2020-01-03,Bo,Blue,two,1,0,0,0,0",
        "2020-01-03,Bo,Blue,too long,1,0,0,0,0,9",
        "2020-01-03,Bo",
    ]
    (tmp_path / "corpus.csv").write_text("\n".join(lines) + "\n")
    result = load.load_raw(spark, str(tmp_path), work_dir(spark, "no-row-ids"), verify=True)
    wh = result.tables(spark)
    counts = result.summary.first()
    assert (counts["input_rows"], counts["inserted"], counts["skipped"]) == (4, 2, 2)
    assert [r.reject_reason for r in result.rejects.collect()] == ["malformed_line"] * 2
    speeches = wh["speech"].collect()
    assert len({s.id for s in speeches}) == 2 and all(s.id is not None and s.id == s.nrc_encoding for s in speeches)
    assert reports.total_speeches(wh).first()[0] == 2
    assert [r[0] for r in reports.rank_speakers(wh, "anger", highest=True).collect()] == ["Ada", "Bo"]


def test_dense_ids_ignore_shuffle_partitions(spark):
    names = spark.range(50).selectExpr("concat('n', id) AS name")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append({r["name"]: r["id"] for r in assign_dense_ids(names, ["name"]).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and sorted(found[0].values()) == list(range(1, 51))


def test_date_before_a_line_break_is_malformed(spark):
    dates = spark.createDataFrame([("2020-01-02\n",), ("2020-01-02",)], "d string")
    assert [r[0] is None for r in dates.select(parse_written_date("d")).collect()] == [True, False]
