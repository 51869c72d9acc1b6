"""Reading the corpus from CSV files: binding by name, intact texts, failures before any write.

Speaker names, parties and texts below are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from oratio.operators.conform import MissingColumnsError
from oratio.plans import load
from oratio.session import work_dir
from oratio.sources.csv import CorpusNotFoundError, EmptyCorpusError, malformed_lines, read_csv_corpus, scan_csv_corpus

HEADER = "Sitting,sadness,joy,fear,disgust,anger,Text,Speaker_role,Speaker_party_name,Speaker_name,Date,row_id,extra"
TRICKY_TEXT = 'He said ""no, never"", then left.\n\nA back\\slash, “curly” and Zöld; ÿ  '


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def folder(spark):
    path = work_dir(spark, "csv-test")
    return path[len("file:"):] if path.startswith("file:") else path


def test_tricky_text_survives_and_columns_bind_by_name(spark, folder):
    body = (
        HEADER + "\n"
        + f'S1,1,0,2,0,3,"{TRICKY_TEXT}",Regular,"Red ","  Doe, Jane ",2020-01-02,1,x\n'
        + 'S2,NA,,None,0,1,plain,Regular,Blue,"Roe, Ann",NA,2,y\n'
    )
    path = _write(folder, "corpus.csv", body)
    rows = {r.row_id: r for r in scan_csv_corpus(spark, path).collect()}
    assert rows[1].Text == TRICKY_TEXT.replace('""', '"')
    assert rows[1].Speaker_party_name == "Red "
    assert rows[1].Speaker_name == "  Doe, Jane "
    assert rows[1].anger == "3" and rows[1].sadness == "1"
    assert rows[2].Date is None and rows[2].sadness is None and rows[2].joy is None and rows[2].fear is None
    assert rows[2].Speaker_name == "Roe, Ann"


def test_lines_with_wrong_field_counts_are_set_aside(spark, folder):
    body = HEADER + "\n" + "S1,1,0,2,0,3,ok,Regular,Red,A,2020-01-02,1,x\n" + "S2,1,0,2,0,3,bad,Regular,Red,A,2020-01-02,2,x,surplus\n"
    path = _write(folder, "corpus.csv", body)
    corpus = read_csv_corpus(spark, path)
    assert [r.row_id for r in malformed_lines(corpus).collect()] == [2]
    assert [r.row_id for r in scan_csv_corpus(spark, path).collect()] == [1]


def test_missing_file_fails(spark, folder):
    with pytest.raises(CorpusNotFoundError):
        read_csv_corpus(spark, os.path.join(folder, "absent.csv"))


def test_empty_file_fails(spark, folder):
    path = _write(folder, "empty.csv", "")
    with pytest.raises(EmptyCorpusError):
        read_csv_corpus(spark, path)


def test_missing_columns_are_all_named_and_nothing_is_written(spark, folder):
    path = _write(folder, "narrow.csv", "row_id,Date,Speaker_name,Text\n1,2020-01-02,A,t\n")
    target = os.path.join(folder, "warehouse")
    with pytest.raises(MissingColumnsError) as err:
        load.load_raw(spark, path, target)
    assert err.value.missing == ["Speaker_party_name", "anger", "disgust", "fear", "joy", "sadness"]
    assert not os.path.exists(target)


def test_header_only_file_loads_an_empty_warehouse(spark, folder):
    path = _write(folder, "header.csv", HEADER + "\n")
    target = os.path.join(folder, "warehouse")
    result = load.load_raw(spark, path, target)
    tables = result.tables(spark)
    assert tables["date_dim"].count() == 9497
    assert all(tables[t].count() == 0 for t in ("party", "politician", "nrc_encoding", "speech"))
    assert result.summary.first().input_rows == 0
