"""The command-line applications, run in the test session."""

from __future__ import annotations

import os

import pytest

from spark_tally.cli import run
from spark_tally.sources.csv import write_csv


def test_time_use_report_app(spark, tables, scratch, capsys):
    write_csv(spark.read.parquet(f"{tables}/survey_responses.parquet"), f"{scratch}/csv")
    for flags in ([], ["--declared-schema"]):
        run(spark, ["time-use-report", f"{scratch}/csv", *flags])
        out = capsys.readouterr().out
        assert "51 columns: tucaseid, survey_year" in out
        assert "primaryNeeds" in out and "not working" in out


def test_line_and_word_count_apps(spark, scratch, capsys):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("The cat\r\n\rcat, dog\n")
    run(spark, ["line-count", f"{scratch}/in"])
    assert "3 lines in 1 files" in capsys.readouterr().out
    run(spark, ["word-count", f"{scratch}/in", f"{scratch}/out"])
    lines = sorted(r[0] for r in spark.read.text(f"{scratch}/out").collect())
    assert lines == ["(cat,,1)", "(cat,1)", "(dog,1)"]
    with pytest.raises(Exception):
        run(spark, ["word-count", f"{scratch}/in", f"{scratch}/out"])
