"""CSV sources: inferred and declared schemas, header checks, failing on bad values."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import same_rows
from spark_tally.sources.csv import SURVEY_SCHEMA, read_csv, read_survey_csv, write_csv, write_partitioned_table


@pytest.fixture(scope="module")
def survey_sample(spark, tables):
    return spark.read.parquet(f"{tables}/survey_responses.parquet").limit(200)


def test_csv_round_trip_infers_the_survey_types(spark, survey_sample, scratch):
    write_csv(survey_sample, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv")
    assert back.columns == survey_sample.columns
    types = dict(back.dtypes)
    assert types["tucaseid"] == "bigint" and types["tufinlwgt"] == "double"
    assert types["telfs"] == "int" and types["t010101"] == "int"
    assert types["loaded_at"].startswith("timestamp")
    same_rows(
        [tuple(r[:-1]) + (r[-1].replace(tzinfo=None),) for r in back.collect()],
        survey_sample.collect(),
    )


def test_declared_schema_table_keeps_rows_and_types(spark, survey_sample, scratch):
    write_csv(survey_sample, f"{scratch}/csv")
    df = read_survey_csv(spark, f"{scratch}/csv")
    write_partitioned_table(df, f"{scratch}/table", ["survey_year"])
    back = spark.read.schema(SURVEY_SCHEMA).parquet(f"{scratch}/table").select(*df.columns)
    assert back.dtypes == df.dtypes
    same_rows(back.collect(), survey_sample.collect())


def test_header_mismatch_fails(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as fh:
        fh.write("tucaseid,year\n1,2020\n")
    with pytest.raises(Exception):
        read_survey_csv(spark, path).collect()


def test_non_numeric_value_fails_instead_of_becoming_null(spark, survey_sample, scratch):
    write_csv(survey_sample.limit(1), f"{scratch}/csv")
    import glob

    part = sorted(glob.glob(f"{scratch}/csv/part-*.csv"))[0]
    with open(part) as fh:
        header, row = fh.read().splitlines()[:2]
    cells = row.split(",")
    cells[3] = "abc"  # telfs made non-numeric for the test
    with open(f"{scratch}/broken.csv", "w") as fh:
        fh.write(header + "\n" + ",".join(cells) + "\n")
    with pytest.raises(Exception):
        read_survey_csv(spark, f"{scratch}/broken.csv").collect()


def test_empty_fields_are_nulls(spark, scratch):
    path = f"{scratch}/n.csv"
    with open(path, "w") as fh:
        fh.write("telfs,teage,loaded_at\n1,,2026-03-01 00:00:01.000002\n,30,\n")
    rows = read_csv(spark, path).collect()
    assert rows[0]["teage"] is None and rows[1]["telfs"] is None and rows[1]["loaded_at"] is None
    assert rows[0]["loaded_at"].replace(tzinfo=None) == dt.datetime(2026, 3, 1, 0, 0, 1, 2)
