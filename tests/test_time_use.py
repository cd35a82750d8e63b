"""Time-use summary and report: hand-checked boundary rows and DuckDB reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import duck, same_rows
from spark_tally.functions.survey import AGE_BANDS_DOCUMENTED, classify_columns
from spark_tally.operators.columns import sum_column_groups
from spark_tally.plans import time_use as tu

# Eleven respondents around the age gaps (22, 55), with null and negative codes.
SURVEY_ROWS = [
    (1, 1, 1, 15, 480, 30, 420, 60, 120, 30, 300),
    (2, 2, 1, 21, 480, 0, 240, 0, 300, 0, 420),
    (3, 1, 2, 22, 600, 0, 300, 60, 240, 0, 240),
    (4, 3, 2, 23, 540, 60, 0, 0, 600, 60, 180),
    (5, 4, 2, 54, 660, 0, 60, 0, 540, 0, 180),
    (6, 1, 1, 55, 420, 0, 540, 60, 180, 0, 240),
    (7, 2, 1, 56, 540, 0, 360, 0, 300, 0, 240),
    (8, 5, 1, 40, 600, 0, 0, 0, 840, 0, 0),
    (9, None, 1, 40, 600, 0, 0, 0, 840, 0, 0),
    (10, -1, None, None, 600, 0, 0, 0, 480, 0, 360),
    (11, 3, 2, 14, None, 0, 120, 0, 360, 0, 0),
]
SURVEY_SCHEMA = (
    "id int, telfs int, tesex int, teage int, t010101 int, t180101 int, t050101 int, "
    "t180501 int, t120101 int, t181201 int, t500101 int"
)


@pytest.fixture()
def survey(spark):
    return spark.createDataFrame(SURVEY_ROWS, SURVEY_SCHEMA)


def test_summary_labels_and_hours(survey):
    got = tu.time_use_summary(survey).collect()
    same_rows(got, [
        ("working", "male", "young", 8.5, 8.0, 2.5),
        ("working", "male", "young", 8.0, 4.0, 5.0),
        ("working", "female", "elder", 10.0, 6.0, 4.0),
        ("not working", "female", "active", 10.0, 0.0, 11.0),
        ("not working", "female", "active", 11.0, 1.0, 9.0),
        ("working", "male", "elder", 7.0, 10.0, 3.0),
        ("working", "male", "elder", 9.0, 6.0, 5.0),
        ("not working", "female", "elder", 10.0, 0.0, 8.0),
        ("not working", "female", "elder", None, 2.0, 6.0),
    ])


def test_report_rounds_half_up_and_sorts(survey):
    got = tu.report_from_table(survey).collect()
    assert [tuple(r) for r in got] == [
        ("not working", "female", "active", 10.5, 0.5, 10.0),
        ("not working", "female", "elder", 10.0, 1.0, 7.0),
        ("working", "female", "elder", 10.0, 6.0, 4.0),
        ("working", "male", "elder", 8.0, 8.0, 4.0),
        ("working", "male", "young", 8.3, 6.0, 3.8),
    ]


def test_documented_bands_move_22_and_55(survey):
    rows = tu.time_use_summary(survey, age_bands=AGE_BANDS_DOCUMENTED).collect()
    ages = sorted(r["age"] for r in rows)
    assert ages.count("young") == 3 and ages.count("active") == 3


def test_prefix_priority():
    groups = classify_columns([
        "t010101", "t030101", "t110101", "t180101", "t180381", "t050101", "t180501",
        "t020101", "t160101", "t181201", "t170101", "t500101", "teage", "T010101",
    ])
    assert groups == {
        "primaryNeeds": ["t010101", "t030101", "t110101", "t180101", "t180381"],
        "work": ["t050101", "t180501"],
        "other": ["t020101", "t160101", "t181201"],
    }


def test_empty_group_is_an_error(spark):
    df = spark.createDataFrame([(1, 60)], "telfs int, t010101 int")
    with pytest.raises(ValueError, match="work"):
        sum_column_groups(df)


def test_filter_is_pushed_into_the_scan(spark, tables):
    plan = tu.time_use_report_job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(telfs), LessThanOrEqual(telfs,4)]" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


REPORTS = [
    (tu.time_use_summary_job, tu.TIME_USE_SUMMARY_SQL),
    (tu.time_use_report_job, tu.TIME_USE_REPORT_SQL),
    (tu.documented_bands_report_job, tu.DOCUMENTED_BANDS_REPORT_SQL),
    (tu.latest_report_job, tu.LATEST_REPORT_SQL),
    (tu.report_by_year_job, tu.REPORT_BY_YEAR_SQL),
    (tu.report_by_day_type_job, tu.REPORT_BY_DAY_TYPE_SQL),
    (tu.weighted_report_job, tu.WEIGHTED_REPORT_SQL),
    (tu.respondent_counts_job, tu.RESPONDENT_COUNTS_SQL),
    (tu.preview_job, tu.PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_reports_match_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    same_rows(job(spark, tables_dir).collect(), duck(sql, tables_dir))


def test_report_order_is_the_label_order(spark, tables):
    rows = tu.report_by_year_job(spark, tables).collect()
    keys = [(r["survey_year"], r["working"], r["sex"], r["age"]) for r in rows]
    assert keys == sorted(keys)


def test_latest_report_ignores_repeats(spark, tables):
    df = tu.survey(spark, tables)
    doubled = df.unionByName(df.where(F.col("telfs") == 1))
    from spark_tally.operators.revisions import latest_revision

    a = tu.report_from_table(latest_revision(df)).collect()
    b = tu.report_from_table(latest_revision(doubled)).collect()
    assert a == b
