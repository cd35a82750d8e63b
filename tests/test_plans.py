"""Plan shape: no Python in any batch job, and narrow queries read narrow columns."""

from __future__ import annotations

import re

import pytest

from spark_tally.plans import survey_jobs as sj
from spark_tally.plans import text_jobs as tj
from spark_tally.plans import time_use as tu

LAZY_JOBS = [
    tu.time_use_summary_job, tu.time_use_report_job, tu.documented_bands_report_job,
    tu.latest_report_job, tu.report_by_year_job, tu.report_by_day_type_job,
    tu.weighted_report_job, tu.respondent_counts_job, tu.preview_job,
    sj.label_employment_job, sj.label_sex_job, sj.label_age_job, sj.sum_column_groups_job,
    sj.filter_labor_force_job, sj.sleep_eating_by_day_job, sj.sort_by_keys_job,
    sj.activity_minutes_long_job, sj.activity_column_totals_job, sj.column_profile_job,
    sj.employed_share_job, sj.sampled_employed_share_job, sj.day_over_limit_share_job,
    sj.work_hours_quantiles_job, sj.approx_distinct_respondents_job, sj.latest_revision_job,
    sj.revision_changes_job, sj.activity_report_by_group_job, sj.employment_rate_by_year_job,
    sj.quarantine_by_load_day_job,
    tj.split_tokens_job, tj.normalize_tokens_job, tj.filter_stop_words_job, tj.word_count_job,
    tj.stop_list_word_count_job, tj.count_by_feed_job, tj.top_words_job, tj.words_per_feed_job,
    tj.distinct_words_job, tj.approx_words_per_feed_job, tj.heavy_hitters_job,
    tj.blank_line_share_job, tj.feed_lag_quantiles_job, tj.late_share_by_feed_job,
    tj.normalize_stop_lists_job, tj.lines_per_file_job, tj.file_word_counts_job,
    tj.custom_separator_word_count_job,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_evaluation(spark, tables, job):
    plan = physical_plan(job(spark, tables))
    assert not re.search(r"EvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)


@pytest.mark.parametrize(
    "job,columns",
    [
        (sj.label_sex_job, "struct<tucaseid:bigint,tesex:int,loaded_at:timestamp_ntz>"),
        (sj.filter_labor_force_job, "struct<tucaseid:bigint,telfs:int,loaded_at:timestamp_ntz>"),
        (tj.count_by_feed_job, "struct<feed:string>"),
        (tj.feed_lag_quantiles_job, "struct<feed:string,event_time:timestamp_ntz,arrived_at:timestamp_ntz>"),
    ],
    ids=["label_sex", "filter_labor_force", "count_by_feed", "feed_lag_quantiles"],
)
def test_only_used_columns_are_read(spark, tables, job, columns):
    assert f"ReadSchema: {columns}" in physical_plan(job(spark, tables))


def test_latest_report_prunes_unused_activity_columns(spark, tables):
    plan = physical_plan(tu.latest_report_job(spark, tables))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all("t500101" not in r and "tufinlwgt" not in r for r in read)


def test_filter_reaches_the_scan_for_eligible_rows(spark, tables):
    plan = physical_plan(sj.filter_labor_force_job(spark, tables))
    assert "PushedFilters: [IsNotNull(telfs), LessThanOrEqual(telfs,4)]" in plan


def test_only_distinct_pieces_are_normalized(spark, tables):
    plan = tj.word_count_job(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.rindex("lower("):]
