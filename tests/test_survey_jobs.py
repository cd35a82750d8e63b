"""Survey jobs: reference SQL, laws of the shares and samples, revisions, loads, clusters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import duck, same_rows
from spark_tally.operators.aggregates import predicate_share, sampled_share
from spark_tally.operators.revisions import latest_revision, revision_changes
from spark_tally.plans import survey_jobs as sj
from spark_tally.plans.time_use import survey

JOBS = [
    (sj.label_employment_job, sj.LABEL_EMPLOYMENT_SQL),
    (sj.label_sex_job, sj.LABEL_SEX_SQL),
    (sj.label_age_job, sj.LABEL_AGE_SQL),
    (sj.filter_labor_force_job, sj.FILTER_LABOR_FORCE_SQL),
    (sj.sleep_eating_by_day_job, sj.SLEEP_EATING_BY_DAY_SQL),
    (sj.employed_share_job, sj.EMPLOYED_SHARE_SQL),
    (sj.sampled_employed_share_job, sj.SAMPLED_EMPLOYED_SHARE_SQL),
    (sj.latest_revision_job, sj.LATEST_REVISION_ROWS_SQL),
    (sj.employment_rate_by_year_job, sj.EMPLOYMENT_RATE_BY_YEAR_SQL),
    (sj.column_profile_job, sj.COLUMN_PROFILE_SQL),
    (sj.activity_minutes_long_job, sj.ACTIVITY_MINUTES_LONG_SQL),
    (sj.activity_column_totals_job, sj.ACTIVITY_COLUMN_TOTALS_SQL),
    (sj.activity_report_by_group_job, sj.ACTIVITY_REPORT_BY_GROUP_SQL),
    (sj.sum_column_groups_job, sj.SUM_COLUMN_GROUPS_SQL),
    (sj.day_over_limit_share_job, sj.DAY_OVER_LIMIT_SHARE_SQL),
    (sj.revision_changes_job, sj.REVISION_CHANGES_SQL),
    (sj.quarantine_by_load_day_job, sj.QUARANTINE_BY_LOAD_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_jobs_match_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    same_rows(job(spark, tables_dir).collect(), duck(sql, tables_dir))


def test_sort_order_is_total_and_nulls_first(spark, odd_tables):
    rows = sj.sort_by_keys_job(spark, odd_tables).collect()
    key = [tuple((v is not None, v) for v in (r.telfs, r.tesex, r.teage, r.tucaseid, r.loaded_at)) for r in rows]
    assert key == sorted(key)
    assert len(rows) == survey(spark, odd_tables).count()


def test_sample_at_fraction_one_is_the_full_share(spark, tables):
    df = survey(spark, tables)
    employed = F.col("telfs").between(1, 2)
    assert sampled_share(df, employed, sj.survey_row_key(), 1.0, 42).first() == predicate_share(df, employed).first()


def test_sample_ignores_partitioning(spark, tables):
    df = survey(spark, tables)
    employed = F.col("telfs").between(1, 2)
    a = sampled_share(df, employed, sj.survey_row_key(), 0.25, 42).first()
    b = sampled_share(df.repartition(7), employed, sj.survey_row_key(), 0.25, 42).first()
    assert a == b


def test_shares_of_empty_input_are_null(spark):
    df = spark.createDataFrame([], "telfs int")
    assert tuple(predicate_share(df, F.col("telfs") == 1).first()) == (0, 0, None)


def test_column_profile_and_totals(spark, odd_tables):
    prof = {r.column_name: r for r in sj.column_profile_job(spark, odd_tables).collect()}
    expected = duck(
        "SELECT count(*), count(*) - count(teage), count(*) FILTER (WHERE teage < 0), min(teage), max(teage) "
        "FROM survey_responses", odd_tables,
    )[0]
    r = prof["teage"]
    assert (r.n_rows, r.n_null, r.n_negative, r.min_value, r.max_value) == tuple(expected)
    assert "loaded_at" not in prof and len(prof) == 50
    totals = {r.column_name: r for r in sj.activity_column_totals_job(spark, odd_tables).collect()}
    t = duck(
        "SELECT count(t050101), coalesce(sum(t050101), 0) FROM survey_responses WHERE telfs <= 4", odd_tables
    )[0]
    assert (totals["t050101"].n_rows, totals["t050101"].total_minutes) == tuple(t)
    assert totals["t050101"].activity_group == "work" and totals["t170101"].activity_group is None


def test_unpivot_has_42_rows_per_row(spark, odd_tables):
    n = survey(spark, odd_tables).count()
    long = sj.activity_minutes_long_job(spark, odd_tables)
    assert long.count() == 42 * n
    assert long.where(F.col("column_name") == "t180381").select("activity_group").distinct().first()[0] == "primaryNeeds"


def test_quantiles_are_within_rank_bounds(spark, tables):
    import math

    df = survey(spark, tables)
    got = {(r.working, r.sex, r.age): r for r in sj.work_hours_quantiles_job(spark, tables).collect()}
    from spark_tally.plans.time_use import time_use_summary

    for (w, s, a), r in got.items():
        values = sorted(
            x.work for x in time_use_summary(df).where(
                (F.col("working") == w) & (F.col("sex") == s) & (F.col("age") == a) & F.col("work").isNotNull()
            ).select("work").collect()
        )
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.work_p50), (0.9, r.work_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks)


def test_approx_distinct_respondents(spark, odd_tables):
    exact = dict(duck("SELECT survey_year, count(DISTINCT tucaseid) FROM survey_responses GROUP BY 1", odd_tables))
    for r in sj.approx_distinct_respondents_job(spark, odd_tables).collect():
        assert abs(r.respondents - exact[r.survey_year]) <= 0.05 * exact[r.survey_year]


def test_latest_revision_collapses_copies(spark):
    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    rows = [(1, t1, 5), (1, t2, 6), (1, t2, 6), (2, t1, None), (2, t1, None)]
    df = spark.createDataFrame(rows, "tucaseid bigint, loaded_at timestamp_ntz, telfs int")
    assert sorted(tuple(r) for r in latest_revision(df).collect()) == [(1, t2, 6), (2, t1, None)]


def test_revision_changes_treat_nulls_as_values(spark):
    t = [dt.datetime(2026, 3, d) for d in (1, 2, 3)]
    rows = [(1, t[0], 1, None), (1, t[1], 1, 5), (1, t[1], 1, 5), (1, t[2], 2, 5), (2, t[0], 3, 3)]
    df = spark.createDataFrame(rows, "tucaseid bigint, loaded_at timestamp_ntz, telfs int, teage int")
    got = sorted(tuple(r) for r in revision_changes(df, ["telfs", "teage"]).collect())
    assert got == [(1, t[1], "teage", None, 5), (1, t[2], "telfs", 1, 2)]


def test_validation_partitions_the_input(spark, odd_tables):
    bad = sj.validation_job(spark, odd_tables)
    reasons = dict(bad.groupBy("reason").count().collect())
    assert set(reasons) <= {"bad_telfs", "bad_tesex", "bad_teage", "bad_minutes", "over_1440"}
    n = survey(spark, odd_tables).count()
    expected_bad = duck(
        "SELECT count(*) FROM survey_responses WHERE telfs IS NULL OR telfs NOT BETWEEN 1 AND 5 "
        "OR tesex IS NULL OR tesex NOT IN (1, 2) OR teage IS NULL OR teage NOT BETWEEN 15 AND 85",
        odd_tables,
    )[0][0]
    assert reasons.get("bad_telfs", 0) + reasons.get("bad_tesex", 0) + reasons.get("bad_teage", 0) == expected_bad
    assert bad.count() < n


def test_upsert_equals_merging_all_at_once_and_survives_restarts(spark, tables, scratch):
    df = survey(spark, tables)
    day = F.date_format("loaded_at", "yyyy-MM-dd")
    days = sorted(r[0] for r in df.select(day).distinct().collect())
    target = f"{scratch}/target"
    # A first run sees only the first half of the loads, as if it had stopped there.
    sj.upsert_batches(spark, df.where(day <= days[len(days) // 2]), target)
    final = sj.upsert_batches(spark, df, target)
    same_rows(final.collect(), latest_revision(df).collect())
    # Merging a batch again changes nothing.
    again = sj.upsert_batches(spark, df, f"{scratch}/target")
    same_rows(again.collect(), latest_revision(df).collect())


def test_clusters_are_a_fixed_point(spark, tables):
    rows = sj.time_use_clusters_job(spark, tables).collect()
    k = 6
    members = {c: [r for r in rows if r.cluster == c] for c in range(k)}
    assert all(members[c] for c in range(k))
    cents = {
        c: tuple(sum(getattr(r, f) for r in m) / len(m) for f in ("primaryNeeds", "work", "other"))
        for c, m in members.items()
    }
    for r in rows:
        p = (r.primaryNeeds, r.work, r.other)
        d = {c: sum((a - b) ** 2 for a, b in zip(p, cents[c])) for c in cents}
        assert d[r.cluster] <= min(d.values()) * (1 + 1e-6) + 1e-9


def test_profile_of_an_empty_table_has_a_row_per_column(spark):
    from spark_tally.operators.columns import column_profile

    df = spark.createDataFrame([], "a int, b double, c string")
    assert sorted(tuple(r) for r in column_profile(df).collect()) == [
        ("a", 0, 0, 0, None, None), ("b", 0, 0, 0, None, None)
    ]
