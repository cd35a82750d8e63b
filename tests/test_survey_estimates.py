"""Confidence intervals, regression, weighted samples and rolling vocabularies against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from conftest import duck, same_rows
from spark_tally.functions.survey import classify_columns
from spark_tally.operators.resampling import mean_intervals
from spark_tally.operators.sampling import priority_sample
from spark_tally.operators.sketches import daily_sketches, rolling_distinct
from spark_tally.plans import survey_estimates as se
from spark_tally.plans import text_jobs as tj


@pytest.fixture(scope="module", params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def latest(spark, folder):
    rows = spark.read.parquet(f"{folder}/survey_responses.parquet").toPandas()
    return rows.sort_values("loaded_at").groupby("tucaseid").tail(1)


def test_interval_bounds_lie_near_the_exact_percentiles(spark):
    rng = np.random.default_rng(2)
    skewed = (rng.exponential(90, 400) // 5 * 5).astype(int).tolist()
    rows = [("skewed", v) for v in skewed] + [("few", 1), ("few", 9), ("few", None), ("none", None), (None, 4)]
    df = spark.createDataFrame(rows, "name string, minutes int").repartition(5)
    got = {r.name: r for r in mean_intervals(df, ["name"], "minutes").collect()}
    means = np.array([rng.choice(skewed, 400).mean() for _ in range(20_000)])
    error = np.std(skewed) / 20
    assert got["skewed"].mean == pytest.approx(np.mean(skewed)) and got["skewed"].n == 400
    assert np.allclose((got["skewed"].low, got["skewed"].high), np.percentile(means, [2.5, 97.5]), atol=0.2 * error)
    assert (got["few"].n, got["few"].mean) == (2, 5) and 1 <= got["few"].low <= got["few"].high <= 9
    assert tuple(got["none"])[1:] == (0, None, None, None) and tuple(got[None])[1:] == (1, 4, 4, 4)
    again = mean_intervals(df.repartition(1), ["name"], "minutes").collect()
    assert {r.name: r for r in again} == got


def test_time_use_intervals_hold_the_reports_means(spark, folder, latest):
    rows = se.time_use_intervals_job(spark, folder).collect()
    eligible = latest[latest.telfs <= 4]
    assert sum(r.n for r in rows if r.measure == "work") == eligible[classify_columns(latest.columns)["work"]].notna().all(axis=1).sum()
    for r in rows:
        assert r.n == 0 or r.low <= r.mean <= r.high or r.n < 100


def test_sleep_regression_equals_numpy(spark, folder, latest):
    work = classify_columns(latest.columns)["work"]
    rows = latest[latest.tesex.isin([1, 2]) & latest.teage.between(15, 85) & (latest[["t010101", *work]] >= 0).all(axis=1)]
    off = rows.tudiaryday.isin([1, 7]) | (rows.trholiday == 1)
    x = np.c_[np.ones(len(rows)), rows[work].sum(axis=1) / 60, rows.teage, rows.tesex == 2, off].astype(float)
    y = rows.t010101.to_numpy(float) / 60
    estimates, unexplained, *_ = np.linalg.lstsq(x, y)
    errors = np.sqrt(unexplained[0] / (len(x) - 5) * np.diag(np.linalg.inv(x.T @ x)))
    terms = ["intercept", "work_hours", "age", "female", "day_off"]
    same_rows(se.sleep_regression_job(spark, folder).collect(), zip(terms, estimates.tolist(), errors.tolist()), 1e-5)


def test_no_coefficients_where_they_are_not_unique(spark, tables):
    df = spark.read.parquet(f"{tables}/survey_responses.parquet")
    assert se.sleep_regression(df.where("tesex = 1")).count() == 0
    assert se.sleep_regression(df.limit(4)).count() == 0 and se.sleep_regression(df.limit(0)).count() == 0


def test_sample_totals_match_sql(spark, folder):
    same_rows(se.sample_totals_job(spark, folder).collect(), duck(se.SAMPLE_TOTALS_SQL, folder))


def test_sampled_totals_are_right_on_average(spark):
    rng = random.Random(1)
    rows = [(i, rng.paretovariate(1.2)) for i in range(300)] + [(i, w) for i, w in enumerate([0.0, -1.0, None, float("inf"), float("nan")], 900)]
    df = spark.createDataFrame(rows, "id long, weight double")
    expected = sum(w for i, w in rows if i < 150)
    estimates = []
    for seed in range(60):
        sample = priority_sample(df, "id", "weight", 60, seed).collect()
        assert len(sample) == 60
        estimates.append(sum(r.sample_weight for r in sample if r.id < 150))
    assert abs(np.mean(estimates) - expected) < 4 * np.std(estimates) / 60**0.5
    everyone = priority_sample(df, "id", "weight", 1000).collect()
    assert len(everyone) == 300 and all(r.sample_weight == r.weight for r in everyone)


def test_calibrated_weights_meet_both_sums_by_factors_of_days_and_groups(spark, folder, latest):
    rows = se.calibrated_weights_job(spark, folder).toPandas().merge(latest[["tucaseid", "tufinlwgt"]], on="tucaseid")
    assert len(rows) == (np.isfinite(latest.tufinlwgt) & (latest.tufinlwgt > 0)).sum()
    days = rows.groupby("tudiaryday").weight.sum()
    assert np.allclose(days, rows.tufinlwgt.sum() / len(days), rtol=1e-9)
    groups = rows.groupby(["sex", "age"])
    assert np.allclose(groups.weight.sum(), groups.tufinlwgt.sum(), rtol=1e-9)
    factor = np.log(rows.weight / rows.tufinlwgt)
    cells = rows.assign(factor=factor).pivot_table(index="tudiaryday", columns=["sex", "age"], values="factor", aggfunc=["min", "max"])
    assert np.allclose(cells["min"], cells["max"])
    two_way = cells["min"].to_numpy()
    assert np.allclose(two_way - two_way[:1] - two_way[:, :1] + two_way[0, 0], 0, atol=1e-9)


def test_rolling_vocabulary_is_within_five_percent(spark, folder):
    rows = spark.read.parquet(f"{folder}/line_feed.parquet").select("event_time", "line").collect()
    control, by_day = "".join(map(chr, range(33))), defaultdict(set)
    for r in rows:
        pieces = (p.strip(control).lower() for p in (r.line or "").split(" "))
        by_day[r.event_time.date()].update(w for w in pieces if w and w != "the")
    got = tj.rolling_vocabulary_job(spark, folder).collect()
    assert {r.day for r in got} == by_day.keys()
    for r in got:
        for n in (1, 7, 28):
            exact = len(set().union(*(by_day.get(r.day - dt.timedelta(i), ()) for i in range(n))))
            assert abs(r[f"words_{n}"] - exact) <= 0.05 * exact


def test_days_without_words_count_zero(spark):
    day = dt.datetime(2026, 3, 1)
    rows = [(day, None), (day + dt.timedelta(2), "one two"), (day + dt.timedelta(9), "the "), (None, "no day")]
    counts = rolling_distinct(daily_sketches(spark.createDataFrame(rows, "event_time timestamp_ntz, line string")))
    same_rows(counts.collect(), [(dt.date(2026, 3, 1), 0, 0, 0), (dt.date(2026, 3, 3), 2, 2, 2), (dt.date(2026, 3, 10), 0, 0, 2)])
