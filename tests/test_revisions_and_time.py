"""Upserts that come late or in pieces, clocks in another time zone, and odd file names and words."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from conftest import same_rows
from pyspark.sql import functions as F

from spark_tally.functions.time import wall_clock_micros, wall_clock_text
from spark_tally.operators.clustering import kmeans
from spark_tally.operators.lateness import flag_late
from spark_tally.operators.revisions import latest_revision
from spark_tally.plans import survey_jobs as sj
from spark_tally.plans import text_jobs as tj
from spark_tally.plans.time_use import survey
from spark_tally.streaming.sinks import merge_version


@pytest.fixture()
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_upsert_takes_late_days_and_more_rows_for_merged_days(spark, tables, scratch):
    df = survey(spark, tables)
    days = sorted(r[0] for r in df.select(F.col("loaded_at").cast("date")).distinct().collect())
    day, even = F.col("loaded_at").cast("date"), F.col("tucaseid") % 2 == 0
    runs = [df.where((day > days[3]) & even), df.where(day <= days[3]), df.where(day > days[3]), df]
    seen = None
    for run in runs:
        got = sj.upsert_batches(spark, run, f"{scratch}/target")
        seen = run if seen is None else seen.union(run)
        same_rows(got.collect(), latest_revision(seen).collect())


def test_a_missing_earlier_version_fails_the_batch(spark, scratch):
    delta = spark.createDataFrame([("a", 1)], "word string, n long")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        merge_version(spark, f"{scratch}/counts", 3, delta, ["word"], {"n": F.sum})


def test_clusters_need_as_many_distinct_points(spark):
    points = spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "x double")
    with pytest.raises(ValueError):
        kmeans(points, ["x"], 3)


def test_times_in_the_skipped_hour_stay_as_written(spark, new_york):
    at = dt.datetime(2026, 3, 8, 2, 30, 0, 250)
    df = spark.createDataFrame([(at,), (None,)], "t timestamp_ntz")
    rows = df.select(wall_clock_text("t"), wall_clock_micros("t")).collect()
    micros = (at - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    assert [tuple(r) for r in rows] == [("2026-03-08 02:30:00.000250", micros), (None, None)]


def test_late_rows_do_not_depend_on_the_time_zone(spark, new_york):
    start = dt.datetime(2026, 3, 8, 1, 0)
    arrived = [start + dt.timedelta(minutes=10 * i) for i in range(18)]
    rows = [(a, a - dt.timedelta(hours=3 if i % 4 == 3 else 0)) for i, a in enumerate(arrived)]
    flagged = flag_late(spark.createDataFrame(rows, "arrived_at timestamp_ntz, event_time timestamp_ntz"))
    assert {r.arrived_at for r in flagged.where("late").collect()} == {a for i, a in enumerate(arrived) if i % 4 == 3}


def plain_words(line):
    """The words of a line by plain Python: pieces between spaces, trimmed and in lower case."""
    control = "".join(map(chr, range(33)))
    return [w for p in (line or "").split(" ") if (w := p.strip(control).lower()) and w != "the"]


def test_word_jobs_match_plain_python(spark, tables):
    lines = [r.line for r in spark.read.parquet(f"{tables}/line_feed.parquet").select("line").collect()]
    counts = Counter(w for x in lines for w in plain_words(x))
    total = tj.distinct_words_job(spark, tables).first()
    assert (total.n_tokens, total.n_words) == (sum(counts.values()), len(counts))
    kept = tj.filter_stop_words_job(spark, tables).groupBy("word").count().collect()
    assert {r.word: r["count"] for r in kept} == counts
