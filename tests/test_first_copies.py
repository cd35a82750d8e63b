"""Streams that count each line once by its first copy, for any number of files per batch and across restarts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import duck, same_rows
from spark_tally.plans import survey_jobs as sj
from spark_tally.sources.csv import read_csv
from spark_tally.streaming import feed

T0 = dt.datetime(2026, 3, 1)


def minutes(n):
    return T0 + dt.timedelta(minutes=n)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Made-up lines in eight files, some of them hours late, with later copies of other text, time and feed."""
    rng, rows = random.Random(7), []
    for i in range(400):
        event = minutes(rng.randrange(6000))
        rows.append([i, rng.choice("aaab"), i, event, None, rng.choice([None, f"word{i % 9} first"])])
    rows += [[r[0], "c", 0, minutes(9999), None, "copy"] for r in rng.sample(rows, 150)]
    for n, row in enumerate(rows):
        row[4] = minutes(10_000 + n)
    folder = str(tmp_path_factory.mktemp("landing"))
    for at in range(0, len(rows), 70):
        spark.createDataFrame(rows[at : at + 70], feed.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder, [r for r in rows if r[5] != "copy"]


def sessions(rows):
    """Runs of lines at most half an hour apart, by sorting each feed's lines."""
    found = []
    for name, time in sorted((r[1], r[3]) for r in rows):
        if found and found[-1][0] == name and time - found[-1][2] <= dt.timedelta(minutes=30):
            found[-1][2:] = [time, found[-1][3] + 1]
        else:
            found.append([name, time, time, 1])
    return found


@pytest.mark.parametrize("files_per_batch", [1, 3, 8])
def test_sessions_and_words_come_from_first_copies(spark, landed, scratch, files_per_batch):
    landing, firsts = landed
    got = feed.run_sessions(spark, landing, f"{scratch}/sessions", files_per_batch=files_per_batch)
    same_rows(got.collect(), sessions(firsts))
    words = feed.run_word_count(spark, landing, f"{scratch}/words", dedup=True, files_per_batch=files_per_batch)
    counts = {r.word: r["count"] for r in words.collect()}
    assert "copy" not in counts and counts["first"] == sum(r[5] is not None for r in firsts)


def test_a_late_line_joins_two_sessions_and_restarts_change_nothing(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"

    def land(*rows):
        spark.createDataFrame(rows, feed.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    land((1, "a", 1, minutes(0), minutes(1), None), (2, "a", 2, minutes(60), minutes(61), ""), (3, "b", 1, minutes(0), minutes(62), "x"))
    before = feed.run_sessions(spark, landing, state).collect()
    same_rows(before, [("a", minutes(0), minutes(0), 1), ("a", minutes(60), minutes(60), 1), ("b", minutes(0), minutes(0), 1)])
    same_rows(feed.run_sessions(spark, landing, state).collect(), before)
    land((4, "a", 3, minutes(30), minutes(99), "late"), (1, "a", 1, minutes(500), minutes(100), "copy"))
    after = [("a", minutes(0), minutes(60), 3), ("b", minutes(0), minutes(0), 1)]
    same_rows(feed.run_sessions(spark, landing, state).collect(), after)


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_sessions_of_the_feed_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    lines = feed.first_arrivals(spark.read.parquet(f"{path}/line_feed.parquet"))
    same_rows(feed.sessions_of(lines).collect(), duck(feed.FEED_SESSIONS_SQL, path))


def test_upsert_takes_new_rows_that_come_as_often_as_old_ones(spark, scratch):
    a, b, c = ((i, T0, str(i)) for i in range(3))
    schema = "tucaseid bigint, loaded_at timestamp_ntz, name string"
    sj.upsert_batches(spark, spark.createDataFrame([a, b, b], schema), f"{scratch}/table")
    merged = sj.upsert_batches(spark, spark.createDataFrame([a, c, c], schema), f"{scratch}/table")
    same_rows(merged.collect(), [a, b, c])


def test_inferred_times_keep_their_wall_clock_value_in_any_zone(spark, scratch):
    with open(f"{scratch}/spring.csv", "w") as out:
        out.write("id,loaded_at\n1,2026-03-08 02:30:00.000000\n2,\n")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # whose clocks skip that half hour
    try:
        rows = read_csv(spark, f"{scratch}/spring.csv").select("id", F.col("loaded_at").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in rows] == [(1, "2026-03-08 02:30:00"), (2, None)]


