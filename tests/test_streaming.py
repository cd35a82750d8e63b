"""Lateness against earlier arrivals, and the streaming jobs with restarts."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import same_rows
from spark_tally.operators.lateness import flag_late, previous_max
from spark_tally.operators.words import word_count
from spark_tally.streaming import feed, files

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def at(minutes=0.0, micros=0):
    return T0 + dt.timedelta(minutes=minutes, microseconds=micros)


# Invented feed rows: a burst of equal arrivals, a row three hours behind, clock skew,
# a redelivered line and a null line.
FEED_ROWS = [
    (1, "a", 1, at(0), at(0), "The cat sat"),
    (2, "a", 2, at(300), at(1), "the dog"),
    (3, "b", 1, at(60), at(1), "cat cat"),
    (4, "b", 2, at(100), at(2), None),
    (5, "a", 3, at(170), at(3), "late line"),
    (5, "a", 3, at(170), at(500), "late line"),
    (6, "b", 3, at(350), at(340), "skewed clock"),
    (7, "a", 4, at(301), at(600, 1), "  spaced   words  "),
    (7, "a", 4, at(301), at(600, 1), "  spaced   words  "),
    (8, "c", 1, at(400), at(900), "ΣΟΦΑΣ the end"),
]


def brute_previous_max(rows):
    out = []
    for r in rows:
        earlier = [x[3] for x in rows if x[4] < r[4]]
        out.append(max(earlier) if earlier else None)
    return out


@pytest.fixture()
def feed_df(spark):
    return spark.createDataFrame(FEED_ROWS, feed.FEED_SCHEMA)


def test_previous_max_matches_brute_force(feed_df):
    got = previous_max(feed_df).select("line_id", "arrived_at", "previous_max").collect()
    expected = [(r[0], r[4], p) for r, p in zip(FEED_ROWS, brute_previous_max(FEED_ROWS))]
    same_rows(got, expected)


def test_late_rows(feed_df):
    late = flag_late(feed_df).where("late").select("line_id", "arrived_at").collect()
    prev = brute_previous_max(FEED_ROWS)
    expected = [(r[0], r[4]) for r, p in zip(FEED_ROWS, prev) if p is not None and r[3] < p - dt.timedelta(hours=2)]
    same_rows(late, expected)
    assert expected  # the fixture holds late rows


def test_rows_clearly_late_or_not_stay_where_they_are(spark):
    rows = spark.range(0, 4000, 1, 4).select(
        F.floor(F.col("id") / 1000).alias("part"),
        F.expr("timestamp_ntz'2026-03-01 10:00:00' + make_interval(0, 0, 0, 0, 0, 0, id * 7)").alias("arrived_at"),
        F.expr("timestamp_ntz'2026-03-01 10:00:00' + make_interval(0, 0, 0, 0, 0, 0, id * 7 - id % 5 * 2000)").alias("event_time"),
    )
    placed = flag_late(rows).select("part", "late", F.spark_partition_id().alias("place")).collect()
    parts = collections.defaultdict(set)
    for r in placed:
        parts[r.place].add(r.part)
    moved = sum(len(parts[r.place]) > 1 for r in placed)
    assert len(placed) == 4000 and moved < 400
    before = rows.collect()
    newest = [dt.datetime.min] + [r.event_time for r in before]
    for i in range(1, len(newest)):
        newest[i] = max(newest[i], newest[i - 1])
    late = sum(i > 0 and r.event_time < newest[i] - dt.timedelta(hours=2) for i, r in enumerate(before))
    assert sum(r.late for r in placed) == late > 0


def _land(spark, rows, landing, start):
    """Write rows as one Parquet file per group, with ascending modification times."""
    os.makedirs(landing, exist_ok=True)
    for i, group in enumerate(rows):
        path = f"{landing}/part-{start + i:04d}.parquet"
        spark.createDataFrame(group, feed.FEED_SCHEMA).toPandas().to_parquet(path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + start + i,) * 2)


def _chunks():
    return [FEED_ROWS[0:3], FEED_ROWS[3:6], FEED_ROWS[6:9], FEED_ROWS[9:]]


def test_stream_word_counts_survive_a_restart(spark, feed_df, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    chunks = _chunks()
    _land(spark, chunks[:2], landing, 0)
    feed.run_word_count(spark, landing, state)
    _land(spark, chunks[2:], landing, 2)
    got = feed.run_word_count(spark, landing, state).collect()
    same_rows(got, word_count(feed_df, "line").collect())
    # Running again with nothing new changes nothing.
    same_rows(feed.run_word_count(spark, landing, state).collect(), got)


def test_dedup_ingest_totals_and_watermark(spark, feed_df, scratch):
    landing = f"{scratch}/landing"
    chunks = _chunks()
    _land(spark, chunks[:1], landing, 0)
    for name in ("dedup", "ingest", "totals", "wm"):
        state = f"{scratch}/{name}"
        if name == "dedup":
            feed.run_word_count(spark, landing, state, dedup=True)
        elif name == "ingest":
            feed.run_ingest(spark, landing, state)
        elif name == "totals":
            feed.run_feed_totals(spark, landing, state)
        else:
            feed.run_watermark(spark, landing, state)
    _land(spark, chunks[1:], landing, 1)
    dedup = feed.run_word_count(spark, landing, f"{scratch}/dedup", dedup=True).collect()
    first = feed_df.dropDuplicates(["line_id"])
    same_rows(dedup, word_count(first, "line").collect())

    ingest = feed.run_ingest(spark, landing, f"{scratch}/ingest").collect()
    by_id = collections.defaultdict(list)
    for r in FEED_ROWS:
        by_id[r[0]].append(r)
    same_rows(ingest, [
        (i, rs[0][1], rs[0][2], rs[0][3], rs[0][5], min(x[4] for x in rs), len(rs)) for i, rs in by_id.items()
    ])

    totals = feed.run_feed_totals(spark, landing, f"{scratch}/totals").collect()
    per_feed = collections.defaultdict(list)
    for r in FEED_ROWS:
        per_feed[r[1]].append(r)
    same_rows(totals, [
        (f, len(rs), len({x[0] for x in rs}), max(x[3] for x in rs)) for f, rs in per_feed.items()
    ])

    feed.run_watermark(spark, landing, f"{scratch}/wm")
    late = feed.late_rows(spark, f"{scratch}/wm").collect()
    expected = flag_late(feed_df).where("late").select("line_id", "feed", "event_time", "arrived_at").collect()
    same_rows(late, expected)
    on_time = flag_late(feed_df).where(~F.col("late"))
    hourly = feed.hourly_feed_counts(spark, f"{scratch}/wm").collect()
    same_rows(hourly, on_time.groupBy("feed", F.date_trunc("hour", "event_time").cast("timestamp_ntz"))
              .agg(F.countDistinct("line_id")).collect())
    words = feed.hourly_word_counts(spark, f"{scratch}/wm").collect()
    lines = on_time.dropDuplicates(["line_id"]).select(
        F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start"), "line"
    )
    same_rows(words, word_count(lines, "line", keys=["window_start"]).collect())


def test_folder_stream_counts_each_file_once(spark, scratch):
    folder, state = f"{scratch}/inbox", f"{scratch}/state"
    os.makedirs(f"{folder}/x")
    with open(f"{folder}/x/a.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("the cat\r\ncat")
    files.run_folder_word_count(spark, folder, state)
    with open(f"{folder}/b.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("dog\rcat\n")
    with open(f"{folder}/x/a.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("rewritten text that must not count")
    got = files.run_folder_word_count(spark, folder, state).collect()
    assert sorted(tuple(r) for r in got) == [("cat", 3), ("dog", 1)]


def test_folder_stream_takes_many_small_files_in_one_batch(spark, scratch):
    os.makedirs(f"{scratch}/inbox")
    for i in range(1200):
        with open(f"{scratch}/inbox/{i}.txt", "w", encoding="utf-8") as fh:
            fh.write("cat")
    got = files.run_folder_word_count(spark, f"{scratch}/inbox", f"{scratch}/state").collect()
    assert [tuple(r) for r in got] == [("cat", 1200)]
    assert [v for v in os.listdir(f"{scratch}/state/counts") if v.startswith("version=")] == ["version=0"]


def test_watermark_is_exact_for_any_batch_size(spark, feed_df, scratch):
    landing = f"{scratch}/landing"
    _land(spark, _chunks(), landing, 0)
    expected = flag_late(feed_df).where("late").select("line_id", "feed", "event_time", "arrived_at").collect()
    for files_per_batch in (2, 4):
        state = f"{scratch}/wm{files_per_batch}"
        feed.run_watermark(spark, landing, state, files_per_batch=files_per_batch)
        same_rows(feed.late_rows(spark, state).collect(), expected)


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_batch_lateness_matches_reference_sql(spark, request, folder):
    from conftest import duck
    from spark_tally.operators.lateness import hour_window

    tables_dir = request.getfixturevalue(folder)
    flagged = flag_late(spark.read.parquet(f"{tables_dir}/line_feed.parquet"))
    late = flagged.where("late").select("line_id", "feed", "event_time", "arrived_at")
    same_rows(late.collect(), duck(feed.LATE_ROWS_SQL, tables_dir))
    hourly = (
        flagged.where(~F.col("late"))
        .groupBy("feed", hour_window("event_time").alias("window_start"))
        .agg(F.countDistinct("line_id"))
    )
    same_rows(hourly.collect(), duck(feed.HOURLY_FEED_COUNTS_SQL, tables_dir))
