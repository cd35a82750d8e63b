"""Ratings: logs, change log, recommendations and copies, against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from conftest import same_rows
from spark_tally.operators.recommend import TasteModel
from spark_tally.operators.related import related_items
from spark_tally.streaming.ratings import run_item_ratings

T0 = dt.datetime(2026, 3, 1)
CHANGES = (
    "change_id bigint, op string, rating_id bigint, user_id bigint, item_id bigint, rating int, "
    "rated_at timestamp_ntz, committed_at timestamp_ntz"
)
COPY = "rating_id bigint, user_id bigint, item_id bigint, rating int, rated_at timestamp_ntz"


def disagreements(changes, copy, at):
    """Kind of disagreement by rating at one moment, from the whole log."""
    newest = {}
    for c in changes:
        if c[7] <= at and (c[2] not in newest or c[0] > newest[c[2]][0]):
            newest[c[2]] = c
    state = {r: c[3:7] for r, c in newest.items() if c[1] != "delete"}
    copy = {r[0]: r[1:] for r in copy}
    kinds = {r: "lost" if r not in copy else "altered" for r in state if state[r] != copy.get(r)}
    return kinds | {r: "unexplained" for r in copy if r not in state}


def test_best_items_are_the_best_of_all_pairs_for_ids_beyond_32_bits(spark):
    rng = random.Random(1)
    rows = [(10**12 + u, 10**15 + i, rng.randint(1, 5)) for u in range(12) for i in range(30) if rng.random() < (u + 1) / 14]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating int")
    model = TasteModel(ratings, rank=2)
    pairs = ratings.select("user_id").distinct().crossJoin(ratings.select("item_id").distinct())
    rated, expected = {(u, i) for u, i, _ in rows}, {}
    for r in sorted(model.predict(pairs).collect(), key=lambda r: -r.predicted):
        if (r.user_id, r.item_id) not in rated:
            expected.setdefault(r.user_id, []).append(r.item_id)
    got = {}
    for r in model.recommend(ratings, 3).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append(r.item_id)
    assert got == {u: items[:3] for u, items in expected.items()}
    stranger = spark.createDataFrame([(1, 2)], "user_id bigint, item_id bigint")
    assert model.predict(stranger).first().predicted == pytest.approx(model.mean)
    assert TasteModel(ratings.limit(0)).predict(stranger).first().predicted == 3.0


def test_busy_users_are_spread_without_changing_related_items(spark):
    rng = random.Random(2)
    rows = [(u, i, rng.choice([1, 2, 5, None])) for u in range(9) for i in range(40) if u == 0 or rng.random() < 0.3]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating int")
    expected = related_items(ratings).collect()
    assert expected
    same_rows(related_items(ratings, share=7).collect(), expected)
    assert related_items(ratings.limit(0)).collect() == []
    even = ratings.withColumn("rating", F.lit(3))
    assert related_items(even).collect() == []


def test_item_ratings_do_not_depend_on_batches_order_or_restarts(spark, scratch):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        op = rng.choice(["insert", "update", "update", "delete"])
        values = (None,) * 4 if op == "delete" else (1, rng.choice([7, 8, 9, None]), rng.choice([1, 4, 5, None]), T0)
        rows.append((i, op, rng.randrange(60), *values, T0))
    current = {r[2]: r for r in rows}
    stars = {}
    for r in current.values():
        if r[1] != "delete" and r[4] is not None and r[5] is not None:
            stars.setdefault(r[4], []).append(r[5])
    expected = [(item, len(s), sum(s) / len(s)) for item, s in stars.items()]
    rows += rows[:50]
    rng.shuffle(rows)
    landing = f"{scratch}/landing"
    for start in (0, 150, 300):
        spark.createDataFrame(rows[start : start + 150], CHANGES).repartition(2).write.mode("append").parquet(landing)
        got = run_item_ratings(spark, landing, f"{scratch}/steps").collect()
    same_rows(got, expected)
    same_rows(run_item_ratings(spark, landing, f"{scratch}/steps").collect(), expected)
    same_rows(run_item_ratings(spark, landing, f"{scratch}/at_once", files_per_batch=100).collect(), expected)


def test_item_ratings_keep_up_with_many_ratings(spark, scratch):
    changes = spark.range(200_000).selectExpr(
        "id AS change_id", "'insert' AS op", "id AS rating_id", "id % 100 AS item_id", "cast(id % 2 AS int) AS rating"
    )
    changes.write.parquet(f"{scratch}/landing")
    began = time.monotonic()
    got = run_item_ratings(spark, f"{scratch}/landing", f"{scratch}/state", files_per_batch=100).collect()
    assert time.monotonic() - began < 60  # seconds; a call of Python per rating takes minutes
    same_rows(got, [(i, 2000, float(i % 2)) for i in range(100)])
