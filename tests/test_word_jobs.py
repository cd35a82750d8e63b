"""Word jobs over the line feed and the text files, against plain Python over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from conftest import duck, same_rows
from spark_tally.plans import survey_jobs as sj
from spark_tally.plans import text_jobs as tj

CONTROL = "".join(map(chr, range(33)))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows_of(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def pieces(line):
    """(position, normalized piece) of a line; trailing empty pieces do not count."""
    if line is None:
        return []
    parts = line.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if " " in line and parts == [""]:
        parts = []
    return [(i, p.strip(CONTROL).lower()) for i, p in enumerate(parts)]


def words(line, stops=("the",)):
    return [w for _, w in pieces(line) if w and w not in stops]


def first_copies(folder):
    first = {}
    for r in rows_of(folder, "line_feed"):
        if r["line_id"] is not None and r["arrived_at"] is not None:
            old = first.get(r["line_id"])
            if old is None or r["arrived_at"] < old["arrived_at"]:
                first[r["line_id"]] = r
    return first.values()


def test_pieces_and_kept_words(spark, folder):
    feed = rows_of(folder, "line_feed")
    every = [(r["line_id"], r["arrived_at"], i, w) for r in feed for i, w in pieces(r["line"])]
    same_rows(tj.normalize_tokens_job(spark, folder).collect(), every)
    kept = [x for x in every if x[3] and x[3] != "the"]
    same_rows(tj.filter_stop_words_job(spark, folder).collect(), kept)
    assert tuple(tj.distinct_words_job(spark, folder).first()) == (len(kept), len({x[3] for x in kept}))


def test_words_per_feed(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    counts = collections.Counter((r["feed"], w) for r in first_copies(folder) for w in words(r["line"]))
    same_rows(tj.words_per_feed_job(spark, folder).select("feed", "word", "count").collect(), [(*k, n) for k, n in counts.items()])


def test_feed_lag_quantiles_lie_at_their_ranks(spark, folder):
    lags = collections.defaultdict(list)
    for r in rows_of(folder, "line_feed"):
        known = r["arrived_at"] is not None and r["event_time"] is not None
        lags[r["feed"]].append((r["arrived_at"] - r["event_time"]).total_seconds() if known else None)
    got = {r["feed"]: r for r in tj.feed_lag_quantiles_job(spark, folder).collect()}
    assert got.keys() == lags.keys()
    for feed, own in lags.items():
        known = sorted(x for x in own if x is not None)
        assert got[feed]["n_rows"] == len(own)
        for name, share in (("lag_p50", 0.5), ("lag_p99", 0.99)):
            if known:
                place, slack = share * len(known), 1 + 0.01 * len(known)
                value = got[feed][name]
                assert sum(x < value - 1e-6 for x in known) <= place + slack
                assert sum(x <= value + 1e-6 for x in known) >= place - slack


def ranked(scored):
    """Ten best (score, count, word, rest) entries with ranks."""
    best = sorted(scored, key=lambda x: (-x[0], -x[1], x[2].encode("utf-8", "surrogatepass")))[:10]
    return list(enumerate(best, 1))


def test_trending_words(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    days = collections.defaultdict(collections.Counter)
    for r in first_copies(folder):
        days[r["event_time"].date()].update(words(r["line"]))
    expected = []
    for day, counts in days.items():
        week = collections.Counter()
        for back in range(1, 8):
            week.update(days.get(day - dt.timedelta(back), {}))
        if week:
            scored = []
            for word, n in counts.items():
                usual = week[word] * counts.total() / week.total()
                scored.append((round((n - usual) / math.sqrt(usual + 1), 6), n, word, week[word]))
            expected += [(day, i, w, n, before, score) for i, (score, n, w, before) in ranked(scored)]
    assert expected
    same_rows(tj.trending_words_job(spark, folder).collect(), expected)


def test_file_keywords(spark, folder):
    latest = {}
    for r in rows_of(folder, "text_files"):
        if r["path"] not in latest or r["modified_at"] > latest[r["path"]][0]:
            latest[r["path"]] = (r["modified_at"], r["content"])
    stops = {
        (r["word"] or "").strip(CONTROL).lower() for r in rows_of(folder, "stop_lists") if r["list_name"] == "english_long"
    }
    files = {
        path: collections.Counter(w for line in re.split("\r\n|\r|\n", content) for w in words(line, stops))
        for path, (_, content) in latest.items()
        if content is not None
    }
    spread = collections.Counter(w for counts in files.values() for w in counts)
    expected = []
    for path, counts in files.items():
        scored = [(round(n * math.log(len(files) / spread[w]), 6), n, w) for w, n in counts.items()]
        expected += [(path, i, w, n, spread[w], score) for i, (score, n, w) in ranked(scored)]
    same_rows(tj.file_keywords_job(spark, folder).collect(), expected)


def test_activity_participation(spark, folder):
    same_rows(sj.activity_participation_job(spark, folder).collect(), duck(sj.ACTIVITY_PARTICIPATION_SQL, folder))
