"""Splitting, normalizing and counting words, and splitting file content into lines."""

from __future__ import annotations

import collections
import re

import pytest

from conftest import same_rows
from spark_tally.functions.text import CONTROL_AND_SPACE, split_lines, split_pieces
from spark_tally.operators.words import (
    file_lines,
    lines_per_file,
    normalize_stop_lists,
    word_count,
    word_count_with_stop_table,
)
from spark_tally.plans import text_jobs as tj


def java_split(s, seps=" "):
    """Pieces between separators; trailing empty pieces dropped; no separator: the text itself."""
    cls = "[" + re.escape(seps) + "]"
    if not re.search(cls, s):
        return [s]
    parts = re.split(cls, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def brute_words(line, seps=" ", stops=("the",)):
    if line is None:
        return []
    out = (p.strip(CONTROL_AND_SPACE).lower() for p in java_split(line, seps))
    return [w for w in out if w and w not in stops]


WORD_CASES = [
    (["The cat  the CAT", "", "cat, dog"], " ", ["the"], {"cat": 2, "cat,": 1, "dog": 1}),
    (["\tcat\t a\tb", "x\ny"], " ", ["the"], {"cat": 1, "a\tb": 1, "x\ny": 1}),
    (["a.b|a]c^d-e\\f.."], ".|]^-\\", [], {"a": 2, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1}),
    (["New York, AND ,new york,the"], ",", [" And "], {"new york": 2, "the": 1}),
    (["ÉTÉ été Straße"], " ", ["the"], {"été": 2, "straße": 1}),
    (["the THE", "   "], " ", ["the"], {}),
    (["ΣΟΦΑΣ İlka", None], " ", ["the"], {"σοφας": 1, "i̇lka": 1}),
]


@pytest.mark.parametrize("lines,seps,stops,expected", WORD_CASES)
def test_word_count_cases(spark, lines, seps, stops, expected):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = word_count(df, "line", separators=seps, stop_words=stops).collect()
    assert {r["word"]: r["count"] for r in got} == expected


def test_split_pieces_follows_the_piece_rule(spark):
    lines = ["a  b  ", "  ", "", " a", "abc", "a b", None, "   x"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(split_pieces("line")).collect()]
    assert got == [java_split(x) if x is not None else None for x in lines]


def test_empty_separator_set_is_rejected(spark):
    with pytest.raises(ValueError):
        split_pieces("line", "")


LINE_CASES = [
    ("", []),
    ("\n", [""]),
    ("a\nb", ["a", "b"]),
    ("a\n\nb\n", ["a", "", "b"]),
    ("a\r\nb\rc\n", ["a", "b", "c"]),
    ("﻿head\r\n\r\nx", ["﻿head", "", "x"]),
    ("a\r", ["a"]),
    ("a\r\r\n", ["a", ""]),
]


@pytest.mark.parametrize("content,lines", LINE_CASES)
def test_split_lines(spark, content, lines):
    df = spark.createDataFrame([(content,)], "content string")
    assert df.select(split_lines("content")).first()[0] == lines


def test_lines_per_file_counts_blank_lines(spark):
    df = spark.createDataFrame([("f", "a\n \t\n\nb"), ("e", "")], "path string, content string")
    assert sorted(tuple(r) for r in lines_per_file(df).collect()) == [("e", 0, 0), ("f", 4, 2)]


def test_stop_list_normalization(spark):
    rows = [("l", " And "), ("l", "THE"), ("l", ""), ("l", None), ("l", "the"), ("m", "\t"), ("n", "ΣΟΦΑΣ")]
    df = spark.createDataFrame(rows, "list_name string, word string")
    assert sorted(tuple(r) for r in normalize_stop_lists(df).collect()) == [
        ("l", "and"), ("l", "the"), ("n", "σοφας")
    ]


@pytest.fixture(scope="module")
def feed_rows(spark, tables):
    return tj.feed(spark, tables).select("line_id", "feed", "line", "arrived_at").collect()


def test_word_count_matches_brute_force(spark, tables, feed_rows):
    expected = collections.Counter(w for r in feed_rows for w in brute_words(r["line"]))
    same_rows(tj.word_count_job(spark, tables).collect(), expected.items())


def test_split_tokens_match_brute_force(spark, tables, feed_rows):
    expected = [
        (r["line_id"], r["arrived_at"], i, p)
        for r in feed_rows if r["line"] is not None
        for i, p in enumerate(java_split(r["line"]))
    ]
    same_rows(tj.split_tokens_job(spark, tables).collect(), expected)


def test_stop_list_word_count_matches_brute_force(spark, tables, feed_rows):
    stop_rows = spark.read.parquet(f"{tables}/stop_lists.parquet").collect()
    stops = {
        r["word"].strip(CONTROL_AND_SPACE).lower()
        for r in stop_rows if r["list_name"] == "english_short" and r["word"] is not None
    } - {""}
    expected = collections.Counter(w for r in feed_rows for w in brute_words(r["line"], stops=stops))
    same_rows(tj.stop_list_word_count_job(spark, tables).collect(), expected.items())


def test_top_words_and_heavy_hitter_bounds(spark, tables, feed_rows):
    counts = collections.Counter(w for r in feed_rows for w in brute_words(r["line"]))
    total = sum(counts.values())
    top = tj.top_words_job(spark, tables).collect()
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))[:100]
    assert [(r["word"], r["count"], r["rank"]) for r in top] == [(w, c, i + 1) for i, (w, c) in enumerate(ranked)]
    hitters = {r["word"]: r["approx_count"] for r in tj.heavy_hitters_job(spark, tables).collect()}
    for word, c in counts.items():
        if c >= 0.001 * total:
            assert word in hitters
    for word, c in hitters.items():
        assert counts[word] >= 0.0005 * total and abs(c - counts[word]) <= 0.0005 * total


def test_approx_distinct_words_within_five_percent(spark, tables, feed_rows):
    exact = collections.defaultdict(set)
    rows = collections.Counter()
    for r in feed_rows:
        rows[r["feed"]] += 1
        exact[r["feed"]].update(brute_words(r["line"]))
    for r in tj.approx_words_per_feed_job(spark, tables).collect():
        assert r["n_rows"] == rows[r["feed"]]
        n = len(exact[r["feed"]])
        assert abs(r["words"] - n) <= 0.05 * n


def test_file_jobs_match_brute_force(spark, tables):
    import pandas as pd

    tf = pd.read_parquet(f"{tables}/text_files.parquet").sort_values("modified_at")
    latest = tf.groupby("path").tail(1)
    latest = latest[latest.content.notna()]

    def lines_of(c):
        if c == "":
            return []
        parts = re.split("\r\n|\r|\n", c)
        return parts[:-1] if c[-1] in "\r\n" else parts

    per_file = collections.Counter(
        (p, w) for p, c in zip(latest.path, latest.content) for ln in lines_of(c) for w in brute_words(ln)
    )
    same_rows(tj.file_word_counts_job(spark, tables).collect(), [(p, w, n) for (p, w), n in per_file.items()])
    seps = tj.PUNCTUATION_SEPARATORS
    custom = collections.Counter(w for c in latest.content for w in brute_words(c, seps))
    got = tj.custom_separator_word_count_job(spark, tables).collect()
    same_rows(got, custom.items())
    assert not any(ch in r["word"] for r in got for ch in seps)


def test_with_stop_table_equals_literal_list(spark):
    df = spark.createDataFrame([("a the An and x",), ("AND",)], "line string")
    stops = spark.createDataFrame([("the",), ("and",)], "word string")
    a = word_count_with_stop_table(df, stops).collect()
    b = word_count(df, stop_words=["the", "and"]).collect()
    same_rows(a, b)


FEED_SQL = [
    (tj.count_by_feed_job, tj.COUNT_BY_FEED_SQL),
    (tj.feed_counts_sink_job, tj.FEED_COUNTS_SINK_SQL),
    (tj.blank_line_share_job, tj.BLANK_LINE_SHARE_SQL),
    (tj.late_share_by_feed_job, tj.LATE_SHARE_BY_FEED_SQL),
    (tj.lines_per_file_job, tj.LINES_PER_FILE_SQL),
    (lambda spark, d: file_lines(tj.inbox_files(spark, d)), tj.FILE_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", FEED_SQL, ids=[j.__name__ if j.__name__ != "<lambda>" else "file_lines" for j, _ in FEED_SQL])
@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_feed_jobs_match_reference_sql(spark, request, folder, job, sql):
    from conftest import duck

    tables_dir = request.getfixturevalue(folder)
    same_rows(job(spark, tables_dir).collect(), duck(sql, tables_dir))
