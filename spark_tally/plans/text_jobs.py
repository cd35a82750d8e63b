"""Jobs over text: the line feed, folders of text files and stop-word lists.

Word rules everywhere: split at spaces, trim U+0000-U+0020, lower-case, drop empty
pieces and the stop word 'the' (unless a job says otherwise).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.functions.text import is_blank, normalized_words
from spark_tally.functions.time import wall_clock_micros
from spark_tally.operators.lateness import flag_late
from spark_tally.operators.aggregates import approx_quantiles, count_by_key, predicate_share
from spark_tally.operators.keywords import file_keywords, trending_words
from spark_tally.operators.sketches import daily_sketches, rolling_distinct
from spark_tally.operators.words import (
    file_lines,
    heavy_hitters,
    kept_pieces,
    latest_files,
    lines_per_file,
    normalize_stop_lists,
    pieces,
    top_words,
    without_stop_words,
    word_count,
    word_count_with_stop_table,
)
from spark_tally.session import fresh_folder, read_table
from spark_tally.streaming.feed import first_arrivals
from spark_tally.sources.text import TextFiles, parse_tuples, read_lines, write_tuples

# Separators that also split at punctuation and line ends: space, tab, line feed,
# carriage return, comma, period, semicolon and exclamation mark.
PUNCTUATION_SEPARATORS = " \t\n\r,.;!"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "line_feed")


# ---------------------------------------------------------------- line feed


def split_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pieces(feed(spark, tables_dir), "line", ["line_id", "arrived_at"])


def normalize_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pieces(feed(spark, tables_dir), "line", ["line_id", "arrived_at"], normalized=True)


def filter_stop_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kept_pieces(feed(spark, tables_dir), "line", ["line_id", "arrived_at"])


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(feed(spark, tables_dir), "line")


def stop_list_word_count_job(spark: SparkSession, tables_dir: str, list_name: str = "english_short") -> DataFrame:
    """Word count with the stop words of one named list from the stop-list table."""
    stops = normalize_stop_lists(read_table(spark, tables_dir, "stop_lists")).where(
        F.col("list_name") == F.lit(list_name)
    )
    return word_count_with_stop_table(feed(spark, tables_dir), stops, "line")


def count_by_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by_key(feed(spark, tables_dir), "feed", "n_rows")


def top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words(word_count(feed(spark, tables_dir), "line"), 100)


def words_per_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per feed over distinct lines: each line id counted once."""
    distinct_lines = first_arrivals(feed(spark, tables_dir))
    return word_count(distinct_lines, "line", keys=["feed"])


def trending_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten words that rise most above the week before; each line id counts once."""
    lines = first_arrivals(feed(spark, tables_dir)).where("event_time is not null")
    return trending_words(word_count(lines.withColumn("day", F.to_date("event_time")), "line", keys=["day"]))


def distinct_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = word_count(feed(spark, tables_dir), "line")
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"),
    )


def rolling_vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate vocabulary of the last day, week and four weeks, answered from one written summary per day."""
    target = fresh_folder(spark, "daily-words")
    daily_sketches(feed(spark, tables_dir)).write.parquet(target)
    return rolling_distinct(spark.read.schema("day date, sketch binary").parquet(target))


def approx_words_per_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and approximate distinct words per feed, in one aggregation.

    ``posexplode_outer`` keeps a row for a line without words, so the first element of
    every line (or its null placeholder) counts the feed's rows.
    """
    exploded = feed(spark, tables_dir).select(
        "feed", F.posexplode_outer(normalized_words(F.col("line"))).alias("pos", "word")
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.groupBy("feed").agg(
        F.count_if(first).alias("n_rows"),
        F.approx_count_distinct("word", 0.01).alias("words"),
    )


def heavy_hitters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitters(word_count(feed(spark, tables_dir), "line"), 0.001)


def blank_line_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predicate_share(feed(spark, tables_dir), is_blank("line"))


def feed_lag_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 99th percentile of arrival delay in seconds per feed."""
    lag = (wall_clock_micros("arrived_at") - wall_clock_micros("event_time")) / F.lit(1e6)
    return approx_quantiles(
        feed(spark, tables_dir).select("feed", lag.alias("lag")),
        ["feed"], F.col("lag"), {"lag_p50": 0.5, "lag_p99": 0.99}, count_as="n_rows",
    )


def late_share_by_feed_job(spark: SparkSession, tables_dir: str, delay_hours: int = 2) -> DataFrame:
    """Per feed: rows, rows behind the event-time watermark, and their share.

    Lateness is exact per row (the greatest event time among strictly earlier
    arrivals), computed over the whole table with the bounded prefix maxima of
    :mod:`spark_tally.operators.lateness`; it helps choose a watermark delay.
    """
    flagged = flag_late(feed(spark, tables_dir).select("feed", "event_time", "arrived_at"), delay_hours)
    return flagged.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("late").alias("n_late")
    ).select("feed", "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share"))


def feed_counts_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per feed written as '(feed,count)' text lines, then read back."""
    target = fresh_folder(spark, "feed-counts")
    write_tuples(count_by_key(feed(spark, tables_dir), "feed", "n_rows"), "feed", "n_rows", target)
    return read_lines(spark, target)


# ---------------------------------------------------------------- stop lists


def normalize_stop_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_stop_lists(read_table(spark, tables_dir, "stop_lists"))


# ---------------------------------------------------------------- text files


def inbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest readable version of each file listed in the ``text_files`` table."""
    return latest_files(read_table(spark, tables_dir, "text_files"))


def lines_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_per_file(inbox_files(spark, tables_dir))


def file_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document-term counts: occurrences of each word per file."""
    lines = file_lines(inbox_files(spark, tables_dir))
    return word_count(lines, "line", keys=["path"])


def file_keywords_job(spark: SparkSession, tables_dir: str, list_name: str = "english_long") -> DataFrame:
    """The ten words that set each file apart, without the stop words of one named list."""
    files = inbox_files(spark, tables_dir)
    stops = normalize_stop_lists(read_table(spark, tables_dir, "stop_lists")).where(F.col("list_name") == list_name)
    counts = word_count(file_lines(files), "line", stop_words=(), keys=["path"])
    return file_keywords(without_stop_words(counts, stops), files.count())


def custom_separator_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over whole-file text with punctuation and line ends as separators."""
    return word_count(inbox_files(spark, tables_dir), "content", separators=PUNCTUATION_SEPARATORS)


# ---------------------------------------------------------------- folder applications


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of text files as one row per line: path below the folder, line_no, line."""
    return TextFiles(spark, folder, root=folder).lines()


def count_folder_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row: the readable files below some paths or patterns, and their total number of lines.

    Spark's scans pass over empty files; they are told by the difference between all files and those with content.
    """
    files = TextFiles(spark, paths, skip_unreadable=True)
    every = spark.read.option("recursiveFileLookup", True).text(paths if isinstance(paths, str) else list(paths))
    n_empty = len(set(every.inputFiles())) - files.find("binaryFile").count()
    return files.line_counts().agg(
        (F.count(F.lit(1)) + n_empty).alias("n_files"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )


def count_folder_words(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Count the words of a folder's lines and write '(word,count)' lines to ``target``.

    Returns the counts read back from the written folder.
    """
    counts = word_count(scan_folder(spark, source), "line")
    write_tuples(counts, "word", "count", target)
    return parse_tuples(read_lines(spark, target), "word", "count")


# ---------------------------------------------------------------- reference SQL (DuckDB)

COUNT_BY_FEED_SQL = "SELECT feed, count(*) AS n_rows FROM line_feed GROUP BY feed"

FEED_COUNTS_SINK_SQL = "SELECT '(' || feed || ',' || count(*) || ')' AS value FROM line_feed GROUP BY feed"

BLANK_LINE_SHARE_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE blank) AS n_matches,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE blank))::DOUBLE / count(*) END AS share
FROM (SELECT line IS NULL OR regexp_full_match(line, '[\\x00-\\x20]*') AS blank FROM line_feed) b
"""

LATE_SHARE_BY_FEED_SQL = """
SELECT feed, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late,
       (count(*) FILTER (WHERE late))::DOUBLE / count(*) AS late_share
FROM (SELECT feed, coalesce(event_time < max(event_time) OVER (
               ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
             ) - INTERVAL 2 HOURS, false) AS late
      FROM line_feed) f
GROUP BY feed
"""

# Latest readable version of each listed file.
LATEST_FILES_SQL = """
SELECT path, content FROM (
  SELECT path, content, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS r
  FROM text_files) t
WHERE r = 1 AND content IS NOT NULL
"""

# Lines of each latest file: split at CR LF, CR or LF; a final terminator adds no line.
FILE_LINES_SQL = f"""
SELECT path, CAST(i AS BIGINT) AS line_no, parts[i] AS line
FROM (SELECT path, parts, generate_series(1, len(parts) - CASE WHEN content = '' OR right(content, 1) IN (chr(10), chr(13))
                                                             THEN 1 ELSE 0 END) AS s
      FROM (SELECT path, content, regexp_split_to_array(content, '\\r\\n|\\r|\\n') AS parts
            FROM ({LATEST_FILES_SQL}) f) p) g, unnest(s) AS u(i)
"""

LINES_PER_FILE_SQL = f"""
SELECT f.path, count(l.line_no) AS n_lines,
       count(l.line_no) FILTER (WHERE regexp_full_match(l.line, '[\\x00-\\x20]*')) AS n_blank
FROM ({LATEST_FILES_SQL}) f LEFT JOIN ({FILE_LINES_SQL}) l ON f.path = l.path
GROUP BY f.path
"""

LINE_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM ({LATEST_FILES_SQL}) f) AS n_files,
       (SELECT count(*) FROM ({FILE_LINES_SQL}) l) AS n_lines
"""
