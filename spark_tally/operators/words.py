"""Word operators: pieces, normalized tokens, stop words, counts, top words, heavy hitters.

Counting is a hash aggregation on the word, so frequent words are combined inside
each task before the shuffle; a word that makes up a third of all tokens still sends
one partial count per task.  Stop lists kept in tables are applied after counting,
to the distinct words, so the join never sees a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spark_tally.operators.revisions import latest_revision
from spark_tally.functions.text import (
    DEFAULT_SEPARATORS,
    DEFAULT_STOP_WORDS,
    is_kept_word,
    normalize,
    normalized_words,
    split_lines,
    split_pieces,
    trim_control,
)

def pieces(
    df: DataFrame,
    line: str = "line",
    keep: Sequence[str] = (),
    separators: str = DEFAULT_SEPARATORS,
    normalized: bool = False,
) -> DataFrame:
    """One row per piece of each line: ``keep`` columns, position (0-based) and token."""
    exploded = df.select(*keep, F.posexplode(split_pieces(F.col(line), separators)).alias("position", "token"))
    token = normalize("token") if normalized else F.col("token")
    return exploded.select(*keep, F.col("position").cast("int").alias("position"), token.alias("token"))


def kept_pieces(
    df: DataFrame,
    line: str = "line",
    keep: Sequence[str] = (),
    separators: str = DEFAULT_SEPARATORS,
    stop_words=DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Normalized pieces without empty ones and stop words; position counts all pieces."""
    normalized = pieces(df, line, keep, separators, normalized=True)
    return normalized.where(is_kept_word("token", stop_words)).withColumnRenamed("token", "word")


def words(
    df: DataFrame,
    line: Column | str = "line",
    keep: Sequence[str] = (),
    separators: str = DEFAULT_SEPARATORS,
    stop_words=DEFAULT_STOP_WORDS,
) -> DataFrame:
    """One row per surviving word: the words are filtered inside the array, then exploded."""
    c = F.col(line) if isinstance(line, str) else line
    return df.select(*keep, F.explode(normalized_words(c, separators, stop_words)).alias("word"))


def word_count(
    df: DataFrame,
    line: Column | str = "line",
    separators: str = DEFAULT_SEPARATORS,
    stop_words=DEFAULT_STOP_WORDS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Occurrences of each normalized word (per ``keys``) over all lines, as BIGINT.

    Pieces are counted as they stand, so that only distinct ones are normalized.
    """
    c = F.col(line) if isinstance(line, str) else line
    found = df.select(*keys, F.explode(split_pieces(c, separators)).alias("__piece"))
    counted = found.groupBy(*keys, "__piece").agg(F.count(F.lit(1)).alias("__n"))
    normalized = words(counted, "__piece", [*keys, "__n"], separators, stop_words)
    return normalized.groupBy(*keys, "word").agg(F.sum("__n").alias("count"))


def normalize_stop_lists(stop_lists: DataFrame, name: str = "list_name", word: str = "word") -> DataFrame:
    """Normalized entries per list: trimmed, lower-cased, without nulls, blanks or repeats."""
    return (
        stop_lists.select(F.col(name).alias("list_name"), normalize(word).alias("word"))
        .where(F.col("word").isNotNull() & (F.col("word") != ""))
        .distinct()
    )


def without_stop_words(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove the words of a stop-word table (column ``word``) from a word-count table.

    The join runs on distinct words only; Spark chooses how from the tables' sizes.
    """
    return counts.join(stop_words.select("word").distinct(), "word", "left_anti")


def word_count_with_stop_table(
    df: DataFrame, stop_words: DataFrame, line: str = "line", separators: str = DEFAULT_SEPARATORS
) -> DataFrame:
    """Word count with stop words taken from a table instead of a literal list."""
    return without_stop_words(word_count(df, line, separators, stop_words=()), stop_words)


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties by word in code-point order, with ranks 1..n.

    ``orderBy().limit()`` plans as a per-task top-n and one merge of n rows per task;
    the rank is numbered over those n rows only.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select("word", "count", rank.cast("int").alias("rank"))


def heavy_hitters(counts: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    The total is a scalar subquery over the same counts; the counts are exact, which
    meets any approximate heavy-hitter bound.
    """
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") >= total * F.lit(share)).select(
        "word", F.col("count").alias("approx_count")
    )


def latest_files(text_files: DataFrame, path: str = "path", order: str = "modified_at") -> DataFrame:
    """The latest readable version of each file: ``path, content`` (null content dropped)."""
    versions = text_files.select(F.col(path).alias("path"), order, "content")
    latest = latest_revision(versions, "path", order)
    return latest.where(F.col("content").isNotNull()).select("path", "content")


def file_lines(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """One row per line of each file: path, line_no (from 1) and the line."""
    return files.select(
        F.col(path).alias("path"),
        F.posexplode(split_lines(F.col(content))).alias("pos", "line"),
    ).select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def lines_per_file(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Per file: its line count and its blank lines, computed without exploding rows."""
    lines = split_lines(F.col(content))
    blank = F.filter(lines, lambda x: trim_control(x) == F.lit(""))
    return files.select(
        F.col(path).alias("path"),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.size(blank).cast("bigint").alias("n_blank"),
    )
