"""Words that stand out: in one file against all others, or on one day against the week before.

Both operators work on word counts, never on single words, and rank inside Spark's windows,
whose group limit keeps only the first few rows of a group in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _best(scored: DataFrame, group: str, top: int) -> DataFrame:
    """The ``top`` rows of each group by score, then count, then word, with ranks from 1."""
    order = Window.partitionBy(group).orderBy(F.desc("score"), F.desc("count"), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def file_keywords(counts: DataFrame, n_all: int, top: int = 10) -> DataFrame:
    """The words that characterize each file: count times ln(all files / files with the word).

    ``counts`` has one row (path, word, count) per file and word; ``n_all`` is the number of
    files, those without words included.
    """
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    score = F.round(F.col("count") * F.log(F.lit(n_all) / F.col("n_files")), 6)
    scored = counts.join(spread, "word").withColumn("score", score)
    return _best(scored, "path", top).select("path", "rank", "word", "count", "n_files", "score")


def trending_words(counts: DataFrame, top: int = 10, days: int = 7) -> DataFrame:
    """The words of each day that rise most above their use in the ``days`` days before.

    ``counts`` has one row (day, word, count) per day and word.  The use expected of a word is
    its share of those days' words, scaled to the day; the score is the surplus over it in
    units of its square root.  A day that follows ``days`` days without words has no rows.
    """
    totals = counts.groupBy("day").agg(F.sum("count").alias("day_words"))
    later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day")
    weeks = totals.select(later, "day_words").groupBy("day").agg(F.sum("day_words").alias("week_words"))
    # One word has a row per day at most, so no window partition grows with the text.
    before = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    expected = F.col("before") * F.col("day_words") / F.col("week_words")
    scored = (
        counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .join(totals.join(weeks, "day"), "day")
        .withColumn("score", F.round((F.col("count") - expected) / F.sqrt(expected + 1), 6))
    )
    return _best(scored, "day", top).select("day", "rank", "word", "count", "before", "score")
