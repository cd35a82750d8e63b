"""Running word counts over text files as they land in a folder.

The file stream source records every path it has processed in its checkpoint, so a
file is read once, in the version that landed first; rewriting it later does not
count it again, and a restart resumes after the last processed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.functions.text import split_lines
from spark_tally.operators.words import word_count
from spark_tally.streaming.feed import run_until_caught_up, word_counts_table
from spark_tally.streaming.sinks import merge_version


def folder_stream(spark: SparkSession, folder: str, bytes_per_batch: int = 16 * 2**30) -> DataFrame:
    """Whole files landing below ``folder`` as a stream of ``content`` values.

    Each batch writes the table of counts anew, so a batch takes as many small files as it can.
    """
    return (
        spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", True)
        .text(folder, wholetext=True)
        .select(F.col("value").alias("content"))
    )


def run_folder_word_count(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """Count the words of newly landed files into a running table; return its latest version."""
    counts = f"{state}/counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(F.explode(split_lines("content")).alias("line"))
        merge_version(spark, counts, batch_id, word_count(lines, "line"), ["word"], {"count": F.sum})

    run_until_caught_up(folder_stream(spark, folder), process, f"{state}/checkpoint")
    return word_counts_table(spark, state)
