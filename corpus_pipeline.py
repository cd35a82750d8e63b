"""Turn raw documents into packed training sequences.

The stages run in order, each on all that the one before has kept:

1. toxicity: documents judged toxic go;
2. line_dedup: lines that repeat an earlier line go;
3. near_copies: one document of each group of near copies stays;
4. decontamination: documents that contain a benchmark item go;
5. packing: the rest is packed into sequences.

A stage takes (spark, docs, tables_dir) and returns a DataFrame; its result is written as a
table and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.llm.benchmark_leaks import drop_leaks
from spark_tally.llm.line_dedup import remove_repeated_lines
from spark_tally.llm.near_copies import drop_near_copies
from spark_tally.llm.packing import TOKENIZER_FILE, pack_documents
from spark_tally.llm.tables import stored
from spark_tally.llm.toxicity import drop_toxic
from spark_tally.session import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Learn toxicity from the labelled documents and drop the toxic ones."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines seen before and count the characters of what is left."""
    added = "removed_lines"
    aside = added + "_" * max(map(len, docs.columns))  # where a column of that name in the documents is kept
    cleaned = remove_repeated_lines(docs.withColumnRenamed(added, aside)).drop(added).withColumnRenamed(aside, added)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return drop_near_copies(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left; the tokenizer's folder is named by TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_copies", without_near_copies),
    ("decontamination", without_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
