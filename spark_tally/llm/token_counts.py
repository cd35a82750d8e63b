"""Count the tokens of documents without moving their words.

A byte-level BPE vocabulary splits a text into pre-tokens (words, numbers, punctuation, white space)
and encodes each by itself, so a text's length is the sum of its pre-tokens' lengths.  Lengths are
looked up in two tiers.  The first is a table of frequent pre-tokens, learned from a bounded
sample of the documents and broadcast; ``FREQUENT`` entries of at most ``LONGEST`` characters
bound its size.  The second is a cache in each Python worker, filled by encoding what the table
lacks.  Both tiers hold exact lengths: they decide how fast a text is counted, never its count.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spark_tally.llm.packing import SPLIT_PATTERN
from spark_tally.session import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
LIMIT = 512
SAMPLE_TEXTS = 5_000
FREQUENT = 100_000
LONGEST = 32
_CACHED = 200_000
_SLICE_CHARS = 2_000_000


class PreTokens:
    """Splits texts as the tokenizer does and keeps the lengths of the pre-tokens it has met."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as described:
            parts = json.load(described)
        splitter = parts["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or parts["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        added = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.marks = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.words = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, int] = {}

    def split(self, text: str | None) -> tuple[int, list[str]]:
        """The number of added tokens that stand in the text, and the pre-tokens between them."""
        if not text:
            return 0, []
        if not self.marks or not self.marks.search(text):
            return 0, self.words.findall(text)
        pieces = self.marks.split(text)
        return len(pieces) - 1, [w for p in pieces for w in self.words.findall(p)]

    def lengths(self, words: set[str], frequent: dict[str, int]) -> dict[str, int]:
        """Tokens of each word: from the table, else from the cache, else by encoding it."""
        found = {w: frequent[w] for w in words & frequent.keys()}
        rare = words - found.keys()
        new = list(rare - self.known.keys())
        fresh = {}
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            fresh.update(zip(some, map(len, self.tokenizer.encode_batch_fast(some, add_special_tokens=False))))
        found.update((w, self.known[w]) for w in rare - fresh.keys())
        found.update(fresh)
        if len(self.known) + len(fresh) > _CACHED:
            self.known.clear()
        if len(fresh) <= _CACHED:
            self.known.update(fresh)
        return found

    def count(self, texts: list[str | None], frequent: dict[str, int]) -> list[int]:
        split = [self.split(text) for text in texts]
        length = self.lengths(set().union(*(words for _, words in split)), frequent).__getitem__
        return [marks + sum(map(length, words)) for marks, words in split]


@cache
def pre_tokens(path: str) -> PreTokens:
    """One per Python worker and vocabulary; Spark reuses its workers, so what it knows outlives a task."""
    return PreTokens(path)


def text_slices(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in lists of about two million characters; a longer text stands alone."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text or "")
        if held >= _SLICE_CHARS:
            yield part
            part, held = [], 0
    if part:
        yield part


def frequent_lengths(texts: DataFrame, tokenizer: str, sample_texts: int = SAMPLE_TEXTS) -> dict[str, int]:
    """Lengths of the most frequent pre-tokens in a sample of about ``sample_texts`` texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = pre_tokens(tokenizer).split
        for frame in frames:
            for part in text_slices(frame["text"]):
                counts = Counter()
                for text in part:
                    counts.update(w for w in split(text)[1] if len(w) <= LONGEST)
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    share = sample_texts / max(texts.count(), 1)
    sample = texts if share >= 1 else texts.sample(share, seed=0)
    words = sample.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word").toArrow()["word"].to_pylist()
    return PreTokens(tokenizer).lengths(set(top), {})


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) to the documents.

    ``docs`` has a column text; columns of the added names are replaced and all others stay.
    ``tokenizer`` is the JSON file of a byte-level BPE vocabulary that every executor can read.  Whole texts
    are counted, without truncation; an added token such as <|endoftext|> that stands in a text is one token.
    Null and empty texts have none, repeated rows are counted each, and an empty table gives an empty one.
    """
    texts = docs.select("text")
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(texts, tokenizer, sample_texts))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = pre_tokens(tokenizer)
        for batch in batches:
            counts = [n for part in text_slices(batch) for n in words.count(part, table.value)]
            yield pd.Series(counts, dtype="int64")

    counted = docs.withColumns({
        "n_bytes": F.octet_length(F.coalesce("text", F.lit(""))).cast("long"),
        "n_tokens": tokens("text"),
    })
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; the tokenizer's folder defaults to TOKENIZER_DIR."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
