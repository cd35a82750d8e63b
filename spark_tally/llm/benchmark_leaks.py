"""Test items inside training documents: MinHash containment search, then exact checks.

An item counts as leaked into a document if the document holds at least 80 % of the item's
distinct five-word shingles, anywhere in its text.  Items are short and documents long, so
the two sets say nothing about each other's size; the search therefore sketches
the items alone.  They are partitioned by size, and each partition keeps as many of an item's
smallest shingle hashes (its MinHash sketch) as the item may miss, plus one.  A document that
contains enough of an item then holds at least one hash of its sketch: no match is lost.
Each candidate is verified on the shingles' words.

Documents are read once per block of items and never shuffled.  Blocks are of bounded size,
so that one fits in memory, however large the benchmark.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.llm.shingles import WordHashes, shingle_keys, words_of
from spark_tally.session import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BLOCK_CHARS = 16_000_000
_FILTER = np.uint64((1 << 20) - 1)


class ItemIndex:
    """Sketches of one block of items, by size partition, and the items' shingles."""

    def __init__(self, texts: list[str | None], size: int, least: float):
        self.size, self.least = size, least
        self.shingles = [_shingle_words(words_of(t), size) for t in texts]
        self.hashes = WordHashes()
        rows: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, own in enumerate(self.shingles):
            if own:
                keys = sorted({int(shingle_keys(self.hashes.of(list(s)), size)[0]) for s in own})
                for key in keys[: missable(len(own), least) + 1]:
                    rows[len(own).bit_length()].append((key, item))
        self.partitions = []
        for length, sketch in sorted(rows.items()):
            keys, items = np.array(sorted(sketch), dtype=np.uint64).T
            likely = np.zeros(int(_FILTER) + 1, bool)
            likely[keys & _FILTER] = True
            self.partitions.append((math.ceil(least * 2 ** (length - 1)), likely, keys, items.astype(int)))

    def find(self, text: str | None) -> list[tuple[int, float]]:
        """(item, containment) for every item that the text contains."""
        words = words_of(text)
        found = shingle_keys(self.hashes.of(words), self.size)
        candidates: set[int] = set()
        for fewest, likely, keys, items in self.partitions:
            if len(found) >= fewest:
                here = np.unique(found[likely[found & _FILTER]])
                for start, end in zip(np.searchsorted(keys, here), np.searchsorted(keys, here, "right")):
                    candidates.update(items[start:end].tolist())
        if not candidates:
            return []
        own = _shingle_words(words, self.size)
        shares = ((i, len(self.shingles[i] & own) / len(self.shingles[i])) for i in sorted(candidates))
        return [(i, share) for i, share in shares if share >= self.least]


def missable(count: int, least: float) -> int:
    """How many of ``count`` shingles may be missing at a containment of ``least``."""
    return count - math.ceil(least * count - 1e-9)


def _shingle_words(words: list[str], size: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(size))))


def _blocks(items: DataFrame, text_col: str, chars: int) -> list[DataFrame]:
    total = items.agg(F.sum(F.length(text_col))).first()[0] or 0
    count = 1 + total // chars
    part = F.pmod(F.xxhash64(text_col), F.lit(count))
    return [items.where(part == i) for i in range(count)] if count > 1 else [items]


def contained_items(text: Column, index: ItemIndex) -> Column:
    """Array of (item, containment) for the items of one block that a text contains."""

    @F.pandas_udf("array<struct<item: int, containment: double>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item": i, "containment": c} for i, c in index.find(t)] for t in texts], dtype=object)

    return find(text)


def find_leaks(
    docs: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS, least: float = CONTAINMENT,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return (doc_id, item_id, containment) for each document row and item it contains.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Null and empty texts, and items
    of fewer than five words, match nothing: they are too short to tell.  Repeated rows on
    either side are each reported.  Null ids are kept.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    found = []
    for block in _blocks(items, "text", block_chars):
        rows = block.select("item_id", "text").collect()  # at most about block_chars characters
        index = ItemIndex([r.text for r in rows], size, least)
        if not index.partitions:
            continue
        hits = docs.select("doc_id", F.explode(contained_items(F.col("text"), index)).alias("hit"))
        named = docs.sparkSession.createDataFrame(
            [(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {kind}"
        )
        found.append(
            hits.select("doc_id", "hit.*").join(F.broadcast(named), "item").select("doc_id", "item_id", "containment")
        )
    if not found:
        return docs.select(
            "doc_id", F.lit(None).cast(kind).alias("item_id"), F.lit(None).cast("double").alias("containment")
        ).where(F.lit(False))
    return reduce(DataFrame.union, found)


def drop_leaks(
    docs: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS, least: float = CONTAINMENT,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns.

    Null and empty texts contain none and stay, and so do repeated rows.
    """
    for block in _blocks(items, "text", block_chars):
        index = ItemIndex([r.text for r in block.select("text").collect()], size, least)
        docs = docs.where(F.size(contained_items(F.col("text"), index)) == 0)
    return docs


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
