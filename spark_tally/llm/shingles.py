"""Word shingles as 64-bit numbers, made a whole text at a time."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"\w+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_KNOWN_WORDS = 100_000
_SLICE_ROWS = 2_000


def words_of(text: str | None) -> list[str]:
    """Lower-case words, without punctuation; a null text has none."""
    return _WORD.findall((text or "").lower())


def slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that what is built from one stays small."""
    for frame in frames:
        for at in range(0, len(frame), _SLICE_ROWS):
            yield frame.iloc[at : at + _SLICE_ROWS]


def _count_slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in slices(frames):
        counts = Counter()
        for text in frame["text"]:
            counts.update(words_of(text))
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def word_counts(docs: DataFrame) -> DataFrame:
    """Return (word, n): how often each word occurs in the column ``text``."""
    counts = docs.select("text").mapInPandas(_count_slices, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


class WordHashes(dict):
    """Hash of each word; a cache that starts afresh when it is full."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """One number per run of ``size`` word hashes, in order; none if there are fewer words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    keys = hashes[:count].copy()
    for i in range(1, size):
        keys *= _STEP
        keys += hashes[i : i + count]
    keys ^= keys >> np.uint64(31)
    keys *= _STEP
    return keys
