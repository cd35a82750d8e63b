"""Score documents by how well each word is predicted from the words on both sides.

A small network reads the two words before and the two after a gap and gives a probability
to every word class for the gap.  Frequent words are classes of their own, all others share classes
by their hash, and a word's probability is its class's times its share of the class.  The number of
classes grows with the vocabulary.  A class is predicted in two steps, its row and then its column in
a square, so a large vocabulary stays cheap.  The network starts from the classes' shares of the
corpus and learns what the neighbours add.

Texts are turned into classes once, as two or four bytes a word.  The network is trained where they lie: every partition masks some words of each of its
texts, learns to fill the gaps, and hands in its weights; their mean over all masked words
starts the next round.  The rounds together mask every word once.  A document's score is the sum of the log-probabilities of all its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.llm.shingles import slices, word_counts, words_of
from spark_tally.llm.tables import stored
from spark_tally.session import read_table

LEAST_SIDE = 64  # classes are the cells of a square
UNSEEN = 0.5  # counts as so many occurrences of a word that the corpus lacks
REACH = 2
AROUND = np.array([d for d in range(-REACH, REACH + 1) if d])
WIDTH = 16
HIDDEN = 32
BATCH = 2048
RATE = 0.05
ROUNDS = 2


def side_for(words: int) -> int:
    """Side of the square of classes: eight classes for each unit of the vocabulary's root."""
    return max(LEAST_SIDE, math.ceil(math.sqrt(8 * math.sqrt(words))))


def frequent(side: int) -> int:
    """How many words have a class of their own."""
    return 3 * side * side // 4


def code(side: int) -> str:
    """Type of a class in an encoded text; the number after the last class is padding."""
    return "<u2" if side * side < 1 << 16 else "<u4"


class WordClasses(dict):
    """Class of each word: its own if it is frequent, else one shared by hash.

    ``shares`` has each class's logarithmic share of its row, and each row's of the corpus;
    ``totals`` how many words of the corpus fall into each class that is shared.  ``counts`` is the
    table (key, n) of how often each word occurs; it stays where the classes were made.
    """

    counts: DataFrame | None = None

    def __init__(self, words: dict[str, int], totals: np.ndarray, shares: tuple[np.ndarray, np.ndarray]):
        super().__init__(words)
        self.totals, self.shares, self.side = totals, shares, len(shares[0])
        self.own = frequent(self.side)

    @classmethod
    def counted(cls, counts: dict[str, int], totals: np.ndarray, side: int) -> WordClasses:
        cells = np.full(side * side, 0.5)
        cells[: len(counts)] += list(counts.values())
        cells[frequent(side) :] += totals
        square = cells.reshape(side, side)
        rows = square.sum(1, keepdims=True)
        shares = np.log(rows[:, 0] / rows.sum()).astype(np.float32), np.log(square / rows).astype(np.float32)
        return cls({word: i for i, word in enumerate(counts)}, totals, shares)

    def __reduce__(self):
        return WordClasses, (dict(self), self.totals, self.shares)

    def __missing__(self, word: str) -> int:
        return self.own + word_key(word) % len(self.totals)

    def of(self, words: list[str]) -> bytes:
        """Classes of words in order, as little-endian numbers."""
        return np.fromiter(map(self.__getitem__, words), code(self.side), len(words)).tobytes()


def word_key(word: str) -> int:
    """Hash of a word as a signed 64-bit number."""
    return (xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) ^ 1 << 63) - (1 << 63)


class GapNetwork:
    """Weights, forward pass and training of the window network."""

    def __init__(self, shares: tuple[np.ndarray, np.ndarray], flat: np.ndarray | None = None):
        self.row_share, self.column_share = shares
        self.side = side = len(self.row_share)
        self.pad = side * side
        shapes = {
            "embed": (self.pad + 1, WIDTH), "inner": (2 * REACH * WIDTH, HIDDEN), "bias": (HIDDEN,),
            "row": (HIDDEN, side), "row_bias": (side,), "told": (side, HIDDEN),
            "column": (HIDDEN, side), "column_bias": (side,),
        }
        if flat is None:
            rng = np.random.default_rng(0)
            flat = np.concatenate(
                [(rng.normal(0, 0.1, s) if len(s) > 1 else np.zeros(s)).ravel() for s in shapes.values()]
            )
        self.flat = flat.astype(np.float32)
        self.w, at = {}, 0
        for name, shape in shapes.items():
            size = int(np.prod(shape))
            self.w[name] = self.flat[at : at + size].reshape(shape)
            at += size
        self.seen = {name: np.full(shape, 1e-6, np.float32) for name, shape in shapes.items()}

    def forward(self, around: np.ndarray, target: np.ndarray):
        """Layers and the odds of each row and column; last, the log-probability of each target."""
        w = self.w
        joined = w["embed"][around].reshape(len(around), -1)
        hidden = np.tanh(joined @ w["inner"] + w["bias"])
        row, column = np.divmod(target, self.side)
        told = hidden + w["told"][row]
        rows, row_log = _odds(hidden @ w["row"] + (w["row_bias"] + self.row_share), row)
        columns, column_log = _odds(told @ w["column"] + (w["column_bias"] + self.column_share)[row], column)
        return joined, hidden, told, rows, columns, row_log + column_log

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Per text the sum of the log-probabilities of all its words, each predicted from both sides."""
        line, ends = _in_line(texts, self.side)
        totals = np.zeros(len(texts))
        for at in range(0, len(line), BATCH):
            gaps = at + np.flatnonzero(line[at : at + BATCH] != self.pad)
            if len(gaps):
                found = self.forward(line[gaps[:, None] + AROUND], line[gaps])[-1]
                np.add.at(totals, np.searchsorted(ends, gaps, side="right"), found.astype(float))
        return totals

    def learn(self, around: np.ndarray, target: np.ndarray) -> None:
        """One step of adaptive gradient descent."""
        w = self.w
        joined, hidden, told, d_row, d_column, _ = self.forward(around, target)
        row, column = np.divmod(target, self.side)
        each = np.arange(len(target))
        d_row[each, row] -= 1
        d_column[each, column] -= 1
        d_told = d_column @ w["column"].T
        d_inner = (d_row @ w["row"].T + d_told) * (1 - hidden * hidden)
        d_joined = (d_inner @ w["inner"].T).reshape(-1, WIDTH)
        in_row = (np.arange(self.side)[:, None] == row).astype(np.float32)
        grads = {
            "inner": joined.T @ d_inner, "bias": d_inner.sum(0), "row": hidden.T @ d_row, "row_bias": d_row.sum(0),
            "column": told.T @ d_column, "column_bias": d_column.sum(0), "told": in_row @ d_told,
            "embed": np.stack([np.bincount(around.ravel(), d, self.pad + 1) for d in d_joined.T], 1).astype(np.float32),
        }
        for name, grad in grads.items():
            grad /= len(target)
            self.seen[name] += grad * grad
            w[name] -= RATE * grad / np.sqrt(self.seen[name])


def _odds(scores: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each line of scores, and the logarithm of the target's."""
    scores -= scores.max(1, keepdims=True)
    wanted = scores[np.arange(len(target)), target]
    np.exp(scores, out=scores)
    total = scores.sum(1)
    scores /= total[:, None]
    return scores, wanted - np.log(total)


def _in_line(texts: list[bytes], side: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' classes in one array, with padding before, between and after; and each text's end."""
    kind = np.dtype(code(side))
    pad = np.full(REACH, side * side, kind).tobytes()
    line = np.frombuffer(pad + pad.join(texts) + pad, kind)
    return line, np.cumsum([len(t) // kind.itemsize + REACH for t in texts])


def word_classes(docs: DataFrame) -> WordClasses:
    """Classes by the word counts of all texts: the most frequent words get their own."""
    counts = stored(word_counts(docs), "words")
    side = side_for(counts.count())
    top = {r.word: r.n for r in counts.orderBy(F.desc("n"), "word").limit(frequent(side)).collect()}
    totals = np.zeros(side * side - frequent(side))

    def keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"key": [word_key(w) for w in frame["word"]], "n": frame["n"], "own": frame["word"].isin(top)})

    keys = stored(counts.mapInPandas(keyed, "key long, n long, own boolean").where("not own").select("key", "n"), "keys")
    for r in keys.groupBy(F.pmod("key", F.lit(len(totals))).alias("i")).agg(F.sum("n").alias("n")).collect():
        totals[r.i] = r.n
    classes = WordClasses.counted(top, totals, side)
    classes.counts = keys
    return classes


def encode(docs: DataFrame, classes: WordClasses) -> DataFrame:
    """Return (doc_id, row, words, shared): the classes of each text's words, and the keys of those that share one.

    Stored, as training reads them repeatedly; ``row`` tells repeated documents apart.
    """

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        for frame in slices(frames):
            texts = [words_of(t) for t in frame["text"]]
            yield pd.DataFrame({
                "doc_id": pd.Series([None if pd.isna(d) else int(d) for d in frame["doc_id"]], dtype=object),
                "row": np.arange(row, row + len(texts)),
                "words": [classes.of(words) for words in texts],
                "shared": [np.array([word_key(w) for w in words if w not in classes], np.int64) for words in texts],
            })
            row += len(texts)

    schema = "doc_id long, row long, words binary, shared array<long>"
    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(encoded, schema), "classes")


def masked(dice: np.random.Generator, count: int, turn: int, rounds: int) -> np.ndarray:
    """Which of ``count`` words are masked in this turn; with equal dice, each is in exactly one of the rounds."""
    return dice.integers(rounds, size=count) == turn


def _train(shares: tuple[np.ndarray, np.ndarray], start: np.ndarray, turn: int, rounds: int):
    """Per partition: weights times masked words, and the number of masked words, by position."""

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net, done = GapNetwork(shares, start), 0
        dice, step = np.random.default_rng(TaskContext.get().partitionId()), BATCH * rounds
        for frame in frames:
            line, _ = _in_line(list(frame["words"]), net.side)
            for at in range(0, len(line), step):
                part = line[at : at + step]
                gaps = at + np.flatnonzero(masked(dice, len(part), turn, rounds) & (part != net.pad))
                if len(gaps):
                    net.learn(line[gaps[:, None] + AROUND], line[gaps])
                    done += len(gaps)
        if done:
            yield pd.DataFrame({"i": np.arange(len(net.flat)), "w": net.flat.astype(float) * done, "n": done})

    return train


def train_network(encoded: DataFrame, classes: WordClasses, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the network after ``rounds`` passes over all texts; untrained if there are no words."""
    flat = GapNetwork(classes.shares).flat
    for turn in range(rounds):
        parts = encoded.select("words").mapInPandas(_train(classes.shares, flat, turn, rounds), "i int, w double, n long")
        mean = parts.groupBy("i").agg((F.sum("w") / F.sum("n")).alias("w")).collect()  # one row per weight
        for r in mean:
            flat[r.i] = r.w
    return flat


def score_documents(encoded: DataFrame, classes: WordClasses, flat: np.ndarray) -> DataFrame:
    """Return (doc_id, n_words, log_likelihood, per_word) for every row of ``encoded``.

    Null and empty texts have no words, a log-likelihood of 0 and no value per word.
    """
    shares, width = classes.shares, np.dtype(code(classes.side)).itemsize
    dealt = np.r_[np.zeros(classes.own), np.log(classes.totals + UNSEEN)]

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = GapNetwork(shares, flat).score(list(texts))
        return pd.Series(found - [dealt[np.frombuffer(t, code(len(shares[0])))].sum() for t in texts])

    # A word's share of its class is its count by the class's; the classes' part is in the score above.
    words = encoded.select("row", F.explode("shared").alias("key")).join(classes.counts, "key", "left")
    counted = words.groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(UNSEEN)))).alias("counted"))
    scored = encoded.select(
        "doc_id", "row", (F.octet_length("words") / width).cast("long").alias("n_words"), score("words").alias("found")
    )
    total = (F.col("found") + F.coalesce("counted", F.lit(0.0))).alias("log_likelihood")
    scored = scored.join(counted, "row", "left").select("doc_id", "n_words", total)
    return scored.select("*", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("per_word"))


def masked_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on all documents and score each of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    classes = word_classes(docs)
    encoded = encode(docs, classes)
    return score_documents(encoded, classes, train_network(encoded, classes))
