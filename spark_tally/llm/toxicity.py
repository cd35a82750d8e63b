"""Toxic passages: the segments of a text whose words speak most for toxicity.

Each word has a log-odds score: how much likelier it is in toxic than in clean labelled texts.
Counts are smoothed with Dirichlet priors: a word's prior is its share of the whole
corpus, tilted by what its stem (its first letters) says, so inflected and rare forms
borrow strength.  A word counts once per text, so that one text full of it proves little.
Only scores that stand out from chance are kept; all other words share one slightly
negative score.

A linear scan finds the maximum-scoring segments of a text.  By extreme-value theory the
best segment of a clean text of n words exceeds s with probability of about K n exp(-s),
because log-odds scores have scale one.  Segments that beat this are significant,
and their surplus is turned into a probability by a logistic curve, fitted on labelled
texts whose words were not counted.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.llm.shingles import slices, words_of
from spark_tally.llm.tables import stored
from spark_tally.session import read_table

STEM = 4
PRIOR_WORDS = 10_000.0
LEAST_Z = 3.0
LEAST_ODDS = 1.0
MAX_TERMS = 50_000
MAX_LABELS = 40_000
_FOLDS = 5


@dataclass
class ToxicityModel:
    """Scores of telling words and stems, the score of all other words, and the calibration."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    rest: float = -0.01
    density: float = 1e-3
    slope: float = 1.0
    offset: float = -3.0

    def evidence(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Log of the significant passages' summed surplus over chance, and these as (first word, end, score)."""
        words = words_of(text)
        scores = [(i, s) for i, w in enumerate(words) if (s := self.word_score(w)) > 0]
        chance = max(math.log(self.density * max(len(words), 1)), 0.0)
        found = [x for x in best_segments(scores, self.rest) if x[2] > chance]
        return math.log1p(sum(x[2] - chance for x in found)), found

    def word_score(self, word: str) -> float:
        known = self.words.get(word)
        return known if known is not None else self.stems.get(word[:STEM], 0.0)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * evidence + self.offset))))


def best_segments(scores: list[tuple[int, float]], rest: float) -> list[tuple[int, int, float]]:
    """All maximal segments, as (start, end, score), in one pass over the positive positions.

    ``scores`` lists (position, positive score); every other position counts ``rest`` < 0.
    A stack holds disjoint candidates with the running sums before and after each.  A new
    candidate swallows those after the last one that began at a lower sum, as long as the
    union scores more than its parts.
    """
    stack: list[tuple[int, int, float, float]] = []
    total, last = 0.0, 0
    for at, score in scores:
        total += rest * (at - last)
        start, before, total, last = at, total, total + score, at + 1
        kept: list[tuple[int, int, float, float]] = stack
        while kept:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= before:
                j -= 1
            if j < 0 or kept[j][3] >= total:
                break
            start, before = kept[j][0], kept[j][2]
            del kept[j:]
        kept.append((start, last, before, total))
    return [(s, e, after - before) for s, e, before, after in stack]


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts that hold each word, per batch: all texts, and toxic and clean counted ones."""
    for frame in slices(frames):
        counts = {None: Counter(), 1: Counter(), 0: Counter()}
        for text, label in zip(frame["text"], frame["label"]):
            words = set(words_of(text))
            counts[None].update(words)
            if label in (0, 1):
                counts[label].update(words)
        words = list(counts[None])
        yield pd.DataFrame(
            {
                "word": words,
                "n": [counts[None][w] for w in words],
                "toxic": [counts[1][w] for w in words],
                "clean": [counts[0][w] for w in words],
            }
        )


def _log_odds(toxic: Column, clean: Column, share: Column, tilt: Column, totals) -> tuple[Column, Column]:
    """Log-odds of a term under Dirichlet priors, and how many standard errors it is from zero."""
    a = toxic + PRIOR_WORDS * share * F.exp(tilt)
    b = clean + PRIOR_WORDS * share
    odds = F.log(a / (totals.toxic + PRIOR_WORDS)) - F.log(b / (totals.clean + PRIOR_WORDS))
    return odds, odds / F.sqrt(1 / a + 1 / b)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``max_labels`` labelled documents are used, picked by a hash of the id; corpus
    shares come from all documents.  Labels that are null or belong to no document are
    ignored.  Without labels of both kinds the model calls every text clean.
    """
    picked = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
        .withColumn("dice", F.xxhash64(F.col("doc_id").cast("string")))
        .orderBy("dice", "doc_id").limit(max_labels)
        .withColumn("counted", F.pmod("dice", F.lit(_FOLDS)) != 0)
    )
    picked = F.broadcast(stored(picked, "labels"))  # bounded by max_labels
    texts = docs.select("doc_id", "text").join(picked, "doc_id", "left")
    counted = texts.select("text", F.when(F.col("counted"), F.col("label")).alias("label"))
    terms = stored(
        counted.mapInPandas(_count_words, "word string, n long, toxic long, clean long")
        .groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", "toxic", "clean"))),
        "words",
    )
    totals = terms.agg(*(F.sum(c).alias(c) for c in ("n", "toxic", "clean"))).first()
    model = ToxicityModel()
    if not totals.toxic or not totals.clean:
        return model
    sums = [F.sum(c).alias(f"stem_{c}") for c in ("n", "toxic", "clean")]
    stem = F.substring("word", 1, STEM).alias("stem")
    stems = terms.groupBy(stem).agg(*sums)
    odds, z = _log_odds(F.col("stem_toxic"), F.col("stem_clean"), F.col("stem_n") / totals.n, F.lit(0.0), totals)
    stems = stored(stems.select("stem", odds.alias("odds"), z.alias("z")).where(F.abs("z") >= LEAST_Z), "stems")
    words = terms.where("toxic + clean > 0").select("*", stem).join(stems.select("stem", "odds"), "stem", "left")
    tilt = F.coalesce("odds", F.lit(0.0))
    odds, z = _log_odds(F.col("toxic"), F.col("clean"), F.col("n") / totals.n, tilt, totals)
    seen = words.select("word", "toxic", "odds", odds.alias("score"), z.alias("z"))
    telling = seen.where(
        (F.col("score") >= LEAST_ODDS) & (F.col("z") >= LEAST_Z)
        | (F.col("odds") >= LEAST_ODDS) & (F.col("score") < LEAST_ODDS)  # a clean word of a toxic stem
    )
    best = telling.orderBy(F.desc(F.abs("z")), "word").limit(MAX_TERMS).collect()
    model.words = {r.word: r.score if r.score >= LEAST_ODDS else 0.0 for r in best}
    strong = stems.where(F.col("odds") >= LEAST_ODDS).orderBy(F.desc("z"), "stem").limit(MAX_TERMS).collect()
    model.stems = {r.stem: r.odds for r in strong}
    told = sum(r.toxic for r in best if r.score >= LEAST_ODDS)
    model.rest = min(math.log(max(1 - told / totals.toxic, 0.5)), -1e-3)
    return _calibrated(model, texts.where("not counted").select("text", "label"))


def _calibrated(model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """Fit K on clean texts, then the logistic curve on all; texts are bounded by max_labels."""

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = []
            for text in f["text"]:
                words = words_of(text)
                hits = [(i, s) for i, w in enumerate(words) if (s := model.word_score(w)) > 0]
                segments = best_segments(hits, model.rest)
                rows.append((len(words), max((x[2] for x in segments), default=0.0), [x[2] for x in segments]))
            yield pd.DataFrame(rows, columns=["n", "top", "all"]).assign(label=f["label"].to_numpy())

    rows = texts.mapInPandas(best, "n long, top double, `all` array<double>, label int").collect()
    clean = [r for r in rows if r.label == 0]
    if not clean or len(clean) == len(rows):
        return model
    level = 3.0
    beaten = sum(r.top >= level for r in clean) + 0.5
    model.density = beaten * math.exp(level) / max(sum(r.n for r in clean), 1)
    x = []
    for r in rows:
        chance = max(math.log(model.density * max(r.n, 1)), 0.0)
        x.append(math.log1p(sum(s - chance for s in r["all"] if s > chance)))
    model.slope, model.offset = _logistic(np.array(x), np.array([float(r.label) for r in rows]))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve by damped Newton steps, with light ridge penalties."""
    points = np.stack([x, np.ones_like(x)], 1)
    ridge = np.array([0.1, 0.01])

    def loss(at: np.ndarray) -> float:
        margin = points @ at
        return (np.logaddexp(0, margin) - y * margin).sum() + (ridge * at * at).sum() / 2

    at = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(points @ at, -30, 30)))
        slope = points.T @ (p - y) + ridge * at
        step = np.linalg.solve((points * (p * (1 - p))[:, None]).T @ points + np.diag(ridge), slope)
        size = 1.0
        while loss(at - size * step) > loss(at) and size > 1e-9:
            size /= 2
        at = at - size * step
        if np.abs(size * step).max() < 1e-9:
            break
    return float(max(at[0], 1e-3)), float(at[1])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of score (0 to 1) and passages (first word, end, score) of a text; null counts as empty."""

    @F.pandas_udf("score double, passages array<struct<start: int, `end`: int, score: double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [model.evidence(t) for t in texts]
        return pd.DataFrame(
            {
                "score": [model.probability(e) for e, _ in found],
                "passages": [[{"start": s, "end": e, "score": v} for s, e, v in p] for _, p in found],
            }
        )

    return judge(text)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below one half, after learning from ``labels``.

    A null text is judged like an empty one.  Repeated rows are judged each and keep all their columns.
    """
    model = fit_toxicity(docs, labels)
    judged = docs.select(F.struct("*").alias("row"), toxicity(F.col("text"), model).alias("found"))
    return judged.where("found.score < 0.5").select("row.*")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, by a checksum of the id, is never learned from.

    Null texts score like empty ones, and repeated rows come back as often as they came in.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = fit_toxicity(docs, labels)
    judged = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    return judged.select(
        "doc_id", "held_out", "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.passages",
    )
