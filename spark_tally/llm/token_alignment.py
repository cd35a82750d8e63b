"""Align the tokens that two tokenizers make of the same texts, and rate how well they fit.

Tokens are byte ranges of a text.  The ranges of both tokenizers are sorted together by their start, and
their running greatest end is kept: where a token starts at that end, no token of either side reaches
across, so a new group begins.  Within a group all tokens overlap in a chain.  The last tokens of both
sides end together, which links their ids.  How often the whole corpus links a pair of ids
tells how much a link can be trusted, for example when scores are carried from one model to another.

Pairs that make up at least ``FREQUENT_SHARE`` of all links are looked up in a broadcast table, which
therefore has at most ``1 / FREQUENT_SHARE`` rows.  The documents' other links are joined with
their counts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.llm.packing import TokenIds
from spark_tally.llm.tables import stored
from spark_tally.session import fresh_folder, read_table

BYTES_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
FREQUENT_SHARE = 1e-6
SPACE_MARK = "▁"
_CACHED = 200_000
_SLICE_CHARS = 1_000_000
_HELD_PAIRS = 1_000_000
_WHITE_BESIDE_SPACE = re.compile(r" (?:\s|$)|[^\S ] |^ ")
_WORD_END = re.compile(r"(?<=\S) (?!\Z)")


def _cut(ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """The ids of some neighbouring stretches as bytes, given their lengths in bytes of text."""
    ends = 4 * np.searchsorted(np.cumsum(sizes[ids]), np.cumsum(lengths)) + 4
    data = ids.tobytes()
    return [data[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist())]


class TokenPairs:
    """Ids that a byte-level BPE vocabulary (a) and a SentencePiece BPE model (b) give to words.

    Neither joins what stands before a space with the space, if it is not white space itself.  Each word is
    therefore encoded once, with the space before it, and then looked up.
    """

    def __init__(self, bytes_file: str, pieces_file: str):
        ranks = TokenIds(bytes_file)
        self.bpe, self.sizes_a = ranks.bpe, ranks.sizes
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
            raise ValueError(f"{pieces_file} has pieces that reach across words")
        self.spelled = [
            bytes([int(p[3:-1], 16)]) if self.model.is_byte(i)
            else b"" if self.model.is_control(i) or self.model.is_unknown(i)
            else p.replace(SPACE_MARK, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.sizes_b = np.fromiter(map(len, self.spelled), np.int64, len(pieces))
        self.a: dict[str, bytes] = {}
        self.b: dict[str, bytes | None] = {}

    def learn(self, words: list[str]) -> None:
        """Encode new words in one go; those whose pieces do not spell them get none."""
        spaced = [" " + w for w in words]
        text, lengths = "".join(spaced), np.array([len(w.encode()) for w in spaced])
        pieces = np.array(self.model.encode(text[1:]), "<u4")
        if b"".join(map(self.spelled.__getitem__, pieces.tolist())) == text.encode():
            self.b.update(zip(words, _cut(pieces, self.sizes_b, lengths)))
        elif len(words) > 1:
            for word in words:
                self.learn([word])
            return
        else:
            self.b[words[0]] = None
        self.a.update(zip(words, _cut(np.array(self.bpe.encode_ordinary(text), "<u4"), self.sizes_a, lengths)))

    def of(self, texts: Sequence[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Ids of both sides, four bytes each, for texts behind a space; none where the pieces do not spell a text."""
        split = [
            [] if not text or SPACE_MARK in text
            else _WORD_END.split(text) if _WHITE_BESIDE_SPACE.search(text)
            else text.split(" ")
            for text in texts
        ]
        distinct = set().union(*split)
        if len(self.a) + len(distinct) > _CACHED:
            self.a.clear()
            self.b.clear()
        new = distinct.difference(self.a)
        # Only a text's last word can end in white space, which would join the next word's space.
        last = {words[-1] for words in split if words and words[-1][-1].isspace()} & new
        for word in last:
            self.learn([word])
        if len(new) > len(last):
            self.learn(list(new - last))
        a, b = [], []
        for words in split:
            pieces = list(map(self.b.__getitem__, words))
            spelled = None not in pieces
            a.append(b"".join(map(self.a.__getitem__, words)) if spelled else b"")
            b.append(b"".join(pieces) if spelled else b"")
        return a, b


@cache
def token_pairs(bytes_file: str, pieces_file: str) -> TokenPairs:
    """One per Python worker, as Spark reuses its workers."""
    return TokenPairs(bytes_file, pieces_file)


@cache
def _numerals(size: int) -> list[str]:
    """Each id as text, followed by nothing, a comma, a bar or a semicolon."""
    return [f"{i}{mark}" for i in range(size) for mark in ("", ",", "|", ";")]


def coalesce(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all tokens by start, and in that order the number of each token's group."""
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = starts[order][1:] >= reached[:-1]
    return order, np.r_[0, np.cumsum(breaks)] if len(order) else order


def align(a: list[bytes], b: list[bytes], sizes_a: np.ndarray, sizes_b: np.ndarray) -> pd.DataFrame:
    """Groups and links of several texts, given the ids that each tokenizer made of them.

    Both sides of a text must cover the same bytes.
    """
    texts = len(a)
    counts = [np.fromiter(map(len, side), np.int64, texts) // 4 for side in (a, b)]
    ids = [np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in (a, b)]
    ends = [np.cumsum(sizes[i]) for sizes, i in zip((sizes_a, sizes_b), ids)]
    starts = [np.r_[0, e[:-1]] if len(e) else e for e in ends]
    side = np.repeat([0, 1], [len(i) for i in ids])
    ids, ends = np.concatenate(ids), np.concatenate(ends)
    order, group = coalesce(np.concatenate(starts), ends, side)

    written = order[np.argsort(2 * group + side[order], kind="stable")]  # side a before side b in each group
    group = np.sort(group)
    side, ids, ends = side[written], ids[written], ends[written]
    new_group, new_side = np.diff(group, append=-1) != 0, np.diff(side, append=-1) != 0
    last = np.cumsum(counts[0] + counts[1])
    mark = np.where(new_group, 3, np.where(new_side, 2, 1))
    mark[last[last > 0] - 1] = 0
    numerals = _numerals(max(len(sizes_a), len(sizes_b)))
    words = list(map(numerals.__getitem__, (4 * ids + mark).tolist()))
    bounds = [0, *last.tolist()]

    linked_a, linked_b = ids[new_side & (side == 0)], ids[new_group & (side == 1)]
    links = (linked_a << 32 | linked_b).astype("<i8")
    groups = np.r_[0, np.cumsum(new_group)][np.r_[0, last]]
    packed, at = links.tobytes(), (8 * groups).tolist()
    return pd.DataFrame({
        "n_a": counts[0],
        "n_b": counts[1],
        "n_groups": np.diff(groups),
        "groups": ["".join(words[i:j]) for i, j in zip(bounds, bounds[1:])],
        "links": [packed[i:j] for i, j in zip(at, at[1:])],
    })


def align_tokens(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """Return (row, doc_id, n_a, n_b, n_groups, groups, links) for each document.

    ``docs`` has doc_id (a whole number or null) and text.  Side a is a byte-level BPE vocabulary (its ranks, with
    the JSON file of the same name beside it), side b a SentencePiece BPE model; every executor can read
    both.  Texts are encoded behind a space, and strings of special tokens in them are plain text.
    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of side a, then of side b, group by group.  ``links`` holds a
    number per group, eight bytes each: the last id of side a times 2**32 plus that of side b.

    Null and empty texts have no tokens, nor have texts whose pieces do not spell them, such as those that
    hold the model's own space mark.  ``row`` numbers the rows, so repeated rows and ids are told apart.
    """

    def tokenize(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = token_pairs(bytes_file, pieces_file)
        row = TaskContext.get().partitionId() << 40

        def aligned(ids: list, texts: list[str | None]) -> pd.DataFrame:
            nonlocal row
            found = align(*pairs.of(texts), pairs.sizes_a, pairs.sizes_b)
            found.insert(0, "doc_id", pd.Series(ids, dtype=object))
            found.insert(0, "row", range(row, row + len(ids)))
            row += len(ids)
            return found

        for frame in frames:
            ids, texts, held = [], [], 0
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids.append(None if pd.isna(doc) else int(doc))
                texts.append(text)
                held += len(text or "")
                if held >= _SLICE_CHARS:
                    yield aligned(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield aligned(ids, texts)

    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(tokenize, schema)


def _total(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, sorted, with the sums of their counts."""
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]]) if len(pairs) else order
    return pairs[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _count_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often a task's documents link each pair, in a few tables of bounded size."""
    pairs = counts = np.empty(0, np.int64)
    for frame in frames:
        for at in range(0, len(frame), 1_000):
            some = np.frombuffer(b"".join(frame["links"].iloc[at : at + 1_000]), "<i8")
            own, times = np.unique(some, return_counts=True)
            pairs, counts = _total(np.r_[pairs, own], np.r_[counts, times])
            if len(pairs) >= _HELD_PAIRS:
                yield pd.DataFrame({"pair": pairs, "n": counts})
                pairs = counts = np.empty(0, np.int64)
    yield pd.DataFrame({"pair": pairs, "n": counts})


def link_counts(aligned: DataFrame) -> DataFrame:
    """Return (pair, n, best): links of each pair in the corpus; whether no pair with its b id has more."""
    counts = aligned.select("links").mapInPandas(_count_links, "pair long, n long")
    counts = stored(counts.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.expr("pair & 4294967295")), "pairs")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Replace ``groups`` and ``links`` of aligned documents by n_links, n_best and count_sum.

    ``aligned`` is read several times and must be a stored table.  ``n_best`` counts the links whose pair is the
    corpus's most frequent one for its b id, ties included; ``count_sum`` adds up the pairs' counts.
    """
    counts = stored(link_counts(aligned), "counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") >= frequent_share * total).sort("pair").toPandas()  # at most 1 / share rows
    table = aligned.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "n", "best")))

    def known(links: list[bytes]) -> tuple[np.ndarray, ...]:
        """All links of some documents, the bounds of each document, and places in the table (-1: not there)."""
        pairs = table.value[0]
        linked = np.frombuffer(b"".join(links), "<i8")
        bounds = np.r_[0, np.cumsum(np.fromiter(map(len, links), np.int64, len(links)) // 8)]
        distinct, back = np.unique(linked, return_inverse=True)
        place = np.searchsorted(pairs, distinct)
        there = place < len(pairs)
        there[there] = pairs[place[there]] == distinct[there]
        return linked, bounds, np.where(there, place, -1)[back]

    def rate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, n, best = table.value
        n, best = np.append(n, 0), np.append(best, False).astype(np.int64)
        for frame in frames:
            for at in range(0, len(frame), 1_000):
                some = frame.iloc[at : at + 1_000]
                _, bounds, place = known(some["links"].to_list())
                sums = (np.diff(np.r_[0, np.cumsum(values[place])][bounds]) for values in (best, n))
                yield pd.DataFrame(dict(zip(("row", "n_best", "count_sum"), (some["row"].to_numpy(), *sums))))

    def others(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1_000):
                some = frame.iloc[at : at + 1_000]
                linked, bounds, place = known(some["links"].to_list())
                rows = np.repeat(some["row"].to_numpy(), np.diff(bounds))
                yield pd.DataFrame({"row": rows[place < 0], "pair": linked[place < 0]})

    sums = "row long, n_best long, count_sum long"
    links = aligned.select("row", "links")
    rated = links.mapInPandas(rate, sums)
    if len(frequent) < counts.count():
        rare = links.mapInPandas(others, "row long, pair long").join(counts, "pair")
        rated = rated.union(rare.select("row", F.col("best").cast("long"), "n"))
    rated = rated.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("groups", "links").withColumn("n_links", F.col("n_groups")).join(rated, "row").drop("row")


def token_alignment_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token groups of all documents by digest, with their links' ratings; the folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    aligned = align_tokens(docs, os.path.join(folder, BYTES_FILE), os.path.join(folder, PIECES_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    digested = aligned.withColumn("groups_sha256", digest).drop("groups")
    path = fresh_folder(spark, "aligned")
    digested.write.option("compression", "zstd").parquet(path)  # links are most of it, and half of their bytes are zero
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return rate_links(spark.read.schema(digested.schema).parquet(path)).select(columns)
