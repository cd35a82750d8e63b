"""Pack documents into training sequences so that neighbours in a sequence share their words.

The documents are tokenized once and then sorted across the cluster by a sketch of their tokens,
so that those that share rare tokens come to lie side by side, wherever they stood before.  The
sorted documents are cut into index shards of bounded size; a large group of like documents
spreads over several.  Each shard holds an inverted BM25 index over its documents'
token ids.  A seed document opens a sequence, and the index returns the unused documents most
like it, which fill the window in order of score.  Whatever does not fit starts the next
sequence as its seed, so no token is dropped and only the last sequence of a partition may
be short.
"""

from __future__ import annotations

import base64
import ctypes
import gc
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.llm.tables import stored
from spark_tally.session import read_table

WINDOW = 1024
SHARD_TOKENS = 2_000_000
QUERY_TERMS = 24
SKETCH = 4
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
END = (0).to_bytes(4, "little")
K1, B = 1.2, 0.75
_KNOWN_WORDS = 200_000
_SLICE_BYTES = 1_000_000
_SPACE_RUN = re.compile(r" (?:\s|$)")
_WORD_START = re.compile(r" (?=\S)")
#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class TokenIds(dict):
    """Token ids of texts as bytes, four per id, from a file of byte-level BPE ranks.

    The JSON file of the same name names the added tokens, such as an end-of-text mark: they are
    found in the texts first, and what stands between them is encoded piece by piece.

    Such a vocabulary never joins a space before a word with what stands in front of it, so
    each word is encoded once, with its space, and then looked up.  New words of a text
    are encoded in one call and cut apart by the tokens' lengths.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as described:
            added = json.load(described)["added_tokens"]
        self.added = {t["content"]: t["id"].to_bytes(4, "little") for t in added}
        self.marks = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True)))})") if added else None

    def learn(self, words: list[str]) -> None:
        spaced = [(" " + w).encode() for w in words]
        ids = np.array(self.bpe.encode_ordinary(b"".join(spaced).decode()), "<u4")
        ends = np.cumsum(np.fromiter(map(len, spaced), np.int64, len(spaced)))
        cuts = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 4).tolist()
        data = ids.tobytes()
        self.update(zip(words, (data[a:b] for a, b in zip([0, *cuts], cuts))))

    def of(self, text: str | None) -> bytes:
        pieces = self.marks.split(text or "") if self.marks else [text or ""]
        return b"".join(self.added[p] if i % 2 else self.plain(p) for i, p in enumerate(pieces) if p)

    def of_many(self, texts: list[str | None]) -> list[bytes]:
        """The same for several texts, whose new words are encoded together."""
        split = [(text or "").split(" ") for text in texts]
        firsts = [words.pop(0) for words in split]
        distinct = set().union(*split)
        if len(self) + len(distinct) > _KNOWN_WORDS:
            self.clear()
        new = distinct.difference(self)
        loose = {w for w in new if not w or w[0].isspace()}  # a space before them belongs to other white space
        if len(new) > len(loose):
            self.learn(list(new - loose))
        found = []
        for text, first, words in zip(texts, firsts, split):
            if text and (any(mark in text for mark in self.added) or loose and not loose.isdisjoint(words)):
                found.append(self.of(text))
            else:
                start = np.array(self.bpe.encode_ordinary(first), "<u4").tobytes()
                found.append(start + b"".join(map(self.__getitem__, words)))
        return found

    def plain(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        first, *rest = _WORD_START.split(text) if _SPACE_RUN.search(text) else text.split(" ")
        words = set(rest)
        if len(self) + len(words) > _KNOWN_WORDS:
            self.clear()
        new = [w for w in words if w not in self]
        if new:
            self.learn(new)
        start = np.array(self.bpe.encode_ordinary(first), "<u4").tobytes()
        return b"".join([start, *map(self.__getitem__, rest)])


class ShardIndex:
    """Inverted BM25 index over the documents of one shard; token ids are the terms."""

    def __init__(self, docs: list[np.ndarray]):
        lengths = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs), dtype=np.int64), lengths)
        pairs, often = np.unique(np.concatenate(docs).astype(np.int64) << 32 | owner, return_counts=True)
        self.docs = pairs & 0xFFFFFFFF
        _, starts, term = np.unique(pairs >> 32, return_index=True, return_inverse=True)
        self.bounds = np.r_[starts, len(pairs)]
        self.holders = np.diff(self.bounds)
        self.rarity = np.log1p((len(docs) - self.holders + 0.5) / (self.holders + 0.5))
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        self.weights = self.rarity[term] * often * (K1 + 1) / (often + norm[self.docs])
        self.terms_by_doc = term[np.argsort(self.docs, kind="stable")]
        self.doc_bounds = np.r_[0, np.cumsum(np.bincount(self.docs, minlength=len(docs)))]

    def scores(self, seed: int) -> np.ndarray:
        """BM25 scores of all documents for the seed's rarest terms that others share."""
        terms = self.terms_by_doc[self.doc_bounds[seed] : self.doc_bounds[seed + 1]]
        terms = terms[self.holders[terms] > 1]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-self.rarity[terms], QUERY_TERMS)[:QUERY_TERMS]]
        count = len(self.doc_bounds) - 1
        if not len(terms):
            return np.zeros(count)
        spans = [slice(self.bounds[t], self.bounds[t + 1]) for t in terms]
        docs = np.concatenate([self.docs[s] for s in spans])
        return np.bincount(docs, np.concatenate([self.weights[s] for s in spans]), count)


def fill_windows(docs: list[np.ndarray], window: int, room: int) -> Iterator[tuple[int, int, int]]:
    """Pieces (document, start, length) in sequence order; ``room`` is left in the open window."""
    index = ShardIndex(docs)
    used = np.zeros(len(docs))
    scores = used.copy()
    for _ in docs:
        doc = int((scores + used).argmax())
        used[doc] = -np.inf
        start, length = 0, len(docs[doc])
        opened = room == window or length > room
        while start < length:
            take = min(room, length - start)
            yield doc, start, take
            start, room = start + take, (room - take) or window
        if opened:  # its rest is the seed of the open window
            scores = index.scores(doc)


def sketch_ranks(tokens: int) -> np.ndarray:
    """Ranks of each token id in ``SKETCH`` random orders in which rare tokens tend to come first.

    A byte-level vocabulary numbers its tokens by how early they were merged, so high ids are rare.
    """
    rarity = np.log1p(np.arange(tokens)) ** 3 + 1e-3
    draws = np.random.default_rng(0).exponential(size=(SKETCH, tokens)) / rarity
    return np.ascontiguousarray(draws.argsort(1).argsort(1).astype(np.uint32).T)


def text_slices(batch: pa.RecordBatch, size: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of text, so that what is built from one stays small."""
    lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    slots = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(slots)) + 1).tolist(), len(slots)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Give what earlier tasks of this Python worker have freed back to the system, where the C library can do so."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _tokenize(tokenizer: str):
    """Per document its tokens and its place: the first ranks among its tokens, then its row."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encode = TokenIds(tokenizer)
        ranks = sketch_ranks(1 + max([len(encode.sizes), *(int.from_bytes(i, "little") for i in encode.added.values())]))
        row = TaskContext.get().partitionId() << 40
        for batch in (part for whole in batches for part in text_slices(whole)):
            tokens = [ids + END for ids in encode.of_many(batch["text"].to_pylist())]
            starts = np.cumsum([0, *map(len, tokens[:-1])]) // 4
            first = np.minimum.reduceat(ranks[np.frombuffer(b"".join(tokens), "<u4")], starts).astype(">u4")
            places = [ranked.tobytes() + at.to_bytes(8, "big") for at, ranked in enumerate(first, row + 1)]
            row += len(tokens)
            columns = [batch["doc_id"], pa.array(tokens, pa.binary()), pa.array(places, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "tokens", "place"])

    return tokenize


def _pack(window: int, shard_tokens: int):
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_memory()
        sequence, room = TaskContext.get().partitionId() << 40, window

        def packed(ids: list, texts: list[bytes]) -> pd.DataFrame:
            nonlocal sequence, room
            rows = []
            for doc, start, length in fill_windows([np.frombuffer(t, "<u4") for t in texts], window, room):
                crc = zlib.crc32(texts[doc][4 * start : 4 * (start + length)])
                rows.append((ids[doc], start, length, crc, len(texts[doc]) // 4, sequence, window - room))
                room -= length
                if not room:
                    sequence, room = sequence + 1, window
            return pd.DataFrame(rows, columns=_COLUMNS).astype({"doc_id": object})

        ids, texts, held = [], [], 0
        for frame in frames:
            for doc, tokens in zip(frame["doc_id"], frame["tokens"]):
                ids.append(None if pd.isna(doc) else int(doc))
                texts.append(tokens)
                held += len(tokens) // 4
                if held >= shard_tokens:
                    yield packed(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield packed(ids, texts)

    return pack


_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Return the pieces of all documents: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``docs`` has doc_id (a whole number or null) and text; ``tokenizer`` is a file of
    byte-level BPE ranks that every executor can read, with the JSON file of the same name beside it.
    Each row is tokenized whole and ends with id 0, so null and empty texts are one token
    long.  Repeated rows are packed each.  A piece covers ``length`` ids from ``start`` and
    lies at ``offset`` of its sequence.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    # Stored, because Spark reads the places once for the bounds of the ranges and once to deal out the rows.
    tokenized = stored(rows.mapInArrow(_tokenize(tokenizer), "doc_id long, tokens binary, place binary"), "tokens")
    alike = tokenized.repartitionByRange("place").sortWithinPartitions("place")
    return alike.select("doc_id", "tokens").mapInPandas(_pack(window, shard_tokens), schema)


def packing_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens; the tokenizer's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))
