"""Licence notices in texts, recognised by how well each notice's wording compresses them.

A candidate block is a stretch of words, across line breaks, that holds nearly all words of a notice.  It is
compressed with zstandard, once alone and once with the notice as a raw dictionary.  The notices
are then tried by the bytes that they save, most first, and each is confirmed by its exact differences in wording:
names and numbers of a notice must all stand there, and no name of another licence in between.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.session import read_table

_GNU = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation; either version {}"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
_BSD_2 = (
    f"{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU_LICENSES = [
    ("GPL-1.0", "program", "General", "1"), ("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"),
    ("LGPL-2.0", "library", "Library General", "2"), ("LGPL-2.1", "library", "Lesser General", "2.1"),
    ("LGPL-3.0", "program", "Lesser General", "3"), ("AGPL-3.0", "program", "Affero General", "3"),
]

#: Usual notices by SPDX identifier.  "BSD" stands for the clauses' common opening without the clauses.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    *((name, _GNU.format(*about)) for name, *about in _GNU_LICENSES),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {version}.")
      for name, _, kind, version in _GNU_LICENSES),
    *((f"CC-{short}-{version}", text.format(version)) for version in ("3.0", "4.0") for short, long in _CREATIVE_COMMONS.items()
      for text in (f"Licensed under CC {short} {{}}.", f"licensed under a Creative Commons {long} {{}}")),
]
LEAST_WORDING = 0.9
_WORD = re.compile(r"\w+(?:[.-]\w+)*")


def places(notice: list[str], words: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Spans of ``words`` that hold at least the share ``least`` of the notice's words in order.

    A missing word costs more than as many words in between as the notice is long.  Spans do not overlap.
    """
    count, dear = len(words), len(notice) + 1
    unit = count + 1  # costs are in units; what is left over tells where the span starts
    ahead = np.arange(count + 1, dtype=np.int64)
    costs = count - ahead
    for word in notice:
        step = costs + dear * unit
        np.minimum(step[1:], costs[:-1], out=step[1:], where=words == word)
        costs = np.minimum.accumulate(step - ahead * unit) + ahead * unit
    limit = (int((1 - least) * len(notice) + 1e-9) + 1) * dear
    ends = np.flatnonzero(costs < limit * unit)
    found = []
    for end in ends[np.argsort(costs[ends] // unit, kind="stable")].tolist():
        start = count - int(costs[end]) % unit
        if start < end and all(end <= a or b <= start for a, b in found):
            found.append((start, end))
    return found


def in_common(notice: list[str], words: list[str]) -> list[tuple[int, int]]:
    """Positions (in the notice, in ``words``) of their longest common subsequence."""
    longest = [[0] * (len(words) + 1) for _ in range(len(notice) + 1)]
    for i in range(len(notice) - 1, -1, -1):
        for j in range(len(words) - 1, -1, -1):
            same = notice[i] == words[j]
            longest[i][j] = longest[i + 1][j + 1] + 1 if same else max(longest[i + 1][j], longest[i][j + 1])
    pairs, i, j = [], 0, 0
    while i < len(notice) and j < len(words):
        if notice[i] == words[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif longest[i + 1][j] >= longest[i][j + 1]:
            i += 1
        else:
            j += 1
    return pairs


class Notice:
    """A notice's words, those that must not be missing, and a compressor that knows it."""

    def __init__(self, name: str, text: str, least: float = LEAST_WORDING):
        written = _WORD.findall(text)
        self.name, self.words = name, [w.lower() for w in written]
        #: Names and numbers: what begins with a capital letter or a digit, the first word aside.
        self.names = {w for w in written[1:] if w[0].isupper() or w[0].isdigit()}
        self.needed = {w.lower() for w in self.names}
        self.may_miss = int((1 - least) * len(written) + 1e-9)
        self.reach = 2 * len(written)  # a notice has at most as many words in between as it is long
        # A text without any of these cannot hold the notice.
        by_length = sorted(self.needed or set(self.words), key=lambda w: (-len(w), w))
        self.anchors = by_length[: 1 if self.needed else self.may_miss + 1]
        known = zstandard.ZstdCompressionDict(" ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known)


class NoticeIndex:
    """Finds notices in a text."""

    def __init__(self, notices: list[tuple[str, str]], least: float = LEAST_WORDING):
        self.notices = [Notice(name, text, least) for name, text in notices if _WORD.search(text)]
        self.names = {w for n in self.notices for w in n.names if not w[0].isdigit()}
        self.anchors = {a for n in self.notices for a in n.anchors}
        self.plain = zstandard.ZstdCompressor(level=3)
        self.least = least

    def blocks(self, notice: Notice, places_of: dict[str, list[int]], words: list[str]) -> Iterator[int]:
        """Where blocks of twice the notice's reach begin that hold enough of its words."""
        cells = {at // notice.reach for a in notice.anchors for at in places_of.get(a, ())}
        for cell in sorted(cells | {c - 1 for c in cells if c}):
            start = cell * notice.reach
            block = set(words[start : start + 2 * notice.reach])
            if notice.needed <= block and sum(w not in block for w in notice.words) <= notice.may_miss:
                yield start

    def find(self, text: str) -> list[tuple]:
        """(start, end, licence, saved share, words missing, words in their place) of every notice, in order."""
        lowered = text.lower()
        if not any(a in lowered for a in self.anchors):
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        places_of: dict[str, list[int]] = {}
        for at, word in enumerate(words):
            if word in self.anchors:
                places_of.setdefault(word, []).append(at)

        ranked = []
        for i, notice in enumerate(self.notices):
            for start in self.blocks(notice, places_of, words):
                block = " ".join(words[start : start + 2 * notice.reach]).encode("utf-8", "surrogatepass")
                alone = len(self.plain.compress(block))
                saved = alone - len(notice.compressor.compress(block))
                ranked.append((-saved, i, start, saved / alone))

        claims = []
        for _, i, start, share in sorted(ranked):
            notice = self.notices[i]
            # Words before the block show whether what seems to begin in it has begun earlier.
            first = max(0, start - notice.reach)
            block = words[first : start + 2 * notice.reach]
            numbers = {w: k for k, w in enumerate(dict.fromkeys(block))}
            numbered = np.fromiter(map(numbers.__getitem__, block), np.int64, len(block))
            for a, b in places([numbers.get(w, -1) for w in notice.words], numbered, self.least):
                if not start <= first + a < start + notice.reach or b - a > notice.reach:
                    continue  # another block begins with it, or too much stands in between
                pairs = in_common(notice.words, block[a:b])
                missing, instead = differences(notice.words, block[a:b], pairs)
                if not notice.needed & set(missing):
                    own = {first + a + q for _, q in pairs}
                    others = self.names - notice.names
                    between = {at for at in range(first + a, first + b) if at not in own and text[slice(*spans[at])] in others}
                    place = spans[first + a][0], spans[first + b - 1][1]
                    claims.append((own, between, (*place, notice.name, share, missing, instead)))

        # A name in between belongs to another licence, unless that one has been found: then the claim is tried again.
        taken, found, before = set(), [], None
        while len(claims) != before:
            before, waiting = len(claims), []
            for own, between, notice in claims:
                if not between <= taken:
                    waiting.append((own, between, notice))
                elif not own <= taken:
                    taken |= own
                    found.append(notice)
            claims = waiting
        return sorted(found)


def differences(notice: list[str], words: list[str], pairs: list[tuple[int, int]]) -> tuple[list[str], list[str]]:
    """Words of the notice that are missing, and the words that stand in their place."""
    missing, instead = [], []
    for (p, q), (r, s) in zip([(-1, -1), *pairs], [*pairs, (len(notice), len(words))]):
        if r - p > 1:
            missing += notice[p + 1 : r]
            instead += words[q + 1 : s]
    return missing, instead


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Return (doc_id, line, start, end, license, saved, missing, instead) for each known notice in a text.

    The notice begins in ``line``, counted from 0, and covers the characters from ``start`` to before ``end``;
    ``saved`` is the share of its block's compressed bytes that knowing it saves.  In ``notices``, words after the
    first that begin with a capital letter or a digit are names and numbers, without which a notice is not confirmed;
    of the other words one in ten may be missing.
    Null and empty texts have no notice.  Repeated rows are each reported.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = NoticeIndex(notices)
        for frame in frames:
            rows = []
            for doc, text in zip(frame["doc_id"], frame["text"]):
                for notice in index.find(text):
                    rows.append((None if pd.isna(doc) else int(doc), text.count("\n", 0, notice[0]), *notice))
            columns = ["doc_id", "line", "start", "end", "license", "saved", "missing", "instead"]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": object})

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    schema = (
        "doc_id long, line int, start int, end int, license string, saved double, "
        "missing array<string>, instead array<string>"
    )
    return texts.mapInPandas(scan, schema)


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
