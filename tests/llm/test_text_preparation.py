"""Text-preparation operators against brute force, exact round trips and odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spark_tally.llm import benchmark_leaks, licenses, line_dedup, masked_scoring, near_copies
from spark_tally.llm import packing, page_text, term_fingerprints, tool_calls, toxicity
from spark_tally.llm.components import connected_components
from spark_tally.llm.shingles import words_of

SYLLABLES = "ka lo mi ter un dra po shi ven ru sta qui bel or nem".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words))


def documents(spark, texts, **extra):
    """Documents with ids from 0 and columns whose names the operators also use."""
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, print long, component_id string")


ODD = [None, "", " \n\t ", "word", prose(1, 3), prose(2, 30_000), prose(3, 40), prose(3, 40)]


def test_components_join_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}}


def brute_groups(prints, radius):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if bin(a ^ prints[j]).count("1") <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("most", [65_536, 5])
def test_near_copy_groups_match_brute_force_also_with_crowded_buckets(spark, most):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(60)] + [0, 0]
    for _ in range(200):
        changed = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(0, 4)):
            changed ^= 1 << bit
        prints.append(changed)
    signed = [(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)]
    frame = spark.createDataFrame(signed, "id long, print long")
    groups = near_copies.near_copy_groups(frame, 3, most)
    got = {r.id: r.component for r in frame.join(groups, "print").select("id", "component").collect()}
    assert [got[i] for i in range(len(prints))] == brute_groups(prints, 3)


def test_simhash_equals_sparks_own_hash_of_one_shingle(spark):
    docs = documents(spark, ["One two\tTHREE", *ODD])
    rows = near_copies.near_copies(docs).collect()
    prints = {r.doc_id: r.fingerprint for r in rows}
    expected = spark.range(1).select(F.lower(F.hex(F.xxhash64(F.lit("one two three"))))).first()[0]
    assert len(rows) == 9 and prints[0] == expected.zfill(16)
    assert prints[1] == prints[2] == prints[3] == "0" * 16
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5, 6, 7]


def similar_before(texts):
    """Places of lines whose words match those of an earlier line, by trying all pairs."""
    seen, found = [], []
    for text in texts:
        own = []
        for at, line in enumerate((text or "").split("\n")):
            words = set(words_of(line))
            if words and any(len(words & s) >= 0.8 * len(words | s) for s in seen):
                own.append(at)
            if words:
                seen.append(words)
        found.append(own)
    return found


@pytest.mark.parametrize("group_rows", [50_000, 2])
def test_line_dedup_matches_brute_force_also_in_small_groups(spark, group_rows):
    rng, texts = random.Random(5), []
    for i in range(40):
        lines = [prose(rng.randint(0, 12), rng.choice([3, 20, 60])).split() for _ in range(4)]
        for line in lines:
            line[rng.randrange(len(line))] = rng.choice(["changed", line[0]])
        texts.append("\n".join([*map(" ".join, lines), rng.choice(["Read more!", "* * *", "ÉTÉ — ça", "read, MORE"])]))
    docs = documents(spark, ODD + texts)
    rows = line_dedup.remove_repeated_lines(docs, group_rows=group_rows).orderBy("doc_id").collect()
    expected = similar_before(ODD + texts)
    assert [list(r.removed_lines) for r in rows] == expected
    for row, text, gone in zip(rows, ODD + texts, expected):
        lines = (text or "").split("\n")
        kept = "\n".join(x for i, x in enumerate(lines) if i not in gone)
        assert row.text == (text if text is None else kept)


def test_unlike_lines_that_share_a_word_are_compared_in_parts(spark):
    lines = [f"{prose(i, 9)} {prose(i % 50, 3)}" for i in range(3_000)]
    lines += [x + " more" for x in lines[::100]]
    docs = documents(spark, ["\n".join(lines[i : i + 10]) for i in range(0, len(lines), 10)])
    rows = line_dedup.remove_repeated_lines(docs, group_rows=16).orderBy("doc_id").collect()
    assert [len(r.removed_lines) for r in rows] == [0] * 300 + [10] * 3


def test_words_of_lines_are_numbered_as_the_word_pattern_finds_them():
    lines = ["Ab ab, AB_1", "", "—", "naïve NAÏVE\r", "\u0130x \ud800 x", "ab"]
    numbers, at = line_dedup.word_numbers(lines)
    words = [(i, w) for i, line in enumerate(lines) for w in words_of(line)]
    assert at.tolist() == [i for i, _ in words]
    assert len(set(numbers.tolist())) == len({w for _, w in words}) == len(set(zip(numbers.tolist(), [w for _, w in words])))


def test_word_counts_and_line_sets_are_handed_on_in_few_bytes():
    text = "\n".join([prose(7, 5_000), "Same words here today", "today here same WORDS", "two words"])
    columns = [pa.array([1]), pa.array([2]), pa.array([text])]
    batch = pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "text"])
    (counts,) = line_dedup._count_buckets(iter([batch]))
    frequencies = np.concatenate([np.frombuffer(c, np.int64) for c in counts.column("counts").to_pylist()])
    assert counts.num_rows <= 256 and frequencies.sum() == len(words_of(text))
    (lines,) = line_dedup._line_sets(frequencies, 0.8)(iter([batch]))
    rows = lines.to_pylist()
    assert [len(r["words"]) // 4 for r in rows[1:]] == [4, 0, 0] and rows[1]["line"] == rows[2]["line"]
    assert rows[1]["low"] or rows[1]["high"]
    assert not any(r["low"] or r["high"] for r in rows[2:])


@pytest.mark.parametrize("block_chars", [16_000_000, 200])
def test_leaks_are_found_in_long_texts_and_near_misses_are_not(spark, block_chars):
    items = [prose(100 + i, 30) for i in range(8)] + [None, "", "too short"]
    part = items[1].split()
    texts = [
        f"{prose(1, 5000)} {items[0].upper()} {prose(2, 5000)}",
        " ".join([prose(3, 50), *part[:28], prose(4, 50)]),
        " ".join([prose(5, 50), *part[:20], prose(6, 50)]),
        *ODD,
    ]
    asked = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    found = benchmark_leaks.find_leaks(docs, asked, block_chars=block_chars)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1)]
    assert benchmark_leaks.drop_leaks(docs, asked, block_chars=block_chars).count() == len(texts) - 2


def test_packing_keeps_every_token_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    marks = ["one <|endoftext|> two", "<|endoftext|><|endoftext|>  a", "a<|endoftext|>"]
    texts = [*ODD, *marks, "a  b", "  a\n b \t", "it's 'll  don 't", "é😀 ¿?  ", *(prose(i, 200) for i in range(30))]
    docs = documents(spark, texts).repartition(2)
    rows = packing.pack_documents(docs, os.path.join(folder, packing.TOKENIZER_FILE), shard_tokens=5000).collect()
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024 and sum(e < 1024 for e in ends.values()) <= 2


def test_like_documents_share_a_sequence_wherever_they_stood(spark):
    copies = [f"{prose(i % 40, 120)} {prose(100 + i, 5)}" for i in range(80)]
    docs = documents(spark, copies).repartitionByRange(2, "doc_id")
    file = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    sequences = {}
    for r in packing.pack_documents(docs, file, shard_tokens=4000).collect():
        sequences.setdefault(r.doc_id, set()).add(r.sequence_id)
    assert sum(bool(sequences[i] & sequences[i + 40]) for i in range(40)) >= 30


def test_best_segments_match_their_definition():
    rng = random.Random(6)
    for _ in range(200):
        scores = sorted({rng.randrange(30): rng.choice([1.0, 2.0, 5.0]) for _ in range(6)}.items())
        values = [dict(scores).get(i, -1.0) for i in range(30)]

        def split(a, b):
            best = max(((sum(values[i:j]), i - j, -i) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            if best[0] <= 0:
                return []
            i, j = -best[2], -best[2] - best[1]
            return split(a, i) + [(i, j, best[0])] + split(j, b)

        got = toxicity.best_segments(scores, -1.0)
        assert sorted(x[2] for x in got) == sorted(x[2] for x in split(0, 30))


def test_toxicity_is_learned_and_odd_texts_are_clean(spark):
    insults = "grumblefoot snotwhistle mudbrain".split()  # made up
    rng, texts, labels = random.Random(7), [], []
    for i in range(300):
        words, bad = prose(1000 + i, 60).split(), i % 5 == 0
        if bad:
            for _ in range(4):
                words[rng.randrange(60)] = rng.choice(insults)
        texts.append(" ".join(words))
        labels.append((i, int(bad)))
    docs = documents(spark, texts + ODD)
    known = spark.createDataFrame(labels[:200] + [(None, 1), (5, None)], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, known).collect()}
    wrong = [i for i, bad in labels[200:] if (i in kept) == bool(bad)]
    assert len(wrong) <= 2 and set(range(300, 308)) <= kept
    assert toxicity.drop_toxic(docs, known.limit(0)).count() == len(texts) + len(ODD)


def test_fingerprints_and_search_match_brute_force(spark):
    texts = [prose(i % 25, 80) + (" more" if i % 3 else "") for i in range(60)] + ODD
    prints = term_fingerprints.fingerprints(documents(spark, texts).select(F.col("doc_id").alias("id"), "text"))
    rows = {r.id: r.print for r in prints.collect()}
    assert len(rows) == len(texts) and rows[60] == rows[61] == 0 and rows[66] == rows[67]
    near = {r.print: r.near for r in term_fingerprints.near_fingerprints(prints, prints).collect()}
    first = {p: min(i for i in rows if rows[i] == p) for p in rows.values()}
    for p in first:
        close = [i for q, i in first.items() if bin((p ^ q) & (2**64 - 1)).count("1") <= 3]
        assert near[p] == sorted(close)


def test_pages_lose_their_furniture(spark):
    page = (
        '<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use '
        'cookies</div><div class="post-%d"><h1>Fish &amp; chips</h1><p>First  part,\n with <b>bold</b> words.<p>Second '
        'part<br>goes on.<script>var t = "</p>";</script></div><div class="comments"><p>Nice post!</p></div>'
        "<footer>Imprint</footer></body></html>"
    )
    rows = [(i, "http://a.example/x", page % i) for i in range(4)] + [(4, None, None), (5, "", ""), (6, "http://b.example", "<p>Só")]
    got = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in got.collect()}
    article = "Fish & chips\n\nFirst part, with bold words.\n\nSecond part goes on."
    assert texts == {**{i: article for i in range(4)}, 4: "", 5: "", 6: "Só"}


def test_articles_keep_what_stands_beside_their_longest_part(spark):
    body = "".join(f"<p>{prose(i, 60)}</p>" for i in range(5))
    links = "".join(f'<a href="/{i}">{prose(i, 3)}</a> ' for i in range(40))
    page = (
        f'<body><div class="top">{links}</div><article><h1><a href="/x">Title</a></h1><p>The lead.</p><div class="wrap">'
        f'<div class="tags">{links}</div><div class="entry-content">{body}</div></div><section class="short"><p>An '
        "addition.</p></section></article></body>"
    )
    pages = spark.createDataFrame([(1, "http://a.example/x", page)], "page_id long, url string, html string")
    parts = page_text.page_texts(pages).first().text.split("\n\n")
    assert parts[:2] == ["Title", "The lead."] and parts[-1] == "An addition."
    assert parts[3:-1] == [prose(i, 60) for i in range(5)]


BODY = "".join(f"<p>{prose(i, 40)}</p>" for i in range(4))
TEXT = "\n\n".join(["Title", *(prose(i, 40) for i in range(4))])
ADVERT = f"<div><p>Buy now. {prose(70, 30)}</p></div>"


@pytest.mark.parametrize("page", [
    f'<body><div class="wrap has-sidebar"><article><h2>Title</h2>{BODY}</article><div class="sidebar">{prose(60, 9)}</div></div></body>',
    f'<body class="no-sidebar"><div class="site no-sidebar"><h1>Title</h1>{BODY}</div></body>',
    f'<body><form id="search-form"><div><h1>Title</h1>{BODY}</div><footer>Imprint</footer></form></body>',
    f"<body><header><h1>Site</h1></header><article><header><h1>Title</h1></header>{BODY}</article></body>",
    f'<body><article><div class="entry-header"><h1>Title</h1></div>{BODY}<form>Your name</form></article></body>',
    f"<body><article><h1>Title</h1>{BODY}</article>{ADVERT}</body>",
    f"<html><head><title>Tab</title><body><main><h1>Title</h1>{BODY}</main></body></html>",
    f'<body><article><h1>Title</h1>{BODY}</article><section class="comments"><article><h2>Re</h2>{BODY * 3}</article></section></body>',
], ids=["sidebar theme", "marked body", "page-wide form", "own header", "entry header", "unmarked advert", "open head", "comments"])
def test_wrappers_headers_and_adverts_do_not_hide_or_join_the_article(spark, page):
    pages = spark.createDataFrame([(1, "http://a.example/x", page)], "page_id long, url string, html string")
    assert page_text.page_texts(pages).first().text == TEXT


def test_pages_of_a_host_outvote_what_stands_beside_one_article(spark):
    plain = f'<body><div class="post-{{}}"><h1>Title</h1>{BODY}</div>{{}}</body>'
    rows = [(i, "http://a.example/x", plain.format(i, ADVERT if i == 3 else "")) for i in range(5)]
    rows += [(9, "http://b.example/x", rows[3][2])] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = [(r.page_id, r.text) for r in page_text.page_texts(pages).orderBy("page_id").collect()]
    assert texts[:5] == [(i, TEXT) for i in range(5)]
    assert texts[5] == texts[6] and texts[5][1].startswith(TEXT + "\n\nBuy now.")  # alone, that page has no one to correct it
    assert page_text.page_texts(pages.limit(0)).collect() == []


def test_very_long_pages_and_tied_votes_are_whole_and_steady(spark):
    long = "".join(f"<p>{prose(i, 50)}</p>" for i in range(3000))
    rows = [(1, "http://a.example/1", f'<div class="x">{long}</div>'), (2, "http://a.example/2", f'<div class="y">{long}</div>')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    whole = "\n\n".join(prose(i, 50) for i in range(3000))
    assert {r.text for r in page_text.page_texts(pages).collect()} == {whole}
    assert {r.path for r in page_text.host_paths(pages).collect()} == {"/div.x"}


def test_tool_calls_are_linked_ordered_and_validated(spark):
    calls = spark.createDataFrame(
        [
            (1, "c", 5, "find", '{"n": 2, "what": "x"}', "b"), (1, "b", 3, "find", '{"what": 3, "who": 1}', "a"),
            (1, "a", 1, "find", '{"what":"y"}', None), (2, "a", 1, "lost", "{}", "b"), (2, "b", 2, "find", "{", "a"),
            (1, None, 1, "find", "{}", None), (1, "a", 1, "find", '{"what":"y"}', None),
        ],
        "conv_id long, call_id string, turn int, tool string, arguments string, after string",
    )
    results = spark.createDataFrame([(1, "a", 2, "found"), (1, "z", 9, "?")], "conv_id long, call_id string, turn int, content string")
    schemas = spark.createDataFrame(
        [("find", "what", "string", True), ("find", "n", "integer", False)],
        "tool string, parameter string, type string, required boolean",
    )
    rows = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: r.depth for k, r in rows.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "a"): None, (2, "b"): None}
    assert rows[1, "a"].linked == '{"arguments":{"what":"y"},"id":"a","name":"find","result":"found"}'
    assert rows[1, "b"].errors == ["unknown who", "wrong type what"] and rows[1, "c"].errors == []
    assert rows[2, "a"].errors == ["unknown tool"] and rows[2, "b"].errors == ["arguments are not JSON"]


def test_licences_are_told_apart_by_wording(spark):
    lines = [*ODD, "Licensed under CC BY-SA 4.0.", f"{prose(1, 9)}\nreleased under the MIT license", "We license nothing."]
    got = {r.doc_id: (r.license, r.line) for r in licenses.find_licenses(documents(spark, lines)).collect()}
    assert got == {8: ("CC-BY-SA-4.0", 0), 9: ("MIT", 1)}


def test_every_notice_of_a_text_is_found_across_lines(spark):
    long = {name: text for name, text in licenses.NOTICES if len(text) > 100}
    texts = [
        "Copyright (c) 2020 A. Body\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
        "of this software and associated documentation files (the \"Software\"), to deal\nin the Software without "
        "restriction, including without limitation the rights\nto use it.",
        f"{prose(1, 500)} released under the MIT License. {prose(2, 500)} Licensed under CC BY 4.0 and CC BY-SA 4.0.",
        *("# " + text.replace(" ", "\n# ") for text in long.values()),
    ]
    got = {}
    for r in licenses.find_licenses(documents(spark, texts)).orderBy("doc_id", "start", "end").collect():
        got.setdefault(r.doc_id, []).append((r.license, r.line))
        assert not r.missing and r.line == texts[r.doc_id][: r.start].count("\n")
    assert got[0] == [("MIT", 2)] and got[1] == [("MIT", 0), ("CC-BY-4.0", 0), ("CC-BY-SA-4.0", 0)]
    assert [got[i + 2] for i in range(len(long))] == [[(name, 0)] for name in long]


GNU = (
    "This {} is free software{} you can redistribute it and/or modify it\nunder the terms of the GNU {}General Public License as "
    "published by\nthe Free Software Foundation{} either version {}, or (at your option) any later version."
)
CLAUSES = [
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
    "following conditions are met:",
    "1. Redistributions of source code must retain the above copyright\n   notice, this list of conditions and the following "
    "disclaimer.\n2. Redistributions in binary form must reproduce the above copyright\n   notice, this list of conditions and "
    "the following disclaimer in the\n   documentation and/or other materials provided with the distribution.",
    "3. Neither the name of Some Body nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission.",
]


def test_versions_and_close_relatives_of_licences_are_told_apart(spark):
    cases = [
        ("GPL-1.0", GNU.format("program", ";", "", ";", "1")), ("GPL-2.0", GNU.format("program", ";", "", ";", "2")),
        ("GPL-3.0", GNU.format("program", ":", "", ",", "3")), ("LGPL-2.1", GNU.format("library", ";", "Lesser ", ";", "2.1")),
        ("LGPL-3.0", GNU.format("library", ":", "Lesser ", ",", "3")), ("LGPL-2.0", GNU.format("library", ";", "Library ", ";", "2")),
        ("AGPL-3.0", GNU.format("program", ":", "Affero ", ",", "3")), (None, GNU.format("program", ":", "", ",", "9")),
        ("BSD", CLAUSES[0]), ("BSD-2-Clause", "\n".join(CLAUSES[:2])), ("BSD-3-Clause", "\n".join(CLAUSES)),
        ("CC-BY-NC-SA-3.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License."),
        ("CC-BY-3.0", "Licensed under CC BY 3.0"), (None, "Licensed under CC BY 5.0"),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ]
    texts = [f"{prose(i, 300)}\n{text}\n{prose(i + 50, i * 40)}" for i, (_, text) in enumerate(cases)]
    got = {}
    for r in licenses.find_licenses(documents(spark, texts)).collect():
        got.setdefault(r.doc_id, []).append(r.license)
    assert got == {i: [name] for i, (name, _) in enumerate(cases) if name}


def test_own_notices_are_found_wherever_they_stand(spark):
    # With fewer words in front, the notice begins at any place of a block.
    own = [("House", "All rights stay with the House of Examples"), ("Plain", "take it and do what you like with it for as long"), ("None", "")]
    texts = [f"{prose(1, n)} {text}. {prose(2, 60)} {text}" for n in range(0, 60) for _, text in own[:2]] + ODD
    found = licenses.find_licenses(documents(spark, texts), own)
    counts = {(r.doc_id, r.license): r["count"] for r in found.groupBy("doc_id", "license").count().collect()}
    assert counts == {(i, own[i % 2][0]): 2 for i in range(len(texts) - len(ODD))}
    assert licenses.find_licenses(documents(spark, texts).limit(0)).collect() == []


def test_network_predicts_held_out_order_better_than_shuffled_words(spark):
    rng = random.Random(8)
    cycle = "red orange yellow green blue indigo violet".split()

    def ordered():
        at = rng.randrange(7)
        return [cycle[(at + i) % 7] for i in range(70)]

    train = documents(spark, [" ".join(ordered()) for _ in range(400)]).coalesce(2)
    mixed = ordered()
    rng.shuffle(mixed)
    classes = masked_scoring.word_classes(train)
    flat = masked_scoring.train_network(masked_scoring.encode(train, classes), classes, 4)
    asked = documents(spark, [" ".join(ordered()), " ".join(mixed), None, ""])
    rows = {r.doc_id: r for r in masked_scoring.score_documents(masked_scoring.encode(asked, classes), classes, flat).collect()}
    assert rows[0].per_word > rows[1].per_word + 0.3
    assert rows[2].log_likelihood == 0 and rows[2].per_word is None and rows[3].n_words == 0


def test_every_word_is_masked_in_one_round():
    turns = [masked_scoring.masked(np.random.default_rng(3), 1000, turn, 4) for turn in range(4)]
    assert (np.sum(turns, 0) == 1).all() and min(map(np.sum, turns)) > 150


def test_rare_words_score_by_their_own_counts(spark):
    vocabulary = [f"w{i}" for i in range(6000)]  # made up
    texts = [" ".join(vocabulary)] + [" ".join(vocabulary[:4000])] * 3
    classes = masked_scoring.word_classes(documents(spark, texts))
    shared = [w for w in vocabulary if w not in classes]
    common, rare = next((a, b) for a in shared[:900] for b in shared[1000:] if classes[a] == classes[b])
    lacking = next(w for w in map("x{}".format, range(99_999)) if classes[w] == classes[rare])
    encoded = masked_scoring.encode(documents(spark, [common, rare, lacking]), classes)
    flat = masked_scoring.GapNetwork(classes.shares).flat
    got = {r.doc_id: r.per_word for r in masked_scoring.score_documents(encoded, classes, flat).collect()}
    assert got[0] - got[1] == pytest.approx(np.log(4)) and got[1] - got[2] == pytest.approx(np.log(2))
    sides = [masked_scoring.side_for(10**n) for n in (4, 6, 8)]
    assert sides == sorted(set(sides))


def test_pipeline_stages_take_odd_and_empty_tables(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet").withColumns({"removed": F.lit(1), "removed_lines": F.lit(2)})
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd_tables).count() == 0, name
        got = stage(spark, docs, odd_tables)
        assert got.count() > 0 and (name == "packing" or got.columns == docs.columns), name
