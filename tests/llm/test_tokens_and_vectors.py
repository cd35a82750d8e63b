"""Token counts, token alignment and whitening against plain versions of their rules.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from spark_tally.llm import token_alignment, token_counts, whitening

ODD_TEXTS = [
    None, "", " ", "word", "two words\n", "  led by spaces  and  more ", "a\n b\r\n\tc  \n d", "don't <|endoftext|>stop<|endoftext|>",
    "marks ▁ of the model", "<s> tags </s> <unk>", "σοφία 東京 naïve ﬁ 🙂 \x00 \x1c x\xa0y", "x" * 3000, "and again", "and again",
]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioklmnrst", k=rng.randint(1, 9))) + rng.choice(["", "", ",", ".\n"]) for _ in range(words))


TEXTS = [*ODD_TEXTS, *(prose(i, 200) for i in range(10)), prose(99, 40_000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a null id, a repeated row and columns whose names the operators also use."""
    rows = [(i, t, "x", 0) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 0), (3, "word", "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, row int").repartition(3)


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("sample_texts", [1, 1000])
def test_token_counts_equal_the_tokenizers(docs, folder, sample_texts):
    path = os.path.join(folder, token_counts.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(docs, path, limit=100, sample_texts=sample_texts).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row.text or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), expected, expected > 100)


def token_bytes(folder):
    """What the tokens of both vocabularies spell, by id."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in kept]
    alphabet = {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(others)}
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    spelled = {i: bytes(alphabet[c] for c in t) for t, i in library.get_vocab().items() if t != "<|endoftext|>"}
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECES_FILE))

    def piece(i):
        p = model.id_to_piece(i)
        return bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()

    return library, spelled, model, piece


def test_alignment_equals_walking_over_all_token_ends(docs, folder):
    library, spelled, model, piece = token_bytes(folder)

    def walk(text):
        a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        if b"".join(map(piece, b)) != (" " + text if text else "").encode():
            return [], [], [], []
        sides = []
        for ids, spell in ((a, spelled.__getitem__), (b, piece)):
            at, ends = 0, {}
            for i in ids:
                at += len(spell(i))
                ends[at] = i
            sides.append(ends)
        groups, links, parts = [], [], ([], [])
        for end in sorted({*sides[0], *sides[1]}):
            for part, ends in zip(parts, sides):
                part.extend([ends[end]] if end in ends else [])
            if end in sides[0] and end in sides[1]:
                groups.append("|".join(",".join(map(str, part)) for part in parts))
                links.append((sides[0][end], sides[1][end]))
                parts = ([], [])
        return a, b, groups, links

    files = [os.path.join(folder, f) for f in (token_alignment.BYTES_FILE, token_alignment.PIECES_FILE)]
    aligned = token_alignment.stored(token_alignment.align_tokens(docs, *files), "aligned")
    rows = docs.collect()
    walked = [(r.doc_id, *walk(r.text)) for r in rows]
    got = sorted(((r.doc_id, r.n_a, r.n_b, r.n_groups, r.groups) for r in aligned.collect()), key=repr)
    assert got == sorted(((i, len(a), len(b), len(g), ";".join(g)) for i, a, b, g, _ in walked), key=repr)

    counts = Counter(link for *_, links in walked for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for b in {b for _, b in counts}}
    expected = sorted(
        ((i, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for i, *_, links in walked),
        key=repr,
    )
    for share in (1e-6, 0.001, 1.1):  # all pairs in the broadcast table, some, none
        rated = token_alignment.rate_links(aligned, share).collect()
        assert sorted(((r.doc_id, r.n_links, r.n_best, r.count_sum) for r in rated), key=repr) == expected


def test_chains_of_overlapping_tokens_form_one_group():
    starts, ends = np.array([0, 3, 6, 0, 2, 5]), np.array([3, 6, 8, 2, 5, 8])
    order, group = token_alignment.coalesce(starts, ends, np.repeat([0, 1], 3))
    assert group.tolist() == [0] * 6 and starts[order].tolist() == [0, 0, 2, 3, 5, 6]


@pytest.mark.parametrize("size, count", [(80, 16), (6, 16), (1, 3)])
def test_eigenpairs_of_known_matrices(size, count):
    rng = np.random.default_rng(size)
    axes, _ = np.linalg.qr(rng.normal(size=(size, size)))
    values = np.sort(np.round(rng.exponential(4, size)))[::-1] + 0.0  # rounded, so that some are equal or zero
    matrix = (axes * values) @ axes.T
    found, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, size, count)
    assert np.allclose(found, values[:count], atol=1e-12 * max(values[0], 1))
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values[0], 1))
    assert np.allclose(vectors.T @ vectors, np.eye(min(size, count)), atol=1e-12)


def test_whitening_equals_numpy_and_leaves_out_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 20)) * np.linspace(1, 4, 20)).astype("f4").tolist()
    good += [good[0]] * 150  # one vector a third of all rows
    nan, inf = float("nan"), float("inf")
    bad = [None, [], [1.0] * 19, [None] + [1.0] * 19, [nan] + [1.0] * 19, [-inf] + [1.0] * 19]
    rows = [(i, v, 7) for i, v in enumerate(good)] + [(None, v, 7) for v in bad]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(4), 5).toPandas()

    x = np.floor(64 * np.array(good)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (n * x - sums) / n
    covariance = ((n * fit - sums) / n).T @ ((n * fit - sums) / n) / n
    values, axes = np.linalg.eigh(covariance)
    expected = centred @ axes[:, :-6:-1] / np.sqrt(values[:-6:-1])
    got = got.sort_values(["vec_id", "component"])
    whitened = got["whitened"].to_numpy().reshape(len(good), 5)
    assert np.allclose(whitened * np.sign((whitened * expected).sum(0)), expected, atol=1e-9)
    assert np.allclose(got["explained"][:5], values[:-6:-1] / values.sum())
    assert got["deviation"].tolist() == np.repeat(((n * x - sums) ** 2).sum(1), 5).tolist()
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9


def test_empty_tables_and_equal_vectors_give_no_rows(spark, folder):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(folder, token_counts.TOKENIZER_FILE)
    assert token_counts.count_tokens(none, path).columns == ["doc_id", "text", "n_bytes", "n_tokens", "over_limit"]
    assert token_counts.count_tokens(none, path).count() == 0
    files = [os.path.join(folder, f) for f in (token_alignment.BYTES_FILE, token_alignment.PIECES_FILE)]
    aligned = token_alignment.stored(token_alignment.align_tokens(none, *files), "aligned")
    assert token_alignment.rate_links(aligned).count() == 0
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
