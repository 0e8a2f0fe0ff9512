"""Source divergence, embedding whitening and token counts against brute-force versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import SCHEMA, documents
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderproof.llm import divergence, queries, tokens, whitening

BYTE_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER)


def audit_by_hand(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, found = defaultdict(Counter), defaultdict(Counter)
    groups = defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang, source].update(words)
        found[lang].update(set(words))
    out = set()
    for lang, sources in groups.items():
        kept = [term for term, n in found[lang].items() if n >= least]
        share = {}
        for source in [*sources, None]:
            n = sum((counts[lang, s] for s in sources if source in (s, None)), Counter())
            total = sum(n[t] for t in kept) + len(kept)
            share[source] = {t: 1 + 10**9 * (n[t] + 1) // total for t in kept}
        distance = lambda p, q: (p - q) ** 2 // q
        for source in sources:
            pairs = [
                (-sum(distance(share[source][t], share[other][t]) for t in kept), other.encode())
                for other in sources - {source}
            ]
            terms = [
                (-distance(share[source][t], share[None][t]), t.encode())
                for t in kept
                if counts[lang, source][t] and share[source][t] > share[None][t]
            ]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                for rank, (value, item) in enumerate(items, 1):
                    out.add((lang, source, part, item.decode(), -value, rank))
    return out


@pytest.mark.parametrize("folded", [1, divergence.FOLDED])
def test_audit_sources(spark, monkeypatch, folded):
    monkeypatch.setattr(divergence, "FOLDED", folded)
    monkeypatch.setattr(divergence, "PIECE", 50)
    # Made up: a lone source, one without terms, and terms that tie.
    rows = documents() + [(900, "alpha0 beta", "fr", "s0", 11), (901, "12 34", "en", "numbers", 5)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("value", F.lit("x")).repartition(3)
    found = divergence.audit_sources(docs, top_terms=20).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == audit_by_hand(rows, 3, 20)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_shares_stay_exact_beyond_64_bits():
    counts, total = np.array([7 * 10**12 + 3, 0, 10**13]), 2 * 10**13 + 1
    expected = [1 + 10**9 * (int(n) + 1) // total for n in counts]
    assert divergence.shares(counts, total).tolist() == expected


def test_whiten_embeddings(spark):
    rng = np.random.default_rng(5)
    mixed = rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7)) / 5
    mixed[:, 6] = mixed[:, 5]  # A direction without variance.
    vectors = [(i, v.tolist()) for i, v in enumerate(mixed)]
    odd = [None, [None] + [0.0] * 6, [float("nan")] * 7, [float("inf")] + [0.0] * 6]
    rows = vectors + [(500 + i, vectors[3][1]) for i in range(50)] + [(600 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = whitening.whiten(table.withColumn("x", F.lit("x"))).toPandas()
    x = np.floor(mixed.astype(np.float32).astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 350 * 4 and set(found["n"]) == {n}
    for component in range(1, 5):
        own = found[found["component"] == component].set_index("vec_id").loc[range(300)]
        expected = (x - sums / n) @ axes[:, -component] / np.sqrt(values[-component])
        sign = np.sign(expected @ own["whitened"])
        np.testing.assert_allclose(own["whitened"] * sign, expected, atol=1e-9)
        np.testing.assert_allclose(own["explained"], values[-component] / values.sum(), rtol=1e-9)
        assert own["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert found["identity_error"].max() < 1e-9
    copies = found[(found["vec_id"] == 3) | (found["vec_id"] >= 500)]
    assert copies.groupby("component")["whitened"].nunique().tolist() == [1] * 4


def test_whiten_few_embeddings(spark):
    schema = "vec_id long, embedding array<float>"
    for rows, expected in (
        ([], 0),
        ([(1, [1.0, 2.0]), (2, [1.0, 2.0])], 0),
        ([(1, []), (2, None)], 0),
        ([(1, [1.0, 2.0]), (2, [3.0])], 2),
    ):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == expected


@pytest.mark.parametrize("width", [1, 2, 9, 40])
def test_principal_axes(width):
    rows = np.random.default_rng(width).normal(size=(3 * width, width))
    values, axes = whitening.principal_axes(rows.T @ rows)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(rows.T @ rows)[::-1], rtol=1e-10)
    np.testing.assert_allclose(axes.T @ axes, np.eye(width), atol=1e-10)


def test_deviations_beyond_64_bits():
    x, sums = np.array([[3 * 10**9, 1], [10**9, 0]]), np.array([10**9, 1])
    assert whitening.deviations(x, 2, sums) == [None, 10**18 + 1]


@pytest.fixture(scope="module")
def counter():
    return tokens.TokenCounter(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER)
    encode = lambda texts: tokenizer.encode_batch(texts, add_special_tokens=False)
    return lambda texts: [len(found.ids) for found in encode(texts)]


# Characters that meet in the rules for words, and pieces of an added token.
PIECES = st.sampled_from(
    [*"abstmdrevl'SZ \n\t\r.,-=19é漢😀\xa0́　", "  ", "'re", "'ll", "<|endoftext|>", "<|", "the", "ing"]
)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(PIECES, max_size=40).map("".join) | st.text(max_size=20), min_size=1, max_size=4))
def test_token_counts_follow_the_library(counter, library, texts):
    assert counter.counts(texts).tolist() == library(texts)


def test_token_counts_across_slices(counter, library, monkeypatch):
    rng = random.Random(3)
    # Made up: long runs of one character, a long word, and plain texts.
    texts = ["a" * 777, " " * 300 + "x", "=" * 1000, "".join(rng.choices("abcdefgh1", k=3000)), ""]
    texts += [row[1] or "" for row in documents()]
    expected = library(texts)
    for slice_size, states in ((1 << 20, 1 << 15), (7, 1 << 15), (1000, 50)):
        monkeypatch.setattr(tokens, "SLICE", slice_size)
        monkeypatch.setattr(tokens, "MAX_STATES", states)
        assert counter.counts(texts).tolist() == expected


def test_count_tokens(spark, library):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("n_tokens", F.lit("x"))
    found = tokens.count_tokens(docs, BYTE_TOKENIZER, limit=20).collect()
    texts = [row[1] or "" for row in rows]
    counts = library(texts)
    expected = [(r[0], len(t.encode()), n, n > 20) for r, t, n in zip(rows, texts, counts, strict=True)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert tokens.count_tokens(docs.limit(0), BYTE_TOKENIZER).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
