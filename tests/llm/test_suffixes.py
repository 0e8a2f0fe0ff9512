"""Passage removal against plain versions, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from corpus_rows import SCHEMA, documents

from orderproof.llm import suffixes


def plain_removal(rows: list[tuple], match: int) -> dict:
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    first: dict[bytes, int] = {}
    for doc_id, raw in texts:
        for i in range(len(raw) - match + 1):
            own = raw[i : i + match]
            first[own] = min(first.get(own, doc_id), doc_id)
    out = {}
    for doc_id, raw in texts:
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - match + 1):
            if first[raw[i : i + match]] < doc_id:
                gone[i : i + match] = True
        out[doc_id] = (len(raw), int(gone.sum()), bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("seed", range(6))
def test_suffixes_are_sorted(seed):
    rng = random.Random(seed)
    docs = [bytes(rng.choice(b"ab" if seed % 2 else b"abc\x00\xf4") for _ in range(rng.randrange(1, 40))) for _ in range(30)]
    docs += docs[:5]
    ends = np.cumsum([len(d) for d in docs])
    text = np.frombuffer(b"".join(docs), np.uint8)
    names, shared = suffixes.sort_suffixes(text, ends)
    # An empty suffix has the name of the next document's start; documents are counted apart.
    starts = [0, *ends[:-1].tolist()]
    every = sorted(
        (d[i:], at) for at, d in enumerate(docs) for i in range(len(d) + 1)
    )
    strings = [s for s, _ in every]
    assert names.tolist() == [starts[at] + len(docs[at]) - len(s) for s, at in every]
    for one, other, n in zip(strings, strings[1:], shared[1:].tolist(), strict=False):
        common = next((i for i, (a, b) in enumerate(zip(one, other, strict=False)) if a != b), min(len(one), len(other)))
        assert n == common


@pytest.mark.parametrize(
    ("match", "block", "bucket", "segments"),
    [(50, 4000, 9000, 40_000), (50, 4000, 9000, 5), (20, 1500, 2000, 3), (50, 1 << 22, 1 << 23, 40_000)],
)
def test_removed_bytes(spark, monkeypatch, match, block, bucket, segments):
    monkeypatch.setattr(suffixes, "SEED_SEGMENTS", segments)
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", block)
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", bucket)
    rows = documents()
    rng = random.Random(4)
    passage = rows[0][1].replace("\n", " ")[:120].ljust(120, "x")
    for i in range(100, 140):
        own = "".join(rng.choice("abcdefgh é") for _ in range(rng.randrange(200)))
        rows.append((i, own + passage[rng.randrange(40) :] + own[::-1], "en", "s", 1))
    rows.append((200, "ab" * 300, None, None, None))
    rows.append((201, "b" + "ab" * 200, None, None, None))
    rng.shuffle(rows)
    found = suffixes.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), match).collect()
    got = {r.doc_id: (r.n_bytes, sum(b - a for a, b in r.spans), bytes(r.kept)) for r in found}
    assert got == plain_removal(rows, match) and len(found) == len(rows)
    assert any(n for _, n, _ in got.values())


def test_passage_in_every_document_fills_no_bucket(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", 4000)
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(60))
    passage = word() * 2
    rows = [(i, word() + passage + word(), None, None, None) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(8)
    blocks = suffixes.make_blocks(docs, 4)

    def largest(limit: int) -> int:
        """The most segments that one bucket gets."""
        monkeypatch.setattr(suffixes, "SEED_SEGMENTS", limit)
        shared = suffixes._shared_seeds(blocks, 20, 50)
        strings = suffixes._shared_strings(blocks, shared, 20, 4, 50)
        sent = suffixes._shared_segments(blocks, shared.unionByName(strings), 20, 4, 50)
        counts = sent.where("bucket >= 0").groupBy("bucket").agg({"sizes": "count", "ids": "collect_list"})
        return max(sum(len(x) // 8 for x in r[2]) for r in counts.collect())

    assert largest(40) < largest(40_000) / 2


def test_no_documents(spark):
    assert suffixes.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
