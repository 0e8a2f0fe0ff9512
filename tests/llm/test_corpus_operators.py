"""The corpus operators against brute-force versions, on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from corpus_rows import SCHEMA, documents, sentence
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderproof.llm import (
    digests,
    graph,
    language,
    lines,
    mixing,
    packing,
    quality,
    queries,
    shards,
    simhash,
    urls,
)

WHITE = " \t\n\x0b\x0c\r"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


@pytest.fixture(scope="module")
def clashing(docs):
    """The documents with columns named like those that operators add."""
    names = ("row", "digest", "line", "part", "key", "fingerprint", "n_words", "epoch", "kept", "own")
    return docs.withColumns({name: F.lit("x") for name in names})


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("least", [2, 5])
def test_frequent_lines(docs, clashing, least):
    rows = documents()
    key = lambda line: lower(line.strip(WHITE))
    seen = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")} if k)
    expected = {}
    for r in rows:
        own = (r[1] or "").split("\n")
        kept = [x for x in own if not key(x) or seen[key(x)] < least]
        expected[r[0]] = (len(own), len(own) - len(kept), "\n".join(kept))
    assert any(n for _, n, _ in expected.values())
    for table in (docs, clashing):
        found = lines.frequent_lines(table, least).select("row.doc_id", "n_lines", "n_dropped", "kept_text")
        assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    changed = lines.drop_frequent_lines(clashing, least)
    assert changed.columns == clashing.columns
    assert {r.doc_id: r.text or "" for r in changed.collect()} == {k: v[2] for k, v in expected.items()}


def test_repeated_rows_count_as_documents(spark):
    rows = spark.createDataFrame([(1, "a\nb")] * 3 + [(2, "b")], "doc_id long, text string")
    found = lines.drop_frequent_lines(rows, 4).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, "a")] * 3 + [(2, "")]


def test_exact_duplicates(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    groups = defaultdict(list)
    for r in documents():
        groups[lower(r[1] or "")].append(r[0])
    expected = {
        i: (max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids
    }
    assert max(map(len, groups.values())) > 2
    found = queries.exact_duplicates(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)


def plain_simhash(text: str | None) -> int:
    words = [w for w in lower(text or "").translate(str.maketrans(WHITE, " " * 6)).split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes: dict[int, int], bits: int) -> dict[int, int]:
    """By comparing all pairs again and again."""
    found = {n: n for n in nodes}
    while True:
        new = {
            a: min(found[b] for b in nodes if (nodes[a] ^ nodes[b]).bit_count() <= bits) for a in nodes
        }
        if new == found:
            return found
        found = new


def test_near_duplicates(docs, clashing):
    prints = {r[0]: plain_simhash(r[1]) for r in documents()}
    expected = {i: (f"{prints[i]:016x}", c) for i, c in components(prints, 2).items()}
    for table in (docs, clashing):
        found = simhash.near_duplicates(table).collect()
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == expected
    assert {r.doc_id for r in simhash.keep_one_of_each(clashing).collect()} == {
        c for _, c in expected.values()
    }


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_links_between_close_fingerprints(spark, bits):
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) for _ in range(5)}
    for _ in range(40):
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(64) ^ (rng.random() < 0.5) << rng.randrange(64))
    signed = lambda x: x - (x >> 63 << 64)
    rows = spark.createDataFrame([(signed(x),) for x in prints], "fingerprint long")
    found = graph.connected_components(simhash.near_pairs(rows, bits)).collect()
    got = {signed(x): signed(x) for x in prints} | {r.node: r.component for r in found}
    expected = components({signed(x): x for x in prints}, bits)
    assert got == expected and len(set(expected.values())) < len(prints)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 300)]
    star = [(1000, 1001 + i) for i in range(500)]
    rows = spark.createDataFrame(chain + star + [(7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in graph.connected_components(rows).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {1001 + i: 1000 for i in range(500)}


def test_shards(docs):
    rows = {r[0]: (r[1] or "") for r in documents()}
    found = shards.shard_documents(docs, 4).collect()
    assert len(found) == len(rows)
    by_shard, by_text = defaultdict(list), defaultdict(set)
    for r in found:
        raw = rows[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        by_shard[r.shard].append(r)
        by_text[rows[r.doc_id]].add(r.shard)
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())


@pytest.mark.parametrize("most", [3, 400])
def test_schedule_puts_each_group_on_the_least_loaded_shard(most):
    rng = random.Random(most)
    classes = [(size, rng.randrange(1, most)) for size in rng.sample(range(1, 1000), 60)] + [(50_000, 1)]
    loads, expected = [0] * 7, {}
    for size, groups in sorted(classes, reverse=True):
        counts = expected[size] = [0] * 7
        for _ in range(groups):
            shard = loads.index(min(loads))
            loads[shard] += size
            counts[shard] += 1
    assert shards.schedule(classes, 7) == expected
    assert shards.schedule([(3, 10**12)], 7)[3] == [10**12 // 7 + (at < 10**12 % 7) for at in range(7)]


def test_shards_follow_the_schedule(docs, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_PART", 5)
    totals = Counter()
    for row in documents():
        totals[row[1] or ""] += len((row[1] or "").encode()) + 16
    placed = shards.schedule(list(Counter(totals.values()).items()), 4)
    found = Counter()
    for row in shards.shard_documents(docs, 4).collect():
        found[row.shard] += row["size"]
    assert found == {s: sum(size * counts[s] for size, counts in placed.items()) for s in range(4)}


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in text.translate(str.maketrans(WHITE, " " * 6)).split(" ") if w]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    hit = {
        i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1
    }
    own = [x for x in text.split("\n") if x.strip(WHITE)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(own) - len(set(own)),
        len(hit),
    )


def test_text_counts():
    texts = [r[1] for r in documents()] + ["a b c a b c a", "x x x x", "a\na \na\n\n", "a b c d"]
    for text in texts:
        assert quality.text_counts(text)[:5] == plain_counts(text)


def test_learned_rules_reject_bad_documents_only(spark, docs):
    rng = random.Random(5)
    good = [(i, sentence(rng, 80), 1) for i in range(300)]
    bad = [(i, " ".join(w + "###" for w in sentence(rng, 80).split()), 0) for i in range(300, 400)]
    loud = [(i, " ".join(w + "!!" for w in sentence(rng, 80).split()), 0) for i in range(400, 460)]
    rows = spark.createDataFrame(good + bad + loud, "doc_id long, text string, quality int")
    labels = rows.where("doc_id % 2 = 0").select("doc_id", "quality")
    found = quality.judge_quality(rows.drop("quality"), labels).collect()
    assert {r.doc_id for r in found if r.kept} == {r[0] for r in good}
    assert {r.rule for r in found} > {None}
    kept = quality.keep_good(rows.withColumn("own", F.lit(1)), labels)
    assert kept.count() == len(good) and kept.columns[-1] == "own"
    none = quality.judge_quality(docs, labels.where("false")).collect()
    assert all(r.kept != r.base_failed for r in none) and len(none) == len(documents())


def test_languages(spark):
    vowels = {"aa": "aeiou", "bb": "yöüäa", "cc": "оуаыи"}
    rng = random.Random(2)
    word = lambda lang: "".join(rng.choice("bdklmnrst") + rng.choice(vowels[lang]) for _ in range(3))
    text = lambda lang, n: " ".join(word(lang) for _ in range(n))
    rows = [(i, text(lang := rng.choice(list(vowels)), rng.randrange(5, 90)), lang) for i in range(240)]
    mixed = text("aa", 60) + " " + text("cc", 30)
    odd = [(900, None, None), (901, "", "aa"), (902, "12 ## 7", "bb"), (903, mixed, None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = language.identify_languages(table.drop("lang"), table.where("doc_id % 3 != 1")).collect()
    got = {r.doc_id: r for r in found}
    assert len(found) == len(rows) + len(odd)
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i % 3 == 1]) > 0.97
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert set(got[903].languages) == {"aa", "cc"} and abs(got[903].score - 2 / 3) < 0.1
    nothing = language.identify_languages(table, table.where("false"))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_copies_do_not_crowd_out_a_language(spark):
    rng = random.Random(4)
    rows = [(sentence(rng, 20), lang) for lang in ("aa", "bb") for _ in range(40)]
    table = spark.createDataFrame(rows, "text string, lang string")
    copies = spark.range(50_000).select(F.lit(rows[0][0]).alias("text"), F.lit("aa").alias("lang"))
    langs, model = language.fit_languages(table.union(copies), train_rows=40)
    expected_langs, expected = language.fit_languages(table, train_rows=40)
    assert langs == expected_langs == ["aa", "bb"] and np.array_equal(model, expected)


def test_word_ids_equal_those_of_the_whole_text():
    plain = Tokenizer.from_file(TOKENIZER)
    texts = [r[1] or "" for r in documents()] + ["It's ΑΣ e\u0301 <|endoftext|> x\u00a0y don't!?"]
    ids, ends = packing.WordTokenizer(TOKENIZER).encode(pa.array(texts))
    own = [ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)]
    assert own == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing(docs, clashing):
    plain = Tokenizer.from_file(TOKENIZER)
    ids = {r[0]: plain.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in documents()}
    for table, capacity in ((docs, 256), (clashing, 300)):
        found = packing.pack_documents(table, TOKENIZER, capacity).toPandas()
        for doc_id, own in found.sort_values("piece").groupby("doc_id"):
            parts = [ids[doc_id][s : s + n] for s, n in zip(own["start"], own["length"], strict=True)]
            assert sum(parts, []) == ids[doc_id]
            assert (own["length"][:-1] == capacity).all()
            sums = [zlib.crc32(np.array(p, "<u4").tobytes()) for p in parts]
            assert sums == own["ids_crc32"].tolist()
        assert set(found["doc_id"]) == set(ids)
        for _, own in found.sort_values("offset").groupby("sequence_id"):
            assert own["length"].sum() <= capacity
            assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
        least = -(-sum(map(len, ids.values())) // capacity)
        assert found["sequence_id"].nunique() <= least + 1


@pytest.mark.parametrize("copies", [1, 20])
def test_evolution_beats_best_fit(copies):
    # 9 sequences hold one set of these pieces exactly; best fit pairs 510 with 270 and needs 11.
    lengths = np.repeat([510, 270, 260, 230], np.array([6, 6, 6, 12]) * copies)
    start = packing.best_fit(lengths, np.full(len(lengths), -1), np.arange(len(lengths)), 1000)
    assert start.max() + 1 == 11 * copies
    packings = packing.evolve(lengths, [], 1, 1000)
    for found in packings:
        assert np.bincount(found, lengths).max() <= 1000 and len(found) == len(lengths)
    assert packings[0].max() < start.max()
    assert packings[0].max() + 1 <= 10 * copies


def test_evolution_reaches_the_least_number():
    rng = np.random.default_rng(1)
    cuts = np.sort(rng.choice(np.arange(1, 100), (200, 2)), axis=1)
    lengths = np.concatenate((cuts[:, 0], cuts[:, 1] - cuts[:, 0], 100 - cuts[:, 1]))
    lengths = lengths[lengths > 0]
    assert packing.evolve(lengths, [], 1, 100)[0].max() + 1 == 200


def test_mixing(docs, clashing):
    weights = mixing.source_weights(docs, max_repeats=1.5).toPandas()
    assert abs(weights["weight"].sum() - 1) < 1e-9
    assert weights["repeats"].min() == 1 and 1.49 < weights["repeats"].max() <= 1.5
    ratio = np.log(weights["weight"] / weights["weight"][0]) / np.log(weights["share"] / weights["share"][0])
    assert ratio.dropna().std() < 1e-6
    counts = Counter(r.doc_id for r in mixing.mix_sources(docs, max_repeats=1.5).collect())
    assert set(counts) == {r[0] for r in documents()} and set(counts.values()) <= {1, 2}
    rows = mixing.repeat_to_weights(clashing, max_repeats=1.5)
    assert rows.columns == clashing.columns
    assert Counter(r.doc_id for r in rows.collect()) == counts
    # Each source's tokens meet its budget to within a document.
    words = {r[0]: len((r[1] or "").split()) + 1 for r in documents()}
    sources = {r[0]: r[3] for r in documents()}
    for w in weights.itertuples():
        own = {i: counts[i] for i in counts if sources[i] == w.source or (sources[i] is None and pd.isna(w.source))}
        read = sum(words[i] * n for i, n in own.items())
        assert 0 <= read - w.tokens * w.repeats + 1e-3 <= max(words[i] for i in own)


def test_small_sources_repeat_up_to_four_times(spark):
    rows = [(i, "a b c", "small" if i < 10 else "large") for i in range(170)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(table).toPandas()
    assert found["source"].value_counts().to_dict() == {"large": 160, "small": 40}
    small = found[found["source"] == "small"].iloc[0]
    assert np.allclose([small["share"], small["weight"]], [10 / 170, 40 / 200], atol=1e-4)


def test_target_entropy(docs):
    weights = mixing.source_weights(docs, target_entropy=1.2, max_repeats=1e9).toPandas()["weight"]
    assert abs(-(weights * np.log(weights)).sum() - 1.2) < 1e-3


def test_url_rules(spark):
    cases = {
        "https://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/2#z": ("m.example.com", "/en/2", "example.com/en/", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://com/x": ("com", "/x", "com/", "allow"),
        "http://telecom/x": ("telecom", "/x", None, "allow"),
        "ftp://x.net/fr/a://b": ("x.net", "/fr/a://b", "net/fr/", "block"),
        "x://É.net?q=/es/": ("É.net", "", None, "allow"),
        "no host": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, None) for i, url in enumerate(cases)]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got == dict(enumerate(cases.values()))


def test_distrust_runs_against_links(spark):
    link = lambda host: f'<a class="x" href="https://{host}/a">there</a>'
    pages = [
        (1, "http://bad.net/fr/", None),
        (2, "http://farm.org/", link("bad.net")),
        (3, "http://good.com/", link("friend.org")),
        (4, "http://friend.org/", link("good.com")),
        (5, "http://www.farm.org/", ""),
        (6, "http://lonely.org/", link("nowhere.org")),
    ]
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r.verdict for r in found.collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "block", 6: "allow"}


def test_distrust_passes_hosts_without_pages(spark):
    """Made-up pages: parent domains and the target of a link have none of their own."""
    pages = [
        ("http://a.x.spam.net/fr/", None, "block"),
        ("http://b.y.spam.net/", '<a href="//nowhere.org/">there</a>', "block"),
        ("http://farm.org/", '<a href="//new.spam.net/">there</a>', "block"),
        ("http://other.net/", None, "allow"),
        ("http://bad.co.uk/fr/", None, "block"),
        ("http://good.co.uk/", None, "allow"),
        ("http://10.0.0.1/fr/", None, "block"),
        ("http://11.0.0.1/", None, "allow"),
    ]
    rows = [(i, url, html) for i, (url, html, _) in enumerate(pages)]
    rules = (("net/fr/", "block"), ("uk/fr/", "block"), ("10.0.0.1/", "block"))
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in urls.judge_urls(table, rules).collect()}
    assert [found[i].verdict for i in range(len(pages))] == [x[2] for x in pages]
    assert [found[i].host_distrust for i in (3, 5, 7)] == [None] * 3


def test_hosts_seed_by_their_share_of_blocked_pages(spark):
    link = '<a href="http://few.net/">there</a>'
    paths = {"few.net": ["fr/", "a", "b", "c"], "most.net": ["fr/1", "fr/2", "fr/3", "a"]}
    rows = [(f"http://{host}/{path}", None) for host, own in paths.items() for path in own]
    rows.append(("http://reader.org/", link))
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    found = {(r.host, r.rule): r for r in urls.judge_urls(table).collect()}
    own = {host: (r.verdict, round(r.host_distrust, 9)) for (host, rule), r in found.items() if not rule}
    assert own == {"few.net": ("allow", 0.25), "most.net": ("block", 0.75), "reader.org": ("allow", 0.25)}


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    for query in (
        queries.mix_sources,
        queries.frequent_lines,
        queries.judge_urls,
        queries.shard_documents,
        queries.judge_quality,
        queries.near_duplicates,
        queries.exact_duplicates,
        queries.pack_documents,
        queries.identify_languages,
    ):
        assert query(spark, str(tmp_path)).collect() == []


def test_digest_index_of_a_large_corpus_has_more_buckets():
    assert digests.buckets_for(0) == digests.buckets_for(1_000_000) == digests.BUCKETS
    assert digests.buckets_for(10**11) * digests.BUCKET_DIGESTS >= 10**11


def test_digest_index_keeps_one_file_per_bucket_however_many_tasks_write(spark, tmp_path, monkeypatch):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"))
    own = type(rows).repartition
    monkeypatch.setattr(type(rows), "repartition", lambda df, n, *by: own(df, 3 * n + 1, *by))
    index = digests.DigestIndex(spark, "one_file_index", str(tmp_path / "index"), 8)
    index.add(rows)
    index.add(rows)  # brings nothing new
    assert index.entries().count() == 3000
    assert len(list((tmp_path / "index").glob("*.parquet"))) == 8
    spark.sql("DROP TABLE one_file_index")
