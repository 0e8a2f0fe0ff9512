"""SimHash near-deduplication by meeting in the middle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderproof.llm.common import hot_keys, split_join, stored
from orderproof.llm.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BITS = 64
#: Shingle hashes whose bits are counted at once.
CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, as a signed integer.

    Words are runs of anything but ASCII white space, with A to Z lower-cased.
    Each run of ``shingle_words`` words, repeats included, is hashed by XXH64; a
    shorter text is one shingle. A bit is set if more than half of the hashes
    have it. A text without words, or a null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    shingles = map(b" ".join, runs) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), ">u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        own = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(own, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (long) of each row."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [simhash(text, shingle_words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": values})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(hashed, "doc_id long, fingerprint long")


def ball(radius: int) -> list[int]:
    """Masks of all patterns of at most ``radius`` set bits, as signed integers."""
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(BITS), size)
    ]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in few bits.

    ``prints`` has distinct values in column fingerprint. Each emits every
    variant within half of ``max_bits``; two fingerprints within ``max_bits``
    of each other share a variant. A variant has at most as many fingerprints
    as the ball has masks, whatever the data, so none can be hot.

    With an even ``max_bits``, all who share a variant are within reach of
    each other, and each is linked to the next only: fewer links, the same
    components. Otherwise all pairs of a variant are compared. Either way the
    distance of each pair is verified.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in ball(-(-max_bits // 2))])
    variants = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
        F.col("fingerprint").alias("b"),
    )
    if max_bits % 2:
        others = variants.withColumnRenamed("b", "a")
        pairs = others.join(variants, "variant").where("a < b")
    else:
        same = Window.partitionBy("variant").orderBy("b")
        pairs = variants.select(F.lag("b").over(same).alias("a"), "b")
    return pairs.where(f"bit_count(a ^ b) <= {max_bits}").select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of each row.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    texts without words share fingerprint 0 and link like any other.
    ``component_id`` is the smallest doc_id reachable over links, the own
    included; null if no document of the component has a doc_id.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("copies")
    )
    distinct = stored(distinct, "distinct-fingerprints")
    components = connected_components(near_pairs(distinct.select("fingerprint"), max_bits))
    joined = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    sizes = joined.groupBy("component").agg(
        F.min("first_doc").alias("component_id"), F.count("*").alias("members")
    )
    named = split_join(
        joined,
        sizes.select("component", "component_id"),
        "component",
        hot_keys(sizes, "component", "members"),
        "fingerprint",
    ).select("fingerprint", "component_id")
    return split_join(
        prints, named, "fingerprint", hot_keys(distinct, "fingerprint", "copies"), "doc_id"
    ).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their near-duplicates.

    Repeated rows with one doc_id and text count once. Rows without a doc_id
    stay if they resemble no document that has one.
    """
    found = near_duplicates(docs)
    first = found.where("doc_id <=> component_id").select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["_first"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])
