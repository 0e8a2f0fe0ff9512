"""Sharding: groups of documents to shards of nearly equal size."""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderproof.llm.common import hot_keys, split_join, stored

#: Rows of a shard that one task numbers.
ROWS_PER_PART = 200_000
#: Groups of one size for each shard, from which they are placed all at once.
BULK = 4


def schedule(classes: list[tuple[int, int]], shards: int) -> dict[int, list[int]]:
    """Longest processing time first: each group to the shard with the least so far.

    ``classes`` lists (size, groups of that size); a size occurs once. Returns
    how many groups of each size every shard gets. Ties go to the first shard.
    Groups of one size can change places, so of many at once only the number for
    each shard is worked out: as many as bring it up to a common level.
    """
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, groups in sorted(classes, reverse=True):
        counts = [0] * shards
        if groups > BULK * shards:
            taken = lambda level: [max(0, (level - load) // size + 1) for load, _ in loads]
            low, high = loads[0][0] - 1, loads[0][0] + size * groups
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if sum(taken(middle)) <= groups else (low, middle - 1)
            for (_, shard), n in zip(loads, taken(low), strict=True):
                counts[shard] = n
            loads = [(load + size * counts[shard], shard) for load, shard in loads]
            heapq.heapify(loads)
        for _ in range(groups - sum(counts)):
            load, shard = loads[0]
            counts[shard] += 1
            heapq.heapreplace(loads, (load + size, shard))
        placed[size] = counts
    return placed


def numbered(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with column ``name``: gapless numbers from 0 among the rows of each ``key``.

    Rows are dealt by hash into parts, so no task numbers a whole hot key.
    """
    parts = max(1, -(-rows.count() // ROWS_PER_PART))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(order[0]), F.lit(parts)))
    sizes = dealt.groupBy(key, "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(key).orderBy("part")) - F.col("n")
    within = Window.partitionBy(key, "part").orderBy(*order)
    return (
        dealt.withColumn("rank", F.row_number().over(within) - 1)
        .join(sizes.select(key, "part", before.alias("before")), [key, "part"])
        .withColumn(name, F.col("before") + F.col("rank"))
        .drop("part", "rank", "before")
    )


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Columns doc_id, size, text_crc32, shard and slot, for each row of ``docs``.

    A document's size is its text's UTF-8 bytes plus ``overhead``. Documents
    with equal texts stay together (a null text equals an empty one), so a
    group larger than a shard's fair share fills one shard alone. Slots count
    from 0 within a shard without gaps. An empty table gives no rows.

    The scheduler sees each size of a group once, with the number of such
    groups. A corpus of n bytes has fewer than sqrt(2 * n) different sizes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("digest"),
        ),
        "sizes",
    )
    groups = stored(
        sized.groupBy("digest").agg(F.sum("size").alias("total"), F.count("*").alias("copies")),
        "groups",
    )
    classes = groups.groupBy("total").agg(F.count("*").alias("groups"))
    placed = schedule([(row.total, row.groups) for row in classes.collect()], shards)
    ends = [(size, list(accumulate(counts))) for size, counts in placed.items()]
    places = docs.sparkSession.createDataFrame(ends, "total long, ends array<long>")
    own = numbered(groups, "total", ["digest"], "number")
    hot = hot_keys(classes, "total", "groups")
    shard = F.size(F.filter("ends", lambda end: end <= F.col("number"))).alias("shard")
    dealt = split_join(own, places, "total", hot, "digest").select("digest", shard)
    rows = stored(
        split_join(sized, dealt, "digest", hot_keys(groups, "digest", "copies"), "doc_id"), "dealt"
    )
    return numbered(rows, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )
