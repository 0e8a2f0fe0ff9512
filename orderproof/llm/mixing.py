"""Mixing sources to target weights."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderproof.llm.common import hot_keys, split_join, stored, with_text

#: Times that the most repeated source may run through. Repeating data up to
#: about four times costs little quality.
MAX_REPEATS = 4.0
BLOCK_TOKENS = 4_000_000
#: Exponents tried in each pass over the table of sources.
GRID = 16


def count_tokens(text: Column) -> Column:
    """Words of a text plus one for its end, so that empty texts weigh something."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")) + F.lit(1)


def _source_key() -> Column:
    """Sources as keys that are never null; a null source differs from an empty one."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("none"))


def find_exponent(
    shares: DataFrame, target_entropy: float | None, max_repeats: float, turns: int = 8
) -> float:
    """The smallest exponent from 0 to 1 whose weights meet the targets.

    Weights are share ** exponent, normalised: 1 keeps the natural mix, 0
    makes all sources equal. Entropy (nats) falls and repeats fall as the
    exponent grows. Without ``target_entropy`` the most even mix within
    ``max_repeats`` is taken; with it, one no more even than that entropy.
    Each turn of the bisection tests GRID points in one aggregation, so only
    sums leave Spark, however many sources there are.
    """
    low, high = 0.0, 1.0
    for _ in range(turns):
        grid = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        sums = [
            F.struct(
                F.sum(F.pow("share", F.lit(a))),
                F.sum(F.pow("share", F.lit(a)) * F.log("share")),
                F.max(F.pow("share", F.lit(a - 1))) / F.min(F.pow("share", F.lit(a - 1))),
            )
            for a in grid
        ]
        for a, (total, logs, repeats) in zip(grid, shares.agg(*sums).first(), strict=True):
            if total is None:
                return 1.0
            entropy = math.log(total) - a * logs / total
            if repeats <= max_repeats and (target_entropy is None or entropy <= target_entropy):
                high = a
                break
            low = a
        else:
            return 1.0
    return high


def source_weights(
    docs: DataFrame, target_entropy: float | None = None, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """One row for each source: its share, target weight and passes.

    The token budget is the smallest one in which every source runs through
    at least once, so no document is lost: sources below their target weight
    repeat, up to ``max_repeats`` times. A pass is a permutation of the source
    by a hash; the last, partial one takes the documents up to ``cutoff``, the
    hash at which the source's budget is spent, to within one document.

    Columns: key, source, tokens, documents, share, weight, repeats, passes
    (full ones), cutoff (long; null if there is no partial pass).
    """
    sized = stored(
        docs.select(
            "doc_id", "source", _source_key().alias("key"), count_tokens(F.col("text")).alias("n")
        ),
        "tokens",
    )
    sources = sized.groupBy("key").agg(
        F.any_value("source").alias("source"),
        F.sum("n").alias("tokens"),
        F.count("*").alias("documents"),
    )
    total = sized.agg(F.sum("n")).first()[0] or 1
    shares = stored(sources.withColumn("share", F.col("tokens") / F.lit(total)), "sources")
    a = find_exponent(shares, target_entropy, max_repeats)
    norm, least = shares.agg(
        F.sum(F.pow("share", F.lit(a))), F.min(F.pow("share", F.lit(a - 1)))
    ).first()
    weights = shares.withColumn("weight", F.pow("share", F.lit(a)) / F.lit(norm or 1.0)).withColumn(
        "repeats", F.round(F.pow("share", F.lit(a - 1)) / F.lit(least or 1.0), 9)
    )
    weights = weights.withColumn("passes", F.floor("repeats").cast("int")).withColumn(
        "rest", (F.col("repeats") - F.col("passes")) * F.col("tokens")
    )
    # The running total of a partial pass: within parts of the hash range, then over the parts.
    placed = (
        split_join(
            sized.select("doc_id", "key", "n"),
            weights.select("key", "passes", "rest", "documents"),
            "key",
            hot_keys(shares, "key", "documents"),
            "doc_id",
        )
        .where("rest > 0")
        .withColumn("order", _order("passes"))
        .withColumn("part", F.expr("floor((order / pow(2, 64) + 0.5) * ceil(documents / 100000))"))
    )
    parts = placed.groupBy("key", "part").agg(F.sum("n").alias("in_part"), F.max("rest").alias("rest"))
    before = F.sum("in_part").over(Window.partitionBy("key").orderBy("part")) - F.col("in_part")
    crossing = parts.withColumn("before", before).where(
        "before < rest and before + in_part >= rest"
    )
    running = F.sum("n").over(
        Window.partitionBy("key", "part").orderBy("order", "doc_id").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )
    cutoffs = (
        placed.drop("rest")
        .join(crossing, ["key", "part"])
        .withColumn("running", F.col("before") + running - F.col("n"))
        .where("running < rest")
        .groupBy("key")
        .agg(F.max("order").alias("cutoff"))
    )
    return stored(weights.drop("rest").join(cutoffs, "key", "left"), "weights")


def _order(epoch: str) -> Column:
    """The place of a document in the permutation of a pass."""
    return F.xxhash64(F.lit("mix"), F.col("doc_id"), F.col(epoch).cast("int"))


def _repeated(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """``rows`` (with doc_id and key) once for each pass that takes them, as epoch."""
    joined = split_join(
        rows,
        weights.select("key", "passes", "cutoff", "share", "weight", "repeats"),
        "key",
        hot_keys(weights, "key", "documents"),
        "doc_id",
    )
    partial = F.coalesce(_order("passes") <= F.col("cutoff"), F.lit(False)).cast("int")
    return joined.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("passes") + partial - F.lit(1)))
    )


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_repeats: float = MAX_REPEATS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """The training order: a row for each time that a document is read.

    Columns: doc_id, source, epoch, block, slot, weight, repeats, share (what
    the source has of the input's tokens, as weight is of the mix). The order is
    cut into blocks of about ``block_tokens`` tokens; each source's passes are
    spread evenly over the blocks, so each block holds the target weights,
    and a block's documents are permuted (slot, from 0). Null sources are a
    source of their own. No input gives no rows.
    """
    weights = source_weights(docs, target_entropy, max_repeats)
    budget = weights.agg(F.sum(F.col("tokens") * F.col("repeats"))).first()[0] or 1
    blocks = max(1, round(budget / block_tokens))
    rows = _repeated(docs.select("doc_id", "source", _source_key().alias("key")), weights)
    along = (F.col("epoch") + _order("epoch") / F.lit(2.0**64) + F.lit(0.5)) / F.col("repeats")
    # A partial pass takes the lowest hashes, which lie at the front of its span.
    block = F.least(F.floor(along * F.lit(blocks)), F.lit(blocks - 1)).cast("long")
    in_block = Window.partitionBy("block").orderBy(
        F.xxhash64(F.lit("slot"), "doc_id", "epoch"), "doc_id", "epoch"
    )
    return (
        rows.withColumn("block", block)
        .withColumn("slot", F.row_number().over(in_block) - 1)
        .select("doc_id", "source", "epoch", "block", "slot", "weight", "repeats", "share")
    )


def repeat_to_weights(docs: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``docs`` with each row repeated as the mix reads it; each stays at least once."""
    weights = source_weights(docs, max_repeats=max_repeats)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _source_key().alias("key"))
    return _repeated(rows, weights).select("row.*")
