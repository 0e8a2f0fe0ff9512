"""Join helpers that keep row-level joins safe at scale.

Which side is broadcast is left to Spark, which measures bytes at run time.
Shuffle joins split hot keys and the NULL key, so one key holding a large
share of the rows never lands in a single task. Dimension keys get a match
marker so a left join can tell "no match" from a NULL attribute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fact rows of one key that a task should read at most; keys with more are hot.
# n rows have at most n / ROWS_PER_SALT hot keys, so their list can be broadcast.
ROWS_PER_SALT = 10_000_000


def with_marker(dim: DataFrame, marker: str) -> DataFrame:
    """Add a non-NULL marker column that survives only on matched rows."""
    return dim.withColumn(marker, F.lit(True))


def distinct_keys(df: DataFrame, keys: Sequence[str], marker: str) -> DataFrame:
    """Distinct non-NULL key values of ``df`` with a match marker."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return with_marker(df.select(*keys).where(cond).distinct(), marker)


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keys of more than ``ROWS_PER_SALT`` rows, with the salts to spread each over.

    ``rows`` should be a cheap source of the key, such as the delivered feed
    column: counting reads that one column and combines map-side, so each
    task sends one row per key it saw. Salting only spreads work, so a hot
    list taken before deduplication serves joins of the deduplicated rows.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
    return counts.where(F.col("_rows") > ROWS_PER_SALT).select(
        key, F.ceil(F.col("_rows") / F.lit(ROWS_PER_SALT)).cast("bigint").alias("_salts")
    )


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join of ``fact`` to ``dim`` on ``key`` that splits hot keys.

    ``hot`` is the hot-key list (:func:`hot_keys`); without it the list is
    counted from ``fact`` itself, which recomputes ``fact`` once more.

    Fact rows of a hot key get a salt from a hash of ``spread_by`` (a
    deterministic column, so retried tasks reproduce it) and the dimension
    rows of that key are replicated once per salt; all other keys keep salt
    0. Fact rows with a NULL key match nothing, so the hash itself is their
    salt and they spread over all tasks, however many they are. ``how`` is any
    join type that keeps fact rows on the left (left, inner, left_semi,
    left_anti).
    """
    hot = F.broadcast(hot if hot is not None else hot_keys(fact, key))
    spread = F.xxhash64(F.col(spread_by))
    salted_fact = fact.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col(key).isNull(), spread)
        .when(F.col("_salts").isNotNull(), F.pmod(spread, F.col("_salts")))
        .otherwise(F.lit(0).cast("bigint")),
    ).drop("_salts")
    last = F.coalesce(F.col("_salts"), F.lit(1)) - F.lit(1)
    salted_dim = dim.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), last))
    ).drop("_salts")
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def no_hot_keys(fact: DataFrame, key: str) -> DataFrame:
    """An empty hot-key list: only NULL keys get spread.

    For join keys that cannot concentrate (an order ID names at most a few
    dozen items), this skips the counting pass.
    """
    key_type = fact.schema[key].dataType.simpleString()
    none = fact.sparkSession.range(1).where(F.lit(False))
    return none.select(F.lit(None).cast(key_type).alias(key), F.col("id").alias("_salts"))
