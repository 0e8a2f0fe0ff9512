"""What changed between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, now: DataFrame, key: str) -> DataFrame:
    """Rows of ``now`` that ``before`` lacks or has with other values.

    ``key`` is unique in both; NULL is one key. NULL equals NULL and NaN equals
    NaN. Columns: ``key``, ``change`` (added or changed), ``changed_columns``
    (names in column order, NULL for added rows), and the structs ``before``
    (NULL for added rows) and ``now``.
    """
    values = [c for c in now.columns if c != key]
    old = before.select(F.col(key).alias("_key"), F.struct(*values).alias("before"))
    new = now.select(key, F.struct(*values).alias("now"))
    both = new.join(old, F.col(key).eqNullSafe(F.col("_key")), "left")
    differs = [
        F.when(~F.col("before")[c].eqNullSafe(F.col("now")[c]), F.lit(c)) for c in values
    ]
    names = F.when(F.col("before").isNotNull(), F.concat_ws(", ", *differs))
    return both.withColumn("changed_columns", names).where(
        F.col("before").isNull() | (F.col("changed_columns") != "")
    ).select(
        key,
        F.when(F.col("before").isNull(), "added").otherwise("changed").alias("change"),
        "changed_columns",
        "before",
        "now",
    )
