"""What the corpus operators share: stored tables and joins that split hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderproof.session import work_dir

#: ASCII white space: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Rows of one join key that a single task should read at most. A corpus of n
#: rows has at most n / ROWS_PER_PART keys above it, so that list can be broadcast.
ROWS_PER_PART = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it back.

    The result no longer depends on the steps before it, so a lost executor
    costs the reading of a file and not the work that made it.
    """
    path = work_dir(df.sparkSession, f"corpus-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, parts: int, name: str) -> DataFrame:
    """Like :func:`stored`, in ``parts`` buckets by ``key``.

    A join on ``key`` with rows in as many partitions doesn't shuffle it again.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"corpus-{name}")
    table = path.rpartition("/")[2].replace("-", "_")
    rows = df.repartition(parts, key).write.format("parquet").bucketBy(parts, key)
    rows.option("path", path).saveAsTable(table)
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # Only the name goes; the files are outside the warehouse.
    return found


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def hot_keys(
    counts: DataFrame, key: str, rows: str, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Keys with more than ``rows_per_part`` rows, and the parts to split each into.

    ``counts`` has one row for each key; column ``rows`` counts its rows.
    """
    return counts.where(F.col(rows) > rows_per_part).select(
        F.col(key).alias("_hot_key"),
        F.ceil(F.col(rows) / F.lit(rows_per_part)).cast("int").alias("_parts"),
    )


def split_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot: DataFrame, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, whose keys are unique, splitting ``hot`` keys.

    Rows of a hot key are dealt over its parts by a hash of ``spread_by``, and
    its one lookup row is repeated for each part. Other keys have one part.
    """
    marked = F.broadcast(hot)
    dealt = (
        rows.join(marked, F.col(key) == F.col("_hot_key"), "left")
        .withColumn("_part", F.expr(f"int(coalesce(pmod(xxhash64({spread_by}), _parts), 0))"))
        .drop("_hot_key", "_parts")
    )
    copies = (
        lookup.join(marked, F.col(key) == F.col("_hot_key"), "left")
        .withColumn("_part", F.explode(F.expr("sequence(0, coalesce(_parts, 1) - 1)")))
        .drop("_hot_key", "_parts")
    )
    return dealt.join(copies, [key, "_part"], how).drop("_part")


def with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of ``docs`` out of struct column ``row``, with another text.

    ``n_chars`` follows the text where the table has it.
    """
    own = {"text": text, "n_chars": F.length(text).cast("long")}
    return [own.get(c, F.col("row")[c]).alias(c) for c in docs.columns]
