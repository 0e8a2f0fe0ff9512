"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderproof.llm.common import ascii_lower

#: Buckets of an index at least, and digests that one bucket should hold at most (about 160 MB).
BUCKETS = 64
BUCKET_DIGESTS = 4_000_000


def buckets_for(digests: int) -> int:
    """The number of buckets for an index that is to grow to so many digests."""
    return max(BUCKETS, -(-digests // BUCKET_DIGESTS))


class DigestIndex:
    """A table of digests seen so far, bucketed and sorted by digest.

    ``location`` is a folder that all executors share. A later session opens
    the same index by the same location and bucket count (see
    :func:`buckets_for`). ``doc_id`` names the document that brought a digest
    first.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, buckets: int = BUCKETS):
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, doc_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
            f"LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, batch: DataFrame) -> None:
        """Append the batch's digests that the index lacks.

        ``batch`` has digest and doc_id. Of equal digests in it, the largest
        doc_id enters. The anti-join merges the batch with the buckets, so only
        the batch is shuffled. Each batch adds sorted files to the buckets, which
        a task sorts together again when it reads a bucket of several. Rows are
        dealt by bucket, so a bucket gets one file however many tasks write.
        """
        unique = batch.groupBy("digest").agg(F.max("doc_id").alias("doc_id"))
        new = unique.join(self.entries().hint("merge"), "digest", "left_anti")
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        new.repartition(self.buckets, bucket).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each text with A to Z lower-cased; null counts as empty."""
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    return docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))
