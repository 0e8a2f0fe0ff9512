"""Delivery sessions: stretches of arrivals without a longer pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderproof.streaming.jobs import (
    DEFAULT_MAX_FILES,
    checkpoint_of,
    read_partials,
    run_to_end,
    write_partial,
)
from orderproof.streaming.sources import read_all_feeds_stream

GAP_MINUTES = 60

PARTIALS = (
    "feed string, feed_file string, slot bigint, first timestamp, last timestamp, rows bigint"
)


def arrival_slots(rows: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Arrivals of each feed and file in slots as long as the gap.

    Rows of one slot are never further apart than the gap, so they are in one
    session, and the slot's first and last arrival say all about its ends.
    """
    slot = F.floor(F.unix_micros("received_at") / F.lit(gap_minutes * 60_000_000))
    return rows.groupBy("feed", "feed_file", slot.alias("slot")).agg(
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
        F.count("*").alias("rows"),
    )


def delivery_sessions(slots: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions of each feed from its slots, which may come in any order and in parts.

    A pause longer than the gap starts a new session. Only slots are put in
    order: a feed has at most as many as there were gap-long stretches of time.
    """
    whole = slots.groupBy("feed", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy("feed").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    starts = F.when(pause <= gap_minutes * 60_000_000, 0).otherwise(1)
    numbered = whole.withColumn("starts", starts).select(
        "feed", "slot", F.sum("starts").over(in_time).alias("session")
    )
    return (
        slots.join(numbered, ["feed", "slot"])
        .groupBy("feed", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("rows").alias("rows"),
            F.count_distinct("feed_file").alias("files"),
        )
        .drop("session")
    )


def stream_delivery_sessions(
    spark: SparkSession,
    landing: str,
    root: str,
    gap_minutes: int = GAP_MINUTES,
    max_files: int = DEFAULT_MAX_FILES,
) -> DataFrame:
    """Sessions of all that has landed so far; late rows extend or join sessions.

    Each batch stores its slots under its number, and replaces them when it is
    run again after a stop. Sessions are put together from the slots of all
    batches, so nothing is ever too late.
    """
    folder = f"{root.rstrip('/')}/session_slots"
    query = (
        read_all_feeds_stream(spark, landing, max_files)
        .select("feed", "feed_file", "received_at")
        .writeStream.foreachBatch(
            lambda batch, number: write_partial(arrival_slots(batch, gap_minutes), folder, number)
        )
        .option("checkpointLocation", checkpoint_of(root, "sessions"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return delivery_sessions(read_partials(spark, folder, PARTIALS), gap_minutes)
