"""Approvals overtaken by later rows, and runs over repaired feeds."""

from __future__ import annotations

import pytest
from comparing import norm_rows
from pyspark.sql import functions as F

from orderproof.plans import approvals, jobs
from orderproof.plans.run import QualityRun
from orderproof.sources.feeds import Feeds, read_feeds


def as_set(rows) -> set:
    return set(norm_rows(rows))


def test_approvals_equal_whole_runs_at_each_time(spark, odd_dir, tmp_path):
    """A run over all rows received by then has the same mart row for each approved order."""
    feeds = read_feeds(spark, odd_dir, landing=True).by_table()
    times = ["2026-02-10 12:00:00", "2026-06-01 09:30:00", "2026-11-20 00:00:00"]
    # Orders that hold items without an ID are the hard ones; take those and every twentieth other.
    orders = feeds["raw_orders"].where("order_id is not null").select("order_id").distinct()
    unnamed = feeds["raw_order_items"].where("order_item_id is null").select("order_id")
    chosen = orders.join(unnamed.distinct(), "order_id", "left_semi").union(
        orders.where("pmod(xxhash64(order_id), 20) = 0")
    ).distinct()
    at = F.element_at(F.array(*[F.lit(t).cast("timestamp") for t in times]), F.expr("int(pmod(hash(order_id), 3)) + 1"))
    made = chosen.select(
        F.xxhash64("order_id").alias("approval_id"), F.lit("order").alias("scope"),
        F.col("order_id").alias("target"), F.lit("owner").alias("approved_by"), at.alias("approved_at"),
    )
    made.write.parquet(str(tmp_path / "approvals"))
    made = spark.read.parquet(str(tmp_path / "approvals"))
    found = approvals.overtaken_approvals(feeds, made).collect()
    now = {r.order_id: r for r in jobs.mart_orders(spark, odd_dir).collect()}
    want = []
    for time in times:
        known = [df.where(F.col("received_at") <= F.lit(time).cast("timestamp")) for df in feeds.values()]
        decided = made.where(F.col("approved_at") == F.lit(time).cast("timestamp"))
        then = {r.order_id: r for r in QualityRun(Feeds(*known)).mart_orders.collect()}
        for row in decided.collect():
            old, new = then.get(row.target), now[row.target]
            changed = old and ", ".join(c for c in new.__fields__ if old[c] != new[c])
            if changed != "":
                want.append(
                    (row.target, row.approval_id, row.approved_at, changed, old and old.data_quality_status,
                     new.data_quality_status, old and old.order_total, new.order_total)
                )
    assert as_set(found) == as_set(want) and len(found) == len(want) > 20
