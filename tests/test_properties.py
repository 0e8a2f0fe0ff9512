"""Properties that hold on any feeds: counts agree across plans and layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comparing import assert_same_rows
from orderproof.operators import rules
from orderproof.plans import jobs
from orderproof.plans.run import QualityRun
from orderproof.sources.feeds import Feeds, read_feeds


def _run(spark, data_dir):
    return jobs.quality_run(spark, data_dir)


def test_shared_passes_equal_single_rule_plans(spark, odd_dir):
    run = _run(spark, odd_dir)
    suite = {r.rule_name: r.failed_records for r in run.dq_summary.collect()}
    single = {r.name: run.rule(r.name).first()["failed_records"] for r in rules.RULES}
    assert suite == single


def test_failing_rows_add_up_to_counts(spark, odd_dir):
    run = _run(spark, odd_dir)
    listed = {
        r["rule_name"]: r["count"]
        for r in run.rule_failing_rows.groupBy("rule_name").count().collect()
    }
    for row in run.dq_summary.collect():
        assert listed.get(row.rule_name, 0) == row.failed_records, row.rule_name


def test_date_pairs_of_a_much_repeated_order(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    copies = (
        feeds.orders.limit(1)
        .withColumns({"order_id": F.lit("REPEATED"), "order_date": F.lit("no date")})
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(2000))))
        .drop("copy")
    )
    run = QualityRun(
        Feeds(feeds.customers, feeds.products, feeds.orders.unionByName(copies), feeds.items,
              feeds.payments)
    )
    listed = rules.invalid_order_date_rows(run)
    assert listed.where("record_key = 'REPEATED'").count() == 2000 * 2000
    assert listed.count() == run.rule("invalid_order_date").first()["failed_records"]


def test_staging_keeps_rows_and_dedup_is_idempotent(spark, odd_dir):
    run = _run(spark, odd_dir)
    assert run.orders.count() == run.feeds.orders.count()
    again = QualityRun(
        Feeds(run.feeds.customers, run.feeds.products, run.feeds.orders, run.feeds.items,
              run.feeds.payments)
    )
    from orderproof.operators.dedup import dedup_orders

    assert_same_rows(dedup_orders(run.orders_u).collect(), again.orders_u.collect())


def test_status_counts_and_mismatch_flags(spark, odd_dir):
    run = _run(spark, odd_dir)
    kpis = run.run_kpis.first()
    assert kpis["ready_orders"] + kpis["review_orders"] == kpis["raw_orders"]
    mismatches = run.mart_orders.where("has_payment_mismatch_issue").count()
    assert mismatches == run.rule("payment_amount_mismatch").first()["failed_records"]


def test_repartitioning_changes_nothing(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    shuffled = Feeds(*[f.repartition(7, F.rand(3)) for f in
                       (feeds.customers, feeds.products, feeds.orders, feeds.items, feeds.payments)])
    a, b = QualityRun(feeds), QualityRun(shuffled)
    assert_same_rows(a.mart_orders.collect(), b.mart_orders.collect())
    assert_same_rows(a.dq_summary.collect(), b.dq_summary.collect())


def test_shared_passes_list_what_each_rule_lists(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(rules, "PAIRS_PER_RUN", 3)
    run = jobs.quality_run(spark, odd_dir)
    count = lambda df: {(r.rule_name, r.record_key): r["count"] for r in df.groupBy("rule_name", "record_key").count().collect()}
    own = [r.failing(run).select(F.lit(r.name).alias("rule_name"), "record_key") for r in rules.RULES]
    assert count(rules.failing_rows(run)) == count(reduce(DataFrame.unionByName, own))
