"""The stored run: layers, restart, extracts, report and publication areas."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from comparing import assert_same_rows
from orderproof.plans import pipeline
from orderproof.plans.run import QualityRun
from orderproof.sources.store import TableStore


def _raw(spark, small_dir):
    return pipeline.read_raw_tables(spark, small_dir)


def test_layers_are_counted_in_order(spark, small_dir, tmp_path):
    done = pipeline.publication_run(spark, _raw(spark, small_dir), str(tmp_path / "store"))
    rows = done.layer_counts().collect()
    assert [r.layer for r in rows] == ["raw"] * 5 + ["staging"] * 5 + ["deduplicated"] * 3 + [
        "quality"
    ] + ["mart"] * 2
    by_name = {r.table_name: r.row_count for r in rows}
    assert by_name["stg_orders"] == by_name["raw_orders"]
    assert by_name["dq_summary"] == 15
    assert by_name["mart_orders"] == by_name["stg_orders_unique"]


def test_resumed_run_equals_uninterrupted_run(spark, small_dir, tmp_path):
    raw = _raw(spark, small_dir)
    whole = pipeline.publication_run(spark, raw, str(tmp_path / "whole"))
    first = pipeline.publication_run(spark, raw, str(tmp_path / "stopped"), until="deduplicated")
    # An uncommitted, half-written table of the interrupted attempt.
    first.store.write("dq_summary", first.tables["stg_orders"].limit(3), first.run_id)
    resumed = pipeline.publication_run(spark, raw, str(tmp_path / "stopped"))
    assert resumed.run.verdict.collect() == whole.run.verdict.collect()
    for name in ("dq_summary", "mart_orders", "mart_order_items", "stg_orders_unique"):
        assert_same_rows(resumed.tables[name].collect(), whole.tables[name].collect())
    # The reused layers are the very versions the stopped attempt committed.
    assert resumed.store.committed(resumed.run_id, "staging") == first.store.committed(
        first.run_id, "staging"
    )


def test_report_is_one_nested_document(spark, small_dir, tmp_path):
    done = pipeline.publication_run(spark, _raw(spark, small_dir), str(tmp_path / "store"))
    path = pipeline.write_report(done)
    local = path[len("file:"):] if path.startswith("file:") else path
    parts = [p for p in os.listdir(local) if p.startswith("part-")]
    with open(os.path.join(local, parts[0]), encoding="utf-8") as handle:
        docs = [json.loads(line) for line in handle if line.strip()]
    assert len(docs) == 1
    doc = docs[0]
    assert doc["publication_status"] in ("Approved", "Blocked")
    assert set(doc["kpis"]) == {
        "raw_orders", "ready_orders", "review_orders", "critical_failures",
        "warning_failures", "quality_score",
    }
    assert len(doc["review_queue_head"]) <= 10
    assert [r["rule_name"] for r in doc["failed_rules"]] == [
        r.rule_name for r in done.run.failed_rules.collect()
    ]


def test_publication_areas_split_every_row_once(spark, small_dir, tmp_path):
    done = pipeline.publication_run(spark, _raw(spark, small_dir), str(tmp_path / "store"))
    orders, items = done.tables["mart_orders"], done.tables["mart_order_items"]
    paths = pipeline.publish_areas(orders, items, str(tmp_path / "publish"))
    counts = {(r.area, r.grain): r.rows for r in pipeline.area_counts(spark, paths).collect()}
    assert counts[("ready", "orders")] + counts[("review", "orders")] == orders.count()
    assert counts[("ready", "items")] + counts[("review", "items")] == items.count()
    ready = spark.read.parquet(paths["orders"]).where(F.col("area") == "ready")
    assert ready.where(F.col("data_quality_status") != "Ready").count() == 0
    review_items = spark.read.parquet(paths["items"]).where(F.col("area") == "review")
    assert review_items.where(F.col("order_id").isNull()).count() == items.where(
        F.col("order_id").isNull()
    ).count()


def test_figures_of_a_run_are_computed_once(spark, small_dir, tmp_path):
    done = pipeline.publication_run(spark, _raw(spark, small_dir), str(tmp_path / "store"))
    anew = QualityRun(done.run.feeds, layers=done.tables)
    for name in ("orders_by_quality_status", "source_system_quality", "revenue_ready_orders", "category_metrics"):
        figure = getattr(done.run, name)
        assert "Exchange" not in figure._jdf.queryExecution().executedPlan().toString()
        assert figure.collect() == getattr(anew, name).collect()


def test_report_carries_nan_as_null(spark):
    from orderproof.plans.pipeline import nan_as_null

    df = spark.createDataFrame([(1, float("nan")), (2, 1.5), (3, None)], "k int, v double")
    assert [r.v for r in nan_as_null(df).orderBy("k").collect()] == [None, 1.5, None]


def test_report_lists_are_complete(spark, odd_dir, tmp_path):
    done = pipeline.publication_run(spark, _raw(spark, odd_dir), str(tmp_path / "store"))
    entries = pipeline.report_entries(spark, pipeline.write_report(done)).collect()
    reviews = [r.entry_key for r in entries if r.list_name == "review_records"]
    expected = [r.order_id for r in done.run.records_requiring_review.collect()]
    assert len(expected) > 10
    assert sorted(reviews, key=str) == sorted(expected, key=str)
    assert {r.list_name for r in entries} == {name for name, *_ in pipeline.REPORT_LISTS}


def test_current_tables_follow_the_last_run(spark, small_dir, tmp_path):
    every = _raw(spark, small_dir)
    early = {n: df.where("received_at < '2026-07-01'") for n, df in every.items()}
    root = str(tmp_path / "store")
    counts = []
    for raw in (early, every, early):
        done = pipeline.publication_run(spark, raw, root)
        counts.append({t: done.store.current(t).count() for x in pipeline.LAYERS for t in x.tables})
        assert counts[-1]["raw_orders"] == raw["raw_orders"].count()
    assert counts[0] == counts[2] != counts[1]
    assert done.run_id.endswith("-1")


def test_contract_reports_an_absent_field(spark, small_dir, tmp_path):
    from orderproof.plans import jobs
    from orderproof.sources.feeds import FEED_COLUMNS, read_table

    for name in FEED_COLUMNS:
        rows = read_table(spark, small_dir, name)
        rows.drop("list_price").write.parquet(str(tmp_path / f"{name}.parquet"))
    found = jobs.contract_summary(spark, str(tmp_path)).collect()
    whole = jobs.contract_summary(spark, small_dir).collect()
    key = lambda r: (r.clause, r.table_name, r.column_name)
    assert {key(r) for r in found} == {key(r) for r in whole}
    changed = {key(r): r.failed_records for r in found if r not in whole}
    assert set(x[2] for x in changed) == {"list_price"} and 1 in changed.values()


def test_one_table_is_replaced_and_the_others_stay(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("first", spark.range(3))
    before = store.current("first")
    store.replace("second", spark.range(5))
    assert store.replace("first", spark.range(2)).count() == 2
    assert (store.current("first").count(), store.current("second").count()) == (2, 5)
    assert before.count() == 3
