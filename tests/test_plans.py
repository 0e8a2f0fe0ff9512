"""Physical plans stay JVM-side, prune columns and limit survivors map-side."""

from __future__ import annotations

from orderproof.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_core_queries(spark, small_dir):
    for name in ("dq_summary", "mart_orders", "mart_order_items", "contract_checks",
                 "rule_failing_rows", "category_metrics"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_no_cartesian_product_between_large_inputs(spark, small_dir):
    for name in ("dq_summary", "mart_orders", "mart_order_items", "rule_failing_rows"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "CartesianProduct" not in plan, name


def test_survivor_selection_limits_before_the_shuffle(spark, small_dir):
    df = jobs.dedup_orders(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.invalid_quantity(spark, small_dir)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "quantity" in scan and "unit_price" not in scan and "received_at" not in scan
