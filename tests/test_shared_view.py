"""Figures that share a step read it from storage instead of computing it again."""

from __future__ import annotations

from feeds_builder import make_feeds, one_order
from pyspark.sql import functions as F

from orderproof.operators import metrics
from orderproof.operators.joins import no_hot_keys, salted_join
from orderproof.plans import pipeline
from orderproof.plans.run import QualityRun


def test_headline_figures_read_the_kept_view(spark, tmp_path):
    kept = []

    def keep(df):
        kept.append(str(tmp_path / f"step{len(kept)}"))
        df.write.parquet(kept[-1])
        return spark.read.parquet(kept[-1])

    plain = QualityRun(make_feeds(spark, **one_order(orders=[{}, {"order_id": None}, {"order_id": "O2"}])))
    run = plain.keeping(keep)
    files = run.run_kpis.inputFiles()
    assert files and all(str(tmp_path) in file for file in files)
    assert run.run_kpis.collect() == plain.run_kpis.collect()


def test_the_item_mart_takes_customers_from_a_stored_order_view(spark, tmp_path):
    plain = QualityRun(
        make_feeds(
            spark,
            customers=[{}],
            products=[{}],
            orders=[{}, {"order_id": "O2", "customer_id": "C9"}, {"order_id": None}],
            items=[{"order_item_id": f"I{n}", "order_id": o} for n, o in enumerate(("O1", "O2", "O3", None))],
            payments=[{}, {"order_id": "O3"}, {"order_id": None}],
        )
    )
    plain.order_view.write.parquet(str(tmp_path / "view"))
    stored = {"order_view": spark.read.parquet(str(tmp_path / "view"))}
    mart = QualityRun(plain.feeds, layers=stored).mart_order_items
    assert mart.inputFiles()
    rows = {r.order_item_id: r for r in mart.collect()}
    assert rows == {r.order_item_id: r for r in plain.mart_order_items.collect()}
    assert [rows[f"I{n}"].region for n in range(4)] == ["North", None, None, None]
    assert [rows[f"I{n}"].order_status for n in range(4)] == ["Completed", "Completed", None, None]


def test_a_join_without_hot_keys_reads_no_list_of_them(spark):
    rows = spark.range(9).select(F.when(F.col("id") > 2, F.col("id")).alias("key"), F.col("id").alias("own"))
    names = spark.range(5).select(F.col("id").alias("key"), F.lit("x").alias("name"))
    joined = salted_join(rows, names, "key", "own", hot=no_hot_keys(rows, "key"))
    assert "ExistingRDD" not in joined._jdf.queryExecution().toString()
    assert joined.where("name = 'x'").count() == 2 and joined.count() == 9


def test_keys_to_spread_are_counted_once_and_previews_read_few_whole_rows(spark, tmp_path):
    raw = make_feeds(spark, **one_order()).by_table()
    done = pipeline.publication_run(spark, raw, str(tmp_path / "store"))
    assert set(done.store.committed(done.run_id, "hot_keys")) == {"hot_customers", "hot_products"}
    plan = done.run.mart_order_items_preview._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan
    for name, mart in (("mart_orders_preview", "mart_orders"), ("mart_order_items_preview", "mart_order_items")):
        whole = getattr(metrics, name)(done.tables[mart]).collect()
        assert getattr(done.run, name).collect() == whole and whole


def test_first_keys_keep_null_keys_and_repeated_ones(spark):
    rows = spark.createDataFrame([("b", 1), ("a", 2), ("a", 3), (None, 4), (None, 5), ("c", 6)], "k string, v int")
    for n, kept in ((1, {2, 3}), (3, {1, 2, 3}), (5, {1, 2, 3, 4, 5, 6})):
        assert {r.v for r in metrics.rows_of_first_keys(rows, "k", n).collect()} == kept
    assert metrics.rows_of_first_keys(rows, "k", 50).count() == 6
