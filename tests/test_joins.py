"""Salted joins return exactly what plain joins return."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows
from orderproof.operators import joins
from orderproof.plans import jobs


@pytest.fixture()
def many_salts(monkeypatch):
    # Tiny salts so a hot key is spread over many of them.
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, odd_dir, many_salts, how):
    orders = jobs.stage_orders(spark, odd_dir)
    customers = jobs.dedup_customers(spark, odd_dir).where(F.col("customer_id").isNotNull())
    customers = customers.select("customer_id", "region")
    hot = joins.hot_keys(orders, "customer_id").collect()
    assert hot and max(r["_salts"] for r in hot) > 1
    salted = joins.salted_join(orders, customers, "customer_id", spread_by="order_id", how=how)
    plain = orders.join(customers, "customer_id", how)
    assert_same_rows(salted.select(*plain.columns).collect(), plain.collect())


def test_hot_key_list_is_bounded(spark, odd_dir, many_salts):
    orders = jobs.stage_orders(spark, odd_dir)
    hot = joins.hot_keys(orders, "customer_id").collect()
    assert len(hot) <= orders.count() / 5
    counts = {r.customer_id: r["count"] for r in orders.groupBy("customer_id").count().collect()}
    assert {r.customer_id for r in hot} == {k for k, n in counts.items() if k and n > 5}
    assert all(counts[r.customer_id] <= 5 * r["_salts"] for r in hot)


def test_products_listed_twice_survive_salting(spark, odd_dir, many_salts):
    items = jobs.dedup_order_items(spark, odd_dir)
    products = jobs.stage_products(spark, odd_dir).select("product_id", "category")
    products = products.where(F.col("product_id").isNotNull())
    salted = joins.salted_join(items, products, "product_id", "order_item_id")
    plain = items.join(products, "product_id", "left")
    assert_same_rows(salted.select(*plain.columns).collect(), plain.collect())
