"""Customers over time: as known at an order, active in a span, and known by several IDs."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderproof.operators.joins import hot_keys, salted_join
from orderproof.operators.profiling import DISTINCT_LOG_ENTRIES

VERSION = ("customer_segment", "region", "is_active", "version_received_at")


def customer_as_ordered(orders_u: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer as known at the end of the order date.

    ``customers`` are all staged customer rows with ``received_at``. Only the
    last version of a day can count, so versions and order dates are compared as
    one row per customer and day: a customer who places a third of all orders
    is as long as the calendar. Orders then look up their customer and date,
    spread over tasks where many share both. Orders without a date, without a
    known customer, or before the customer's first version have NULLs.
    """
    day = F.to_date("received_at").alias("day")
    rest = [c for c in customers.columns if c not in ("customer_id", "received_at", "created_at")]
    last = Window.partitionBy("customer_id", "day").orderBy(
        F.desc("received_at"), F.desc_nulls_last("created_at"), *map(F.asc_nulls_last, rest)
    )
    version = F.struct(*VERSION[:3], F.col("received_at").alias(VERSION[3])).alias("version")
    versions = (
        customers.where("customer_id is not null")
        .select("*", day)
        .withColumn("at", F.row_number().over(last))
        .where("at = 1")
        .select("customer_id", "day", version)
    )
    dated = orders_u.where("customer_id is not null and order_date is not null")
    wanted = dated.select("customer_id", F.col("order_date").alias("day")).distinct()
    so_far = Window.partitionBy("customer_id").orderBy("day")
    known = (
        versions.unionByName(wanted.withColumn("wanted", F.lit(True)), allowMissingColumns=True)
        .withColumn("version", F.last("version", ignorenulls=True).over(so_far))
        .where("wanted and version is not null")
    )
    key = lambda date: F.concat(F.col(date).cast("string"), F.lit(" "), "customer_id").alias("asked")
    asked = orders_u.select("order_id", "order_date", "customer_id", key("order_date"))
    found = salted_join(asked, known.select(key("day"), "version"), "asked", "order_id", hot=hot_keys(asked, "asked"))
    return found.select("order_id", "order_date", "customer_id", *[f"version.{c}" for c in VERSION])


def daily_customers(orders_u: DataFrame) -> DataFrame:
    """One summary of the ordering customers per order date.

    Theta sketches: at most 128 kB a day, exact up to 16,384 customers, and
    with a standard error of 0.8% beyond.
    """
    return (
        orders_u.where("order_date is not null and customer_id is not null")
        .groupBy("order_date")
        .agg(F.theta_sketch_agg("customer_id", DISTINCT_LOG_ENTRIES).alias("customers"))
    )


def active_by_month(summaries: DataFrame) -> DataFrame:
    """Customers of each month, and those who also ordered in the month before, from daily summaries."""
    months = summaries.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.theta_union_agg("customers", DISTINCT_LOG_ENTRIES).alias("customers")
    )
    before = months.select(
        F.add_months("month", 1).alias("month"), F.col("customers").alias("customers_before")
    )
    both = F.theta_sketch_estimate(F.theta_intersection("customers", "customers_before"))
    return months.join(before, "month", "left").select(
        "month",
        F.theta_sketch_estimate("customers").alias("customers"),
        F.when(F.col("customers_before").isNull(), 0).otherwise(both).cast("long").alias("returning_customers"),
    )


#: The characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def compared_name(name: str | None) -> str | None:
    """A name without accents, letter case and extra white space; None if nothing is left."""
    plain = unicodedata.normalize("NFD", name or "")
    plain = "".join(c for c in plain if unicodedata.category(c) != "Mn").lower()
    return WHITE_SPACE.sub(" ", plain).strip(" ") or None


def similar_names(names: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct names which differ by one character.

    Leaving out the i-th character of two names gives the same rest if they
    differ there only; so all names with one rest and i are alike, and each is
    linked to the first of them. A name that equals another's rest lacks one of
    its characters. No pairs are compared, however many names are alike. A name
    has as many rests as characters, so the rests are sorted in one shuffle and
    never gathered in memory.
    """
    rest = lambda at: F.concat(F.substring("name", F.lit(1), at - 1), F.substring("name", at + 1, F.length("name")))
    # Position 0 leaves nothing out.
    cut = names.select(
        "name",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.length("name")), lambda i: F.unhex(F.md5(F.when(i == 0, F.col("name")).otherwise(rest(i)))))
        ).alias("pos", "rest"),
    )
    first = F.min("name").over(Window.partitionBy("rest", "pos"))
    whole = F.max(F.when(F.col("pos") == 0, F.col("name"))).over(Window.partitionBy("rest"))
    alike = cut.select("name", F.array(first, whole).alias("others"))
    return alike.select(F.col("name").alias("a"), F.explode("others").alias("b")).where("a != b").distinct()


def connected(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """node and label, the smallest node reachable over ``links`` (a, b).

    Each turn a node takes the smallest label of its neighbours, then the label
    of its label, so labels travel twice as far each time. ``keep`` stores a
    frame and reads it back, which keeps the plans of all turns short. Nodes are
    joined by sorting: stored names are far smaller than in memory, so their
    files don't tell whether they fit there.
    """
    both = keep(links.union(links.select("b", "a")).toDF("a", "b"))
    labels = keep(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("label")).toDF("node", "label"))
    while True:
        near = both.join(labels.hint("merge"), F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near.hint("merge"), F.col("node") == F.col("a")).select(
            "node", F.least("label", "near").alias("closer"), "label"
        )
        far = closer.select(F.col("node").alias("closer"), F.col("closer").alias("far"))
        moved = keep(closer.join(far.hint("merge"), "closer").select("node", F.col("far").alias("now"), "label"))
        labels = moved.select("node", F.col("now").alias("label"))
        if moved.where("now != label").isEmpty():
            return labels


def identity_groups(customers_u: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Customers whose names are nearly the same, grouped over all links between them.

    ``keep``: see :func:`connected`. Customers without an ID or a name are left
    out, and so are groups of one.
    """

    @F.pandas_udf("string")
    def compared(names: pd.Series) -> pd.Series:
        return names.map(compared_name)

    named = keep(
        customers_u.where("customer_id is not null and customer_name is not null").select(
            "customer_id", "customer_name", compared("customer_name").alias("name")
        )
    ).where("name is not null")
    names = keep(named.groupBy("name").agg(F.min("customer_id").alias("first"), F.count("*").alias("n")))
    groups = names.join(
        connected(similar_names(names.select("name")), keep).hint("merge"), F.col("name") == F.col("node"), "left"
    ).select("name", F.coalesce("label", "name").alias("label"), "first", "n")
    sizes = groups.groupBy("label").agg(F.min("first").alias("group_id"), F.sum("n").alias("members"))
    of_name = groups.join(sizes.where("members > 1"), "label").select("name", "group_id", "members")
    return salted_join(named, of_name, "name", "customer_id", "inner").select(
        "group_id", "customer_id", "customer_name", "members"
    )
