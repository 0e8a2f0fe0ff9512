"""Suggestions which payment without an order belongs to which order without a payment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderproof.functions import cents

#: Days that a payment may follow its order, and cents by which they may differ.
MAX_DAYS = 45
MAX_CENTS = 5

PAID = ("payment_amount", "payment_date")
DUE = ("order_total", "order_date")


def possible_pairs(payments: DataFrame, orders: DataFrame, max_days: int) -> DataFrame:
    """Amounts and dates of payments beside those of orders that they can pay.

    Payments of one amount and date are one row here, and so are orders. A row
    has at most a few amounts and ``max_days`` dates on the other side, however
    many orders cost the same.
    """
    near = F.explode(F.array(*[F.lit(float(n)) for n in range(-MAX_CENTS - 1, MAX_CENTS + 2)]))
    paid = payments.select(*PAID).distinct().select("*", near.alias("off"))
    paid = paid.withColumn("cents", F.rint(F.col("payment_amount") * 100) + F.col("off"))
    due = orders.select(*DUE).distinct().withColumn("cents", F.rint(F.col("order_total") * 100))
    gap = cents(F.col("payment_amount") - F.col("order_total"))
    return (
        paid.join(due, "cents")
        .select(*PAID, *DUE, gap.alias("gap"), F.date_diff("payment_date", "order_date").alias("days"))
        .where(F.abs("gap") <= MAX_CENTS / 100)
        .where(F.col("days").between(0, max_days))
    )


def match_payments(
    payments: DataFrame,
    orders: DataFrame,
    keep: Callable[[DataFrame], DataFrame],
    max_days: int = MAX_DAYS,
) -> DataFrame:
    """Pairs taken one by one, the closest first, so that no ID is used twice.

    ``payments`` has payment_id, payment_amount and payment_date, an ID perhaps
    several times; ``orders`` has order_id (unique), order_total and order_date.
    Closer means a smaller gap, then fewer days, then the lower payment_id,
    order_id and amount. ``keep`` stores a frame and reads it back.

    Each turn takes every pair that must come out of this order: those in which
    both sides are each other's first choice. Payments of one amount and date
    and orders of one total and date that have only each other as the closest
    are all paired in one turn, by their IDs in order. Columns: payment_id,
    order_id, payment_amount, order_total, gap and days.
    """
    level = F.struct(F.abs("gap").alias("gap"), "days")
    payments = every_payment = keep(payments.distinct())
    orders = every_order = keep(orders)
    pairs = keep(possible_pairs(payments, orders, max_days))
    taken = payments.sparkSession.createDataFrame([], "payment_id string, order_id string")
    while True:
        first_payment = payments.groupBy(*PAID).agg(F.min("payment_id").alias("payment_id"))
        first_order = orders.groupBy(*DUE).agg(F.min("order_id").alias("order_id"))
        left = pairs.join(first_payment, [*PAID]).join(first_order, [*DUE]).withColumn("level", level)
        for side, name in ((PAID, "payment"), (DUE, "order")):
            own = Window.partitionBy(*side)
            left = left.withColumn(f"best_{name}", F.min("level").over(own))
            ties = F.count_if(F.col("level") == F.col(f"best_{name}")).over(own)
            left = left.withColumn(f"ties_{name}", ties)
        left = keep(left)
        if left.isEmpty():
            break
        # The first choice of each payment and of the first order of its kind.
        chosen = F.min(F.struct("level", "order_id", "payment_amount", "payment_date"))
        wishes = (
            payments.join(left.drop("payment_id"), [*PAID]).groupBy("payment_id").agg(chosen.alias("wish"))
        ).select("payment_id", "wish.*")
        offers = left.groupBy("order_id").agg(
            F.min(F.struct("level", "payment_id", "payment_amount")).alias("offer")
        ).select("order_id", "offer.payment_id", "offer.payment_amount")
        single = wishes.join(offers, ["order_id", "payment_id", "payment_amount"]).select("payment_id", "order_id")
        # Kinds that have only each other, up to the first payment that may go elsewhere.
        alone = left.where(
            "level = best_payment and level = best_order and ties_payment = 1 and ties_order = 1"
        ).select(*PAID, *DUE)
        open_rows = payments.join(left.select(*PAID).distinct(), [*PAID])
        versions = F.count("*").over(Window.partitionBy("payment_id"))
        line = Window.partitionBy(*PAID).orderBy("payment_id")
        queue = (
            open_rows.withColumn("versions", versions)
            .join(alone, [*PAID])
            .withColumn("place", F.row_number().over(line))
            .withColumn("unsure", F.max(F.col("versions") > 1).over(line))
            .where("not unsure")
        )
        places = orders.withColumn(
            "place", F.row_number().over(Window.partitionBy(*DUE).orderBy("order_id"))
        )
        many = queue.join(places, [*DUE, "place"]).select("payment_id", "order_id")
        found = keep(single.union(many).distinct())
        taken = taken.union(found)
        payments = keep(payments.join(found, "payment_id", "left_anti"))
        orders = keep(orders.join(found, "order_id", "left_anti"))
    versions = taken.join(every_payment, "payment_id").join(every_order, "order_id").join(pairs, [*PAID, *DUE])
    row = F.struct("payment_amount", "order_total", "gap", "days")
    best = F.min_by(row, F.struct(level, "payment_amount")).alias("row")
    return versions.groupBy("payment_id", "order_id").agg(best).select("payment_id", "order_id", "row.*")
