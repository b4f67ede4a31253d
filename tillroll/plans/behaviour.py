"""How customers come back: shopping visits, second purchases and active customers.

A customer's rows are first summed up by half-hour or by day inside each task. After
that even the busiest account has no more rows than the calendar has half-hours or
days, so windows over one customer stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label, month_start, wall_clock_micros
from tillroll.operators.quality import dedupe_purchases


def shopping_visits(purchases: DataFrame, products: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Purchases of a customer that follow each other within ``gap_minutes``, as one visit each.

    Copies of orders and listings count once. Rows in the same slot of that many
    minutes always belong to one visit, so visits are put together from slots.
    """
    gap = gap_minutes * 60_000_000
    prices = products.groupBy("product_id").agg(F.max("price").alias("price"))
    slots = (
        dedupe_purchases(purchases)
        .join(prices, "product_id", "left")
        .groupBy("customer_id", F.floor(wall_clock_micros("order_date") / gap).alias("slot"))
        .agg(
            F.min("order_date").alias("first"), F.max("order_date").alias("last"), F.count("*").alias("order_rows"),
            F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
        )
    )
    order = Window.partitionBy("customer_id").orderBy("slot")
    follows = wall_clock_micros("first") - F.lag(wall_clock_micros("last")).over(order) <= gap
    starts = slots.withColumn("starts", F.when(follows, 0).otherwise(1))
    return (
        starts.withColumn("visit", F.sum("starts").over(order))
        .groupBy("customer_id", "visit")
        .agg(
            F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("order_rows").alias("order_rows"),
            F.sum("units").alias("units"), F.round(F.sum("revenue"), 2).alias("revenue"),
        )
        .drop("visit")
    )


def repurchase_curve(purchases: DataFrame) -> DataFrame:
    """Share of each month's new customers who bought again within so many days.

    Customers who have not come back yet count for as long as they have been
    watched, and no longer (a product-limit estimate). Only later days are
    returns. There is a row for each number of days after which somebody returned.
    """
    day = F.to_date("order_date")
    end = purchases.agg(F.max(day).alias("end"))
    days = purchases.groupBy("customer_id").agg(F.array_sort(F.collect_set(day)).alias("days"))
    start, second = F.get("days", F.lit(0)), F.get("days", F.lit(1))
    waits = (
        days.crossJoin(F.broadcast(end))  # one row
        .groupBy(month_label(month_start(start)).alias("cohort_month"), F.datediff(F.coalesce(second, "end"), start).alias("days"))
        .agg(F.count("*").alias("customers"), F.count(second).alias("returned"))
    )
    cohort = Window.partitionBy("cohort_month")
    later = cohort.orderBy(F.desc("days"))
    so_far = cohort.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = waits.withColumn("at_risk", F.sum("customers").over(later))
    return (
        at_risk.withColumn("returned_share", 1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far))
        .filter("returned > 0")
        .select("cohort_month", "days", "at_risk", "returned", "returned_share")
    )


def active_customers(purchases: DataFrame, days: int = 30) -> DataFrame:
    """For every calendar day, how many different customers bought on it or in the ``days`` - 1 days before.

    A customer is active from a day with a purchase until the next one, or for
    ``days`` days. So each such day adds one customer at its start and takes one
    away at its end, and the running sum over all days is exact.
    """
    day = F.to_date("order_date")
    bought = purchases.select("customer_id", day.alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    until = F.least(F.date_add("day", days), following)  # nulls are passed over
    changes = (
        bought.withColumn("until", until)
        .select(F.explode(F.array(F.struct("day", F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))).alias("c"))
        .groupBy("c.day")
        .agg(F.sum("c.change").alias("change"))
    )
    span = purchases.agg(F.min(day).alias("first"), F.max(day).alias("last")).filter("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day.
    active = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("day"))
    return calendar.join(changes, "day", "left").select(F.col("day").alias("order_day"), active.alias("active_customers"))
