"""Reports the shop acts on: trusted sales, suggestions, repeat buyers and stock cover."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import midnight, month_label, month_start
from tillroll.operators.ordering import running_totals
from tillroll.operators.quality import PURCHASE_COLUMNS, dedupe_purchases
from tillroll.schemas import CATEGORIES, DATA_END
from tillroll.session import shared_dir
from tillroll.sources.parquet import write_table

# Neighbouring places in the product ranking that are counted together for one shopper.
PLACES_PER_BLOCK = 4096
SALES = (
    "order_id long, customer_id long, product_id long, quantity int, order_date timestamp_ntz, category string, price double, revenue double"
)


def end_of_log(purchases: DataFrame) -> dt.date | None:
    """The day after the latest order; None for an empty log."""
    last = purchases.agg(F.max(F.to_date("order_date"))).first()[0]
    return last and last + dt.timedelta(days=1)


def clean_category(category: str) -> Column:
    """The catalogue's own spelling of a category, whatever its case and outer spaces; null for others."""
    plain = F.lower(F.trim(category))
    return F.coalesce(*[F.when(plain == name.lower(), name) for name in CATEGORIES])


def valid_sales(shoppers: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """One row per valid order with its product's clean category, price and revenue.

    Valid are orders of 1 to 5 units of a listed product by a registered
    shopper, placed after registration and before the end of the data. Copies
    of orders and listings count once. Copies are merged before the joins, so
    a popular product or busy shopper is split by adaptive execution there.
    """
    return _sales_rows(shoppers, dedupe_purchases(purchases), products)


def _sales_rows(shoppers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The valid ones of ``orders``, with clean category, price and revenue and any further columns."""
    listed = products.groupBy("product_id").agg(F.min(F.struct("category", "price")).alias("listing"))
    registered = shoppers.select("customer_id", "registration_date").distinct()
    return (
        orders.filter(F.col("quantity").between(1, 5) & (F.col("order_date") < midnight(DATA_END)))
        .join(listed, "product_id")
        .join(registered, "customer_id")
        .filter("order_date >= registration_date")
        .select(
            *PURCHASE_COLUMNS,
            clean_category("listing.category").alias("category"),
            F.col("listing.price").alias("price"),
            F.round(F.col("quantity") * F.col("listing.price"), 2).alias("revenue"),
            *[name for name in orders.columns if name not in PURCHASE_COLUMNS],
        )
    )


def store_sales(sales: DataFrame, path: str, months: Sequence[str] | None = None) -> None:
    """Store sales by order month, in place of the earlier table or only of the given ``months`` of it."""
    by_month = sales.withColumn("order_month", month_label(month_start("order_date")))
    # Few files per month, and a busy month is still written by several tasks.
    by_month = by_month.hint("rebalance", F.col("order_month"))
    only = None if months is None else [f"order_month={month}" for month in months]
    write_table(by_month, path, partition_by=["order_month"], only=only)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The stored sales table, with its ``order_month``."""
    return spark.read.schema(f"{SALES}, order_month string").parquet(path)


def merge_arrivals(shoppers: DataFrame, arrivals: DataFrame, products: DataFrame, path: str) -> None:
    """Bring the sales table at ``path`` up to date with newly arrived purchase rows.

    A valid row adds its order or replaces the stored one; of several, the one
    that arrived last counts. Only the months that hold an order before or
    after the merge are written anew, so merging a feed twice, or in parts one
    after the other, gives the same table.
    """
    spark = arrivals.sparkSession
    shared_dir(spark)
    rows = _sales_rows(shoppers, arrivals, products)
    sale = F.struct(*[name for name in rows.columns if name not in ("arrived_at", "arrival_id")])
    # Read three times below.
    latest = rows.groupBy("order_id").agg(F.max_by(sale, F.struct("arrived_at", "arrival_id")).alias("sale")).select("sale.*").checkpoint()
    stored = read_sales(spark, path)
    known = stored.join(latest.select("order_id"), "order_id", "left_semi").select("order_month")
    touched = latest.select(month_label(month_start("order_date")).alias("order_month")).union(known).distinct()
    # As many as there are months.
    months = [row["order_month"] for row in touched.collect()]
    kept = stored.filter(F.col("order_month").isin(months)).drop("order_month").join(latest.select("order_id"), "order_id", "left_anti")
    store_sales(kept.unionByName(latest), path, months)


def product_suggestions(shoppers: DataFrame, purchases: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most widely bought products that each shopper has not bought yet.

    Products are ranked once by their number of distinct buyers. The m-th
    product a shopper lacks stands at place m plus the number of owned products
    with fewer than m lacking ones before them, so a shopper is described by
    ``n`` counts and never meets the whole catalogue. Owned places are counted
    in blocks, which splits a shopper who has bought nearly everything.
    """
    owned = purchases.select("customer_id", "product_id").filter("product_id is not null").distinct()
    buyers = owned.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    bought = buyers.join(products.select("product_id").distinct(), "product_id")
    ranked = running_totals(
        bought, [F.col("buyers").desc(), F.col("product_id").asc()], "buyers", position="place"
    ).select("product_id", "buyers", "place")

    blocks = (
        owned.join(ranked.select("product_id", "place"), "product_id")
        .groupBy("customer_id", F.floor((F.col("place") - 1) / PLACES_PER_BLOCK).alias("block"))
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
    )
    earlier = Window.partitionBy("customer_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    lacking = blocks.withColumn("before", F.coalesce(F.sum(F.size("places")).over(earlier), F.lit(0))).select(
        "customer_id",
        F.transform("places", lambda place, i: place - 1 - F.col("before") - i).alias("lacking_before"),
    )

    def with_fewer(m: int) -> Column:
        return F.sum(F.size(F.filter("lacking_before", lambda lacking: lacking < m)))

    shifts = lacking.groupBy("customer_id").agg(F.array(*map(with_fewer, range(1, n + 1))).alias("shifts"))
    none_owned = F.array_repeat(F.lit(0).cast("long"), n)
    return (
        shoppers.select("customer_id")
        .join(shifts, "customer_id", "left")
        .select("customer_id", F.posexplode(F.coalesce("shifts", none_owned)).alias("pos", "shift"))
        .select("customer_id", (F.col("pos") + 1).alias("rank"), (F.col("pos") + 1 + F.col("shift")).alias("place"))
        .join(ranked, "place")
        .select("customer_id", "rank", "product_id", "buyers")
    )


def stock_cover(purchases: DataFrame, products: DataFrame, days: int = 90) -> DataFrame:
    """Days each product's stock lasts at the pace of the last ``days`` days; null if it doesn't sell."""
    listed = products.groupBy("product_id").agg(F.max("stock").alias("stock"))
    end = end_of_log(purchases) or dt.date.max
    recent = dedupe_purchases(purchases.filter(F.col("order_date") >= midnight(end - dt.timedelta(days=days))))
    sold = recent.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    return (
        listed.join(sold, "product_id", "left")
        .fillna(0, subset=["units_sold"])
        .withColumn("days_left", F.try_divide(F.col("stock") * F.lit(float(days)), F.col("units_sold")))
    )


def repeat_purchase_prediction(shoppers: DataFrame, purchases: DataFrame, days: int = 90) -> DataFrame:
    """Each shopper's chance of buying within ``days`` days, as of the log's end and ``days`` before it.

    Every prediction comes from a logistic regression fitted ``days`` earlier,
    on what shoppers then did up to the prediction's own date, so it knows
    nothing of what follows. Shoppers are described by how long they have been
    registered, how lately they bought and how often, in all and of late. One
    pass over the log describes them at all dates.
    """
    end = end_of_log(purchases)
    if end is None:
        return shoppers.select(
            F.lit(None).cast("date").alias("as_of"), "customer_id", F.lit(0.0).alias("probability"), F.lit(None).cast("boolean").alias("bought")
        ).limit(0)
    step = dt.timedelta(days=days)
    dates = [end - 2 * step, end - step, end]
    at = F.col("order_date")
    facts = []
    for i, day in enumerate(dates):
        past = at < midnight(day)
        facts += [
            F.count_if(past).alias(f"orders_{i}"),
            F.count_if(past & (at >= midnight(day - step))).alias(f"recent_{i}"),
            F.count_if(past & (at >= midnight(day - 4 * step))).alias(f"year_{i}"),
            F.max(F.when(past, F.to_date(at))).alias(f"last_{i}"),
            F.coalesce(F.bool_or((at >= midnight(day)) & (at < midnight(day + step))), F.lit(False)).alias(f"bought_{i}"),
        ]
    histories = shoppers.select("customer_id", "registration_date").join(
        purchases.groupBy("customer_id").agg(*facts), "customer_id", "left"
    )
    shared_dir(shoppers.sparkSession)
    # The fits below read their input many times.
    histories = histories.checkpoint()

    def described(i: int) -> DataFrame:
        day, registered = F.lit(dates[i]), F.to_date("registration_date")
        known = histories.filter(F.col("registration_date") < midnight(dates[i])).select(
            "customer_id",
            F.coalesce(f"bought_{i}", F.lit(False)).alias("bought"),
            F.log1p(F.greatest(F.lit(0), F.datediff(day, registered))).alias("registered_for"),
            F.log1p(F.datediff(day, F.coalesce(f"last_{i}", registered))).alias("quiet_for"),
            *[F.log1p(F.coalesce(f"{kind}_{i}", F.lit(0))).alias(kind) for kind in ("orders", "recent", "year")],
        )
        names = ["registered_for", "quiet_for", "orders", "recent", "year"]
        return VectorAssembler(inputCols=names, outputCol="features").transform(known)

    def predicted(i: int) -> DataFrame:
        past = described(i - 1).select("features", F.col("bought").cast("double").alias("label"))
        rows = described(i)
        if past.isEmpty():  # nobody to learn from
            scored = rows.withColumn("probability", F.lit(0.5))
        else:
            model = LogisticRegression(regParam=1e-4).fit(past)
            scored = model.transform(rows).withColumn("probability", vector_to_array("probability")[1])
        outcome = F.col("bought") if dates[i] < end else F.lit(None).cast("boolean")
        return scored.select(F.lit(dates[i]).alias("as_of"), "customer_id", "probability", outcome.alias("bought"))

    return predicted(1).unionByName(predicted(2))
