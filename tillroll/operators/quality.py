"""Data-quality checks on the purchase log: faults, re-sent copies and time rules.

Checks against the dimension tables use their distinct keys only, flagged by
a left join, so a purchase row is never multiplied by a repeated listing.
Copies are recognised by grouping on the whole row, which combines copies in
the task that read them before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import midnight, seconds_between
from tillroll.schemas import DATA_END, PURCHASES

PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]


def _known_keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def flag_references(purchases: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases with ``known_product`` and ``known_customer`` flags."""
    return (
        purchases.join(_known_keys(products, "product_id", "known_product"), "product_id", "left")
        .join(_known_keys(shoppers, "customer_id", "known_customer"), "customer_id", "left")
        .fillna(False, subset=["known_product", "known_customer"])
    )


def reference_fault() -> Column:
    """First reference fault of a flagged purchase row, or null."""
    return (
        F.when(F.col("product_id").isNull(), "null_product")
        .when(~F.col("known_product"), "unknown_product")
        .when(~F.col("known_customer"), "unknown_customer")
    )


def orphan_purchases(shoppers: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase rows with a null or unknown product or an unknown customer, with the reason."""
    flagged = flag_references(purchases, shoppers, products).withColumn("reason", reference_fault())
    return flagged.filter(F.col("reason").isNotNull()).select(*PURCHASE_COLUMNS, "reason")


def dedupe_purchases(purchases: DataFrame) -> DataFrame:
    """One row per order_id: re-sent copies agree in every column, so whole-row distinct."""
    return purchases.select(PURCHASE_COLUMNS).dropDuplicates()


def orders_with_registration(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchase rows of known customers with the buyer's registration time.

    The shopper side holds one row per customer, so the join never
    multiplies rows; a hot customer is split by adaptive skew-join handling
    when the shopper table is too large to broadcast.
    """
    registered = shoppers.select("customer_id", "registration_date")
    return purchases.join(registered, "customer_id").select(
        "order_id",
        "customer_id",
        "order_date",
        "registration_date",
        seconds_between("registration_date", "order_date").alias("seconds_after_registration"),
    )


def orders_before_registration(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchase rows dated strictly before their buyer registered."""
    registered = shoppers.select("customer_id", "registration_date")
    return (
        purchases.join(registered, "customer_id")
        .filter(F.col("order_date") < F.col("registration_date"))
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "registration_date",
            seconds_between("order_date", "registration_date").alias("seconds_early"),
        )
    )


def product_key_duplicates(products: DataFrame) -> DataFrame:
    """Product ids listed more than once, and whether all their listings are identical."""
    whole_row = F.struct(*[F.col(c) for c in products.columns])
    return (
        products.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct(whole_row).alias("variants"))
        .filter(F.col("listings") >= 2)
        .select("product_id", "listings", (F.col("variants") == 1).alias("identical"))
    )


def validation_verdicts(shoppers: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Every stored purchase row with the first rule it breaks, or a null reason.

    Rules in order: null_product, unknown_product, unknown_customer,
    bad_quantity (outside 1..5), bad_date (before registration, or at or
    after the end of the data range), repeat (a copy of an order already
    kept). Copies agree in every column, so one copy of each order that
    passes the first five rules is kept and the others are repeats.
    """
    registered = shoppers.select("customer_id", "registration_date").withColumn(
        "known_customer", F.lit(True)
    )
    known_products = _known_keys(products, "product_id", "known_product")
    flagged = (
        purchases.join(known_products, "product_id", "left")
        .join(registered, "customer_id", "left")
        .fillna(False, subset=["known_product", "known_customer"])
    )
    rule = (
        reference_fault()
        .when(~F.col("quantity").between(1, 5), "bad_quantity")
        .when(
            (F.col("order_date") < F.col("registration_date"))
            | (F.col("order_date") >= midnight(DATA_END)),
            "bad_date",
        )
    )
    # Copies share the same rule outcome; count them per distinct row.
    copies = flagged.withColumn("rule", rule).groupBy(*PURCHASE_COLUMNS, "rule").agg(
        F.count(F.lit(1)).alias("copies")
    )
    # A valid row keeps one copy; every other copy of it is a repeat. Faulty
    # rows keep their fault for every copy.
    verdicts = F.when(
        F.col("rule").isNull(),
        F.concat(
            F.array(F.lit(None).cast("string")),
            F.array_repeat(F.lit("repeat"), (F.col("copies") - 1).cast("int")),
        ),
    ).otherwise(F.array_repeat(F.col("rule"), F.col("copies").cast("int")))
    return copies.select(*PURCHASE_COLUMNS, F.explode(verdicts).alias("reason"))
