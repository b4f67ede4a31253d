"""Priced rows: purchases matched to the product catalogue.

A purchase carries no price, so revenue always uses the product's current
price. The match is an inner equi-join on product_id: null or unknown ids drop
out, and a product listed twice in the catalogue prices its purchases twice.

The join carries no hint. Catalyst broadcasts the catalogue only when its
measured size is under the session's broadcast threshold (adaptive execution
re-checks this at run time from the shuffled size); otherwise it is a
sort-merge join whose hot product keys adaptive skew-join handling splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue
from tillroll.session import broadcast_limit

PRICED_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "order_date",
    "category",
    "price",
    "line_revenue",
]


def priced_rows(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Every (purchase, listing) pair with equal product_id, with the unrounded line revenue."""
    listings = products.select("product_id", "category", "price")
    return (
        purchases.join(listings, "product_id", "inner")
        .withColumn("line_revenue", line_revenue())
        .select(PRICED_COLUMNS)
    )


# Bytes per catalogue row used to bound the broadcast size: id and price plus
# a generous allowance for one short text column such as the category.
_LISTING_BYTES = 64


def catalogue_fits_broadcast(products: DataFrame) -> bool:
    """Whether the catalogue's (product_id, price, category) rows provably fit the broadcast threshold.

    The bound is the row count (read from Parquet footers) times a fixed
    allowance per row, checked against the session's threshold.
    """
    limit = broadcast_limit(products.sparkSession)
    if limit < 0:
        return False
    # A single value: the number of catalogue rows.
    return products.count() * _LISTING_BYTES <= limit


def priced_sums(
    purchases: DataFrame,
    products: DataFrame,
    keys: list,
    listing_keys: tuple = (),
) -> DataFrame:
    """Unrounded revenue (``raw``), units and priced-row count per group of priced rows.

    ``keys`` are purchase columns or (name, Column) pairs over them;
    ``listing_keys`` name catalogue columns (such as category or
    product_id). A catalogue that provably fits the broadcast threshold is
    broadcast and joined row by row. Otherwise purchases are first summed
    per (keys, product_id) inside each task, so only those sums are
    shuffled to meet the catalogue; this is exact because every listing has
    one price, and for month-, category- or product-level keys it shrinks
    the shuffle by the number of purchases per product and key in a task.
    """
    named = [(k, F.col(k)) if isinstance(k, str) else k for k in keys]
    names = [n for n, _ in named]
    extra = [c for c in listing_keys if c not in ("product_id", "price")]
    listings = products.select("product_id", "price", *extra)
    if catalogue_fits_broadcast(products):
        rows = purchases.select(*[c.alias(n) for n, c in named], "product_id", "quantity").join(
            F.broadcast(listings), "product_id"
        )
        return rows.groupBy(*names, *listing_keys).agg(
            F.sum(F.col("quantity") * F.col("price")).alias("raw"),
            F.sum("quantity").cast("long").alias("units"),
            F.count(F.lit(1)).alias("rows"),
        )
    per_product = purchases.groupBy(*[c.alias(n) for n, c in named], "product_id").agg(
        F.sum("quantity").alias("_units"), F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_product.join(listings, "product_id")
        .groupBy(*names, *listing_keys)
        .agg(
            F.sum(F.col("_units") * F.col("price")).alias("raw"),
            F.sum("_units").cast("long").alias("units"),
            F.sum("_rows").cast("long").alias("rows"),
        )
    )
