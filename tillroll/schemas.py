"""Declared schemas of the shop tables and the fixed values they use.

Every table is flat. Timestamps are zone-less (``TIMESTAMP_NTZ``) so that no
report depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight product categories of the catalogue, in catalogue order.
CATEGORIES = [
    "Electronics",
    "Apparel",
    "Home & Garden",
    "Sports",
    "Health & Beauty",
    "Toys",
    "Automotive",
    "Grocery",
]

# Registration and order times fall in [DATA_START, DATA_END).
DATA_START = "2021-01-01"
DATA_END = "2026-01-01"

SHOPPERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("registration_date", T.TimestampNTZType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("stock", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("order_date", T.TimestampNTZType()),
    ]
)

ARRIVALS = T.StructType(
    [T.StructField("arrival_id", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType()), *PURCHASES.fields]
)

VOCAB = T.StructType(
    [
        T.StructField("word_id", T.LongType()),
        T.StructField("list", T.StringType()),
        T.StructField("word", T.StringType()),
    ]
)

# Generated tables share the layouts of the stored ones.
CUSTOMERS = SHOPPERS
ORDERS = PURCHASES

SHOP_TABLES = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "purchases": PURCHASES,
    "arrivals": ARRIVALS,
    "vocab": VOCAB,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in its order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def null_cells(schema: T.StructType) -> Column:
    """Number of null values in one row of a table with this schema."""
    return sum((F.col(f.name).isNull().cast("long") for f in schema.fields), F.lit(0).cast("long"))
