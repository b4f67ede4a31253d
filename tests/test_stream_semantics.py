"""Stream semantics on hand-made arrivals: lateness, closing hours and the top-ten refresh."""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import reports
from tillroll.streaming import jobs as streams


def _land(spark, rows, folder, staging):
    """Write ``rows`` as one new Parquet file in ``folder``, as an arriving batch would."""
    os.makedirs(folder, exist_ok=True)
    time.sleep(0.05)  # arrival order is modification-time order
    target = f"{staging}/{uuid.uuid4().hex}"
    spark.createDataFrame(rows, schemas.PURCHASES).coalesce(1).write.parquet(target)
    for name in os.listdir(target):
        if name.endswith(".parquet"):
            os.replace(f"{target}/{name}", f"{folder}/{uuid.uuid4().hex}.parquet")


def _products(spark, price=10.0):
    # Made up for the test: one product in one category.
    return spark.createDataFrame([(1, "Test Toys", "Toys", price, 5, 4.0)], schemas.PRODUCTS)


def t(text):
    return dt.datetime.fromisoformat(text)


def test_hours_close_after_the_allowance_and_late_rows_drop(spark, scratch):
    folder, staging = f"{scratch}/hours-in", f"{scratch}/hours-staging"
    # Made up for the test: arrivals in three files, one batch each. Spark
    # drops a row older than the watermark of the batch before, so the late
    # row comes one batch after the watermark has passed its hour.
    _land(spark, [(1, 1, 1, 1, t("2021-01-10 10:00:00")), (2, 1, 1, 1, t("2021-01-10 12:00:00"))], folder, staging)
    _land(spark, [(4, 1, 1, 1, t("2021-01-10 15:00:00"))], folder, staging)
    _land(spark, [(3, 1, 1, 5, t("2021-01-10 09:30:00"))], folder, staging)
    stream = streams.purchase_stream(spark, folder, "*.parquet", max_files_per_trigger=1)
    table = f"{scratch}/hours-out"
    streams.hourly_revenue_watermarked(stream, _products(spark), table, f"{scratch}/hours-ck", lateness="1 hour")
    got = sorted((str(r["hour_start"]), r["revenue"], r["units_sold"]) for r in spark.read.parquet(table).collect())
    # 09:00 arrived after the watermark passed it; 15:00 is still open.
    assert got == [("2021-01-10 10:00:00", 10.0, 1), ("2021-01-10 12:00:00", 10.0, 1)]


def test_top_ten_recomputes_when_spend_can_shrink(spark, scratch):
    folder, staging = f"{scratch}/top-in", f"{scratch}/top-staging"
    # Made up for the test: a refund-like negative price makes spends shrink.
    products = spark.createDataFrame(
        [(1, "Plus Toys", "Toys", 10.0, 5, 4.0), (2, "Minus Toys", "Toys", -4.0, 5, 4.0)], schemas.PRODUCTS
    )
    first = [(i, i, 1, 1, t("2021-01-10 10:00:00")) for i in range(1, 13)]
    second = [(100 + i, i, 2, 5, t("2021-01-11 10:00:00")) for i in range(1, 4)]
    _land(spark, first, folder, staging)
    _land(spark, second, folder, staging)
    stream = streams.purchase_stream(spark, folder, "*.parquet", max_files_per_trigger=1)
    got = streams.top_customers(spark, stream, products, f"{scratch}/top-out", f"{scratch}/top-ck")
    everything = spark.createDataFrame(first + second, schemas.PURCHASES)
    want = reports.top_customers_by_revenue(everything, products, n=10)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]
    # Customers 1-3 fell to -10.0; only customer 1 keeps the tenth place.
    assert {r["customer_id"] for r in got.filter(F.col("customer_id") <= 3).collect()} == {1}
