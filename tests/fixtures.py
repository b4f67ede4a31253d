"""Small hand-made shop tables with the awkward cases the reports must handle.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def edge_products(spark: SparkSession) -> DataFrame:
    rows = [
        (1, "Alpha Toys", "Toys", 10.00, 5, 4.0),
        (2, "Beta Grocery", "Grocery", 5.25, 5, 4.0),
        (3, "Gamma Toys", "Toys", 0.00, 5, 4.0),
        (4, "Delta Sports", "Sports", None, 5, 4.0),
        (5, "Omega Apparel", "Apparel", 99.99, 5, 4.0),
    ]
    return spark.createDataFrame(rows, schemas.PRODUCTS)


def edge_purchases(spark: SparkSession) -> DataFrame:
    rows = [
        (1, 1, 1, 2, ts("2021-01-31 23:59:59")),  # last second of a month
        (2, 2, 1, 2, ts("2021-01-31 00:00:00")),  # ties with customer 1
        (3, 3, 2, 4, ts("2021-01-31 12:00:00")),  # second category that day
        (4, 3, 2, 2, ts("2021-02-01 00:00:00")),  # first second of a month
        (5, 4, 3, 5, ts("2021-04-10 08:00:00")),  # March missing, April is zero
        (6, 5, 1, 1, ts("2021-05-05 09:00:00")),  # growth from zero
        (7, 6, 4, 3, ts("2021-05-05 10:00:00")),  # null price
        (8, 1, 99, 5, ts("2021-06-01 00:00:00")),  # unknown product
        (9, 2, None, 1, ts("2021-06-02 00:00:00")),  # null product
    ]
    return spark.createDataFrame(rows, schemas.PURCHASES)


def edge_shoppers(spark: SparkSession) -> DataFrame:
    # Made up for the test: invented people, places and reserved example mail domains.
    rows = [
        (1, "Ann Lee", "ann.lee@example.com", 30, "Lund", "Sweden", ts("2021-01-01 00:00:00")),
        (2, "Bo Kim", " BO.KIM@Example.COM ", None, "lund", None, ts("2021-01-01 00:00:00")),
        (3, "Cy Orr", None, 18, None, "Sweden", ts("2021-02-01 00:00:00")),
        (4, "Di Ng", "di.ng@mail.example", 90, "Lund", "Norway ", ts("2021-06-01 00:00:00")),
        (5, "Ed Fay", "noat", 45, "Oslo", "Norway", ts("2021-01-01 00:00:00")),
        (7, "Flo Ray", "flo@", 50, "Oslo", "Norway", ts("2021-01-01 00:00:00")),
    ]
    return spark.createDataFrame(rows, schemas.SHOPPERS)
