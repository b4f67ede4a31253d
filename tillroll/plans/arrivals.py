"""What the feed of arriving purchase rows tells: how late rows come, and what recent days still lack."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import seconds_between
from tillroll.functions.money import line_revenue


def lateness_profile(arrivals: DataFrame) -> DataFrame:
    """How late purchase rows arrive: rows per whole day between order and arrival.

    ``lateness_days`` rounds up, so 0 means that a row came at once.
    ``max_late_seconds`` is the worst case in the band. This sizes the lateness
    allowance of watermarked streams.
    """
    late = F.greatest(F.lit(0), seconds_between("order_date", "arrived_at")).cast("long")
    return (
        arrivals.select(late.alias("late_seconds"))
        .groupBy(F.ceil(F.col("late_seconds") / 86400).cast("int").alias("lateness_days"))
        .agg(F.count("*").alias("rows"), F.max("late_seconds").alias("max_late_seconds"))
        .withColumn("share_pct", F.round(F.col("rows") * 100.0 / F.sum("rows").over(Window.partitionBy()), 4))
        .select("lateness_days", "rows", "share_pct", "max_late_seconds")
    )


def revenue_yet_to_arrive(arrivals: DataFrame, products: DataFrame, days: int = 30) -> DataFrame:
    """Revenue received for each of the last ``days`` days, and how much more is to be expected.

    Estimates are made as of the feed's end, and as of ``days`` days before it,
    where ``late_revenue`` shows what really came. Earlier days tell by what
    factor the rows of a day grow from one day of delay to the next (a
    development triangle); the rows still to come are worth the mean row.
    Growth is measured in rows, as single large orders would sway revenue.
    """
    spark = arrivals.sparkSession
    schema = "as_of date, order_day date, received_revenue double, expected_revenue double, late_revenue double"
    arrived = F.to_date("arrived_at")
    begin, last = arrivals.agg(F.min(arrived), F.max(arrived)).first()
    if last is None:
        return spark.createDataFrame([], schema)
    end = last + dt.timedelta(days=1)
    priced = arrivals.join(products.select("product_id", "price"), "product_id").withColumn("revenue", line_revenue())
    # At most one row per order day and day of arrival.
    cells = priced.groupBy(F.to_date("order_date").alias("order_day"), arrived.alias("arrival_day")).agg(
        F.count("*").alias("rows"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )
    dates = [end - dt.timedelta(days=days), end]
    # Days without a row are reported too.
    none = spark.createDataFrame([(last, last, 0, 0.0)], cells.schema)
    dated = cells.unionByName(none).withColumn("as_of", F.explode(F.array(*map(F.lit, dates))))

    def estimate(pdf: pd.DataFrame) -> pd.DataFrame:
        as_of = pdf["as_of"].iloc[0]
        # Days before the date of the estimate, and days of delay.
        age = np.array([(as_of - day).days for day in pdf["order_day"]])
        delay = np.array([(a - b).days for a, b in zip(pdf["arrival_day"], pdf["order_day"])]).clip(0)
        rows, revenue = pdf["rows"].to_numpy(), pdf["revenue"].to_numpy()
        known, whole = delay < age, np.array([day >= begin for day in pdf["order_day"]])
        growth = np.ones(2 * days + 1)
        for late in range(1, len(growth)):
            # Days whose rows of this delay are all in.
            seen = whole & (age > late)
            before = rows[seen & (delay < late)].sum()
            growth[late] += rows[seen & (delay == late)].sum() / before if before else 0
        value = revenue[known].sum() / max(1, rows[known].sum())
        out = []
        for back in range(days, 0, -1):
            own = age == back
            expected = rows[own & known].sum() * (growth[back : back + days].prod() - 1) * value
            late = round(revenue[own & ~known & (delay < back + days)].sum(), 2) if as_of < end else None
            out.append((as_of, as_of - dt.timedelta(days=back), round(revenue[own & known].sum(), 2), max(0.0, expected), late))
        return pd.DataFrame(out, columns=["as_of", "order_day", "received_revenue", "expected_revenue", "late_revenue"])

    return dated.groupBy("as_of").applyInPandas(estimate, schema)
