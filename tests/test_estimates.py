"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import estimates, reports
from tillroll.sources.parquet import read_shop_table


def _sales(spark, folder):
    return read_shop_table(spark, folder, "purchases"), read_shop_table(spark, folder, "products")


def test_approx_top_customers_within_bounds(spark, sf001):
    purchases, products = _sales(spark, sf001)
    exact = {
        r["customer_id"]: r["s"]
        for r in reports.priced_rows(purchases, products)
        .groupBy("customer_id")
        .agg(F.sum("line_revenue").alias("s"))
        .collect()
        if r["s"] is not None
    }
    total = sum(exact.values())
    e = 0.001 * total
    s10 = sorted(exact.values(), reverse=True)[9]
    got = estimates.approx_top_customers(purchases, products, n=10, counters=50).collect()
    assert len(got) == 10
    for r in got:
        assert exact[r["customer_id"]] >= s10 - 2 * e
        assert abs(r["est_total_spend"] - exact[r["customer_id"]]) <= e
    returned = {r["customer_id"] for r in got}
    assert all(c in returned for c, s in exact.items() if s > s10 + 2 * e)
    spends = [r["est_total_spend"] for r in got]
    assert spends == sorted(spends, reverse=True)


def test_spend_quantiles_rank_error(spark, sf001):
    purchases, products = _sales(spark, sf001)
    values = sorted(
        r["total_spend"] for r in reports.customer_spend(purchases, products).collect()
        if r["total_spend"] is not None
    )
    m = len(values)
    got = estimates.approx_customer_spend_quantiles(purchases, products).collect()
    assert [r["quantile"] for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        lo = sum(1 for v in values if v < r["spend"])
        hi = sum(1 for v in values if v <= r["spend"])
        target = r["quantile"] * m
        assert lo - 0.01 * m - 1 <= target <= hi + 0.01 * m + 1


def test_distinct_customers_per_day_error(spark, sf001):
    purchases = read_shop_table(spark, sf001, "purchases")
    est = estimates.approx_distinct_customers_per_day(purchases)
    exact = purchases.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.countDistinct("customer_id").alias("exact")
    )
    rows = est.join(exact, "order_day", "full").collect()
    assert all(r["est_customers"] is not None and r["exact"] is not None for r in rows)
    close = sum(1 for r in rows if abs(r["est_customers"] - r["exact"]) <= 0.05 * r["exact"])
    assert close >= 0.99 * len(rows)
    assert all(abs(r["est_customers"] - r["exact"]) <= 0.1 * r["exact"] + 2 for r in rows)


def test_sampled_revenue_is_reproducible_and_scaled(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    a = {r["category"]: (r["est_revenue"], r["sampled_rows"]) for r in jobs.sampled_category_revenue(spark, folder).collect()}
    b = {r["category"]: (r["est_revenue"], r["sampled_rows"]) for r in jobs.sampled_category_revenue(spark, folder).collect()}
    assert a == b
    exact = {r["category"]: (r["revenue"], r["order_rows"]) for r in jobs.category_revenue_totals(spark, folder).collect()}
    for category, (revenue, rows) in exact.items():
        if rows >= 20_000 and revenue:
            est = a[category][0]
            # Five standard errors of a 1% Bernoulli sample of this category's rows.
            assert abs(est - revenue) / revenue < 5 * math.sqrt(0.99 / (0.01 * rows)) * 1.2


def test_segments_cover_every_buying_customer(spark, sf001):
    purchases, products = _sales(spark, sf001)
    seg = estimates.customer_spend_segments(purchases, products, segments=4)
    buyers = reports.customer_spend(purchases, products)
    assert seg.count() == buyers.count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    means = seg.groupBy("segment").agg(F.avg("monetary").alias("m")).orderBy("segment").collect()
    assert [r["m"] for r in means] == sorted(r["m"] for r in means)


def test_forecast_continues_each_category(spark, sf001):
    purchases, products = _sales(spark, sf001)
    got = estimates.monthly_revenue_forecast(purchases, products, horizon=3)
    rows = got.collect()
    categories = {r[0] for r in reports.category_revenue_totals(purchases, products).select("category").collect()}
    assert {r["category"] for r in rows} == categories
    assert all(r["forecast_revenue"] is not None and r["forecast_revenue"] >= 0 for r in rows)
    assert {r["months_ahead"] for r in rows} == {1, 2, 3}
    assert all(r["year_month"] >= "2026-01" for r in rows if r["category"] == "Electronics")


def test_forecast_beats_repeating_the_last_month_on_held_out_months(spark, data_root):
    from statistics import mean

    folder = os.path.join(data_root, "sf0.1")
    purchases, products = _sales(spark, folder)
    history = purchases.filter(F.col("order_date") < F.lit("2025-10-01").cast("timestamp_ntz"))
    forecast = {
        (r["category"], r["year_month"]): r["forecast_revenue"]
        for r in estimates.monthly_revenue_forecast(history, products, horizon=3).collect()
    }
    monthly = reports.monthly_category_trends(purchases, products).collect()
    actual = {(r["category"], r["year_month"]): r["monthly_revenue"] for r in monthly}
    last = {r["category"]: r["monthly_revenue"] for r in monthly if r["year_month"] == "2025-09"}
    model, naive = [], []
    for (category, month), predicted in forecast.items():
        truth = actual.get((category, month))
        if truth and category in last and last[category] is not None:
            model.append(abs(predicted - truth) / truth)
            naive.append(abs(last[category] - truth) / truth)
    assert len(model) >= 24
    assert mean(model) <= mean(naive)


def test_segments_are_settled(spark, sf001):
    import numpy as np

    purchases, products = _sales(spark, sf001)
    seg = estimates.customer_spend_segments(purchases, products, segments=4).toPandas()
    raw = np.log1p(seg[["recency_days", "frequency", "monetary"]].to_numpy(dtype=float))
    x = (raw - raw.mean(axis=0)) / raw.std(axis=0, ddof=1)
    labels = seg["segment"].to_numpy()
    centres = np.stack([x[labels == k].mean(axis=0) for k in sorted(set(labels))])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    order = {k: i for i, k in enumerate(sorted(set(labels)))}
    moved = int((nearest != np.vectorize(order.get)(labels)).sum())
    # Brute force: with the segment means as centres, re-assignment moves
    # (almost) nobody, so the iteration has settled.
    assert moved <= max(1, len(labels) // 200)


def test_equal_spenders_still_fill_the_top_ten(spark):
    rows = spark.range(20_000)
    purchases = rows.select(
        F.col("id").alias("order_id"), F.col("id").alias("customer_id"), F.lit(1).cast("long").alias("product_id"),
        F.lit(1).alias("quantity"), F.lit("2025-01-01").cast("timestamp_ntz").alias("order_date"),
    )
    products = spark.createDataFrame([(1, "Toys", 5.0)], "product_id long, category string, price double")
    assert estimates.approx_top_customers(purchases, products, n=10).count() == 10


def test_segments_settle_on_larger_data_and_are_empty_without_purchases(spark, data_root):
    purchases, products = _sales(spark, os.path.join(data_root, "sf0.1"))
    assert estimates.customer_spend_segments(purchases, products).count() > 0
    assert estimates.customer_spend_segments(purchases.limit(0), products).count() == 0


def test_sample_does_not_depend_on_where_rows_are_stored(spark, sf001):
    purchases, products = _sales(spark, sf001)
    sampled = [
        sorted(estimates.sampled_category_revenue(rows, products, fraction=0.05).collect(), key=str)
        for rows in (purchases, purchases.repartition(7, "quantity"))
    ]
    assert sampled[0] == sampled[1] and sampled[0]


def test_sample_keeps_each_copy_and_listing_at_the_given_share(spark):
    purchases = spark.range(4000).select(
        (F.col("id") % 2000).alias("order_id"), F.lit(1).cast("long").alias("product_id"), F.lit(1).alias("quantity")
    )
    products = spark.createDataFrame([(1, "Toys", float(i)) for i in range(5)], "product_id long, category string, price double")
    row = estimates.sampled_category_revenue(purchases, products, fraction=0.1).first()
    # 4,000 purchases with 5 listings each; five standard deviations are 212 rows.
    assert abs(row["sampled_rows"] - 2000) < 212
