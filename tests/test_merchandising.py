"""Suggestions, predictions and forecasts beyond what reference SQL covers."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tests.fixtures import edge_products, edge_purchases, edge_shoppers
from tillroll import jobs
from tillroll.operators import pairs
from tillroll.plans import arrivals, estimates, merchandising, merchandising_sql, reports
from tillroll.sources.parquet import read_shop_table


def test_suggestions_for_a_shopper_who_owns_nearly_everything(spark, monkeypatch):
    monkeypatch.setattr(merchandising, "PLACES_PER_BLOCK", 4)
    shoppers = spark.range(1, 5).withColumnRenamed("id", "customer_id")
    products = spark.range(1, 41).withColumnRenamed("id", "product_id")
    # Made up for the test: 1 lacks every seventh product, 2 owns all, 3 owns 1 and 2, 4 owns none.
    owned = [(1, p) for p in range(1, 41) if p % 7] + [(2, p) for p in range(1, 41)] + [(3, 1), (3, 2), (3, None), (3, 99)]
    purchases = spark.createDataFrame(owned * 2, "customer_id long, product_id long")
    buyers = {p: len({c for c, q in owned if q == p}) for p in range(1, 41)}
    ranked = sorted(buyers, key=lambda p: (-buyers[p], p))
    want = {
        (c, i + 1, p, buyers[p])
        for c in range(1, 5)
        for i, p in enumerate([p for p in ranked if (c, p) not in owned][:10])
    }
    got = [tuple(r) for r in merchandising.product_suggestions(shoppers, purchases, products).collect()]
    assert len(got) == len(want) and set(got) == want


def test_predictions_tell_buyers_from_others_on_the_last_90_days(spark, sf001):
    rows = jobs.repeat_purchase_prediction(spark, sf001).toPandas()
    tested = rows[rows["bought"].notna()]
    bought = tested["bought"].astype(float)
    ranks = tested["probability"].rank()
    buyers = bought.sum()
    others = len(bought) - buyers
    right_order = (ranks[bought == 1].sum() - buyers * (buyers + 1) / 2) / (buyers * others)
    error = ((tested["probability"] - bought) ** 2).mean()
    assert len(tested) >= 1000 and rows["probability"].between(0, 1).all()
    assert right_order >= 0.72
    assert error <= 0.9 * bought.mean() * (1 - bought.mean())


def test_predictions_do_not_depend_on_what_follows(spark, sf001):
    shoppers, purchases = (read_shop_table(spark, sf001, name) for name in ("shoppers", "purchases"))
    end = merchandising.end_of_log(purchases)
    day = end - dt.timedelta(days=90)
    # The test period keeps one order, which fixes the log's end.
    last = purchases.filter(F.to_date("order_date") == end - dt.timedelta(days=1)).limit(1)
    shorter = purchases.filter(F.to_date("order_date") < day).unionByName(last)
    both = [
        {r["customer_id"]: r["probability"] for r in merchandising.repeat_purchase_prediction(shoppers, log).filter(F.col("as_of") == day).collect()}
        for log in (purchases, shorter)
    ]
    assert both[0] == pytest.approx(both[1], abs=1e-6)


def test_reports_on_few_or_no_purchases(spark):
    shoppers, purchases, products = edge_shoppers(spark), edge_purchases(spark), edge_products(spark)
    none = purchases.limit(0)
    assert merchandising.repeat_purchase_prediction(shoppers, none).count() == 0
    assert merchandising.repeat_purchase_prediction(shoppers, purchases).count() > 0
    assert merchandising.product_suggestions(shoppers, none, products).count() == 0
    assert {r["units_sold"] for r in merchandising.stock_cover(none, products).collect()} == {0}
    assert merchandising.valid_sales(shoppers, none, products).count() == 0
    assert estimates.monthly_revenue_forecast(none, products).count() == 0


def test_a_new_sales_table_replaces_the_earlier_one(spark, scratch, data_root):
    folder = os.path.join(data_root, "odd")
    first = jobs.build_sales_table(spark, folder, out_dir=f"{scratch}/sales").count()
    assert jobs.build_sales_table(spark, folder, out_dir=f"{scratch}/sales").count() == first
    assert len([d for d in os.listdir(f"{scratch}/sales") if d.startswith("order_month=")]) == 60
    with pytest.raises(ValueError, match="overlaps"):
        jobs.build_sales_table(spark, folder, out_dir=folder)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_month_over_four_quarters(spark, data_root, scale):
    """The fading weights were chosen on the four quarters before these."""
    folder = os.path.join(data_root, scale)
    purchases, products = (read_shop_table(spark, folder, name) for name in ("purchases", "products"))
    actual = {
        (r["category"], r["year_month"]): r["monthly_revenue"]
        for r in reports.monthly_category_trends(purchases, products).collect()
        if r["monthly_revenue"]
    }
    errors = []
    for start in ("2025-01", "2025-04", "2025-07", "2025-10"):
        history = purchases.filter(F.col("order_date") < F.lit(f"{start}-01").cast("timestamp_ntz"))
        last = {}
        for (category, month), revenue in sorted(actual.items(), key=lambda item: item[0][1]):
            if month < start:
                last[category] = revenue
        for r in estimates.monthly_revenue_forecast(history, products).collect():
            truth = actual.get((r["category"], r["year_month"]))
            if truth and r["category"] in last:
                errors.append((abs(r["forecast_revenue"] - truth), abs(last[r["category"]] - truth), truth))
    assert sum(e / t for e, _, t in errors) < sum(n / t for _, n, t in errors)
    assert sum(e for e, _, _ in errors) < sum(n for _, n, _ in errors)


def test_merging_arrivals_again_or_in_parts_gives_the_same_table(spark, scratch, sf001):
    shoppers, purchases, products, feed = (read_shop_table(spark, sf001, name) for name in ("shoppers", "purchases", "products", "arrivals"))
    # Made up for the test: an order that moves to another month, and one that comes with a smaller quantity.
    known = purchases.filter("order_date < '2025-09-01' and quantity > 1").join(products.select("product_id"), "product_id", "left_semi")
    moved = known.orderBy("order_id").limit(2).select(
        (-F.col("order_id")).alias("arrival_id"), F.lit("2025-12-31 23:59:58").cast("timestamp_ntz").alias("arrived_at"), "order_id", "customer_id",
        "product_id", (F.col("quantity") - 1).alias("quantity"), F.greatest("order_date", F.lit("2025-06-05").cast("timestamp_ntz")).alias("order_date"),
    )
    feed = feed.unionByName(moved)
    begin = merchandising.valid_sales(shoppers, purchases.filter("order_date < '2025-10-01'"), products)
    tables = []
    for name, parts in (("whole", ["true"]), ("twice", ["true", "true"]), ("parts", ["arrived_at < '2025-11-15'", "arrived_at >= '2025-11-15'"])):
        path = f"{scratch}/merged-{name}"
        merchandising.store_sales(begin, path)
        before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/order_month=2022-*/*.parquet")}
        for part in parts:
            merchandising.merge_arrivals(shoppers, feed.filter(part), products, path)
        after = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/order_month=2022-*/*.parquet")}
        tables.append(sorted(tuple(r) for r in merchandising.read_sales(spark, path).fillna(-1).fillna("").collect()))
        assert before and sum(after.get(f) == t for f, t in before.items()) >= len(before) - 2
    assert tables[0] == tables[1] == tables[2]
    assert len({row[0] for row in tables[0]}) == len(tables[0]) > begin.count()


def test_expected_late_revenue_is_close_to_what_came(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = jobs.revenue_yet_to_arrive(spark, folder).toPandas()
    want = duck(folder, """
        SELECT CAST(order_date AS DATE) AS day, SUM(quantity * price) FILTER (arrived_at < TIMESTAMP '2025-12-02') AS received,
               SUM(quantity * price) FILTER (arrived_at >= TIMESTAMP '2025-12-02' AND arrived_at < TIMESTAMP '2026-01-01') AS late
        FROM arrivals JOIN products USING (product_id) WHERE order_date >= '2025-11-02' AND order_date < '2025-12-02' GROUP BY 1 ORDER BY 1
    """)
    tested = found[found["late_revenue"].notna()].sort_values("order_day")
    assert len(found) == 60 and len(tested) == 30 and (found["expected_revenue"] >= 0).all()
    assert tested["received_revenue"].tolist() == pytest.approx(want["received"].tolist(), abs=0.01)
    assert tested["late_revenue"].tolist() == pytest.approx(want["late"].fillna(0).tolist(), abs=0.01)
    assert tested["expected_revenue"].sum() == pytest.approx(tested["late_revenue"].sum(), rel=0.25)
    # The estimate of 30 days ago knows nothing of what came later.
    feed, products = (read_shop_table(spark, folder, name) for name in ("arrivals", "products"))
    last = feed.orderBy(F.desc("arrived_at")).limit(1)
    earlier = arrivals.revenue_yet_to_arrive(feed.filter("arrived_at < '2025-12-02'").union(last), products).toPandas()
    same = earlier[earlier["as_of"] == tested["as_of"].iloc[0]].sort_values("order_day")
    assert same["expected_revenue"].tolist() == pytest.approx(tested["expected_revenue"].tolist())
    assert arrivals.revenue_yet_to_arrive(feed.limit(0), products).count() == 0


@pytest.mark.parametrize("scale, sizes", [("sf0.1", {}), ("sf0.01", {"listed": 1, "block": 50}), ("odd", {"listed": 3, "block": 7000})])
def test_pairs_from_small_and_large_baskets(spark, data_root, scale, sizes):
    folder = os.path.join(data_root, scale)
    items = read_shop_table(spark, folder, "purchases").withColumn("day", F.to_date("order_date"))
    got = pairs.top_pairs(items, ["customer_id", "day"], "product_id", n=100, **sizes)
    assert_same_rows(got, duck(folder, merchandising_sql.PRODUCT_PAIRS_SAME_DAY_SQL), ordered=True)
    assert pairs.top_pairs(items.limit(0), ["customer_id", "day"], "product_id", n=100).count() == 0
