"""Data-quality jobs: what they write, and that they are idempotent."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillroll import jobs, schemas
from tillroll.sources.parquet import read_shop_table, read_table


def test_validate_splits_rows_into_clean_and_quarantine(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    target = f"{scratch}/validated"
    verdicts = jobs.validate_purchases(spark, folder, out_dir=target)
    purchases = read_shop_table(spark, folder, "purchases")
    clean = read_table(spark, f"{target}/outcome=clean", schemas.PURCHASES)
    held = spark.read.parquet(f"{target}/outcome=quarantine").drop("run").cache()
    assert clean.columns == schemas.PURCHASES.fieldNames()
    assert held.columns == schemas.PURCHASES.fieldNames() + ["reason"]
    assert clean.count() + held.count() == purchases.count() == verdicts.count()
    both = clean.unionByName(held.drop("reason"))
    assert both.exceptAll(purchases).count() == 0 and purchases.exceptAll(both).count() == 0
    assert clean.count() == clean.select("order_id").distinct().count()
    clean_rows = clean.count()
    again = jobs.validate_purchases(spark, folder, out_dir=target)
    assert again.count() == purchases.count()
    assert spark.read.parquet(f"{target}/outcome=clean").count() == 2 * clean_rows
    reasons = {r[0] for r in held.select("reason").distinct().collect()}
    assert reasons <= {"null_product", "unknown_product", "unknown_customer", "bad_quantity", "bad_date", "repeat"}
    assert held.filter(F.col("reason").isNull()).count() == 0


def test_dedupe_is_idempotent(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    once = jobs.dedupe_purchases(spark, folder, out_dir=f"{scratch}/dedupe-once")
    assert once.count() == once.select("order_id").distinct().count()
    again_folder = f"{scratch}/dedupe-input"
    os.makedirs(again_folder, exist_ok=True)
    once.write.mode("overwrite").parquet(f"{again_folder}/purchases.parquet")
    twice = jobs.dedupe_purchases(spark, again_folder, out_dir=f"{scratch}/dedupe-twice")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_duplicated_listings_are_reported(spark, data_root):
    folder = os.path.join(data_root, "odd")
    products = read_shop_table(spark, folder, "products")
    got = {r["product_id"]: (r["listings"], r["identical"]) for r in jobs.product_key_duplicates(spark, folder).collect()}
    repeated = products.groupBy("product_id").count().filter("count > 1").collect()
    assert set(got) == {r["product_id"] for r in repeated}
    assert all(got[r["product_id"]][0] == r["count"] for r in repeated)


def test_jobs_on_an_empty_purchase_log(spark, data_root, scratch):
    folder = f"{scratch}/empty-shop"
    source = os.path.join(data_root, "sf0.01")
    for name in ("shoppers", "products", "vocab"):
        read_shop_table(spark, source, name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    for name in ("purchases", "arrivals"):
        read_shop_table(spark, source, name).limit(0).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    assert jobs.validate_purchases(spark, folder, out_dir=f"{scratch}/empty-validate").count() == 0
    assert jobs.dedupe_purchases(spark, folder, out_dir=f"{scratch}/empty-dedupe").count() == 0
    assert jobs.write_orders_chunked(spark, folder, out_dir=f"{scratch}/empty-chunks").count() == 0
    assert jobs.report_suite(spark, folder, out_dir=f"{scratch}/empty-suite").count() == 0
    assert jobs.customer_revenue_concentration(spark, folder).collect()[0]["customers"] == 0
    assert jobs.weighted_key_sample(spark, folder).count() == 0
    assert jobs.approx_top_customers(spark, folder).count() == 0
    assert jobs.approx_customer_spend_quantiles(spark, folder).count() == 0
    assert jobs.sampled_category_revenue(spark, folder).count() == 0
    assert jobs.arrival_lateness_profile(spark, folder).count() == 0
    assert jobs.generate_orders(spark, folder).count() == 0
    for job in (
        jobs.merge_arrivals_into_sales, jobs.revenue_yet_to_arrive, jobs.product_pairs_same_day, jobs.shopping_visits, jobs.repurchase_curve,
        jobs.active_customers_30_days, jobs.streaming_purchase_alerts,
    ):
        assert job(spark, folder).count() == 0
