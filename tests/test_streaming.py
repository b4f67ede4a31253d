"""Streams over a growing purchase folder end equal to the batch reports, across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import assert_same_rows
from tillroll import jobs, schemas
from tillroll.plans import reports
from tillroll.sources.parquet import read_shop_table
from tillroll.streaming import jobs as streams


@pytest.fixture(scope="module")
def landing(spark, scratch, sf001):
    """The purchase log cut into three files in arrival order, the last one held back."""
    purchases = read_shop_table(spark, sf001, "purchases", row_ids=True)
    ordered = purchases.withColumn("_pos", F.split("_row_id", "#").getItem(1).cast("long")).drop("_row_id")
    total = ordered.count()
    folder, held = f"{scratch}/landing", f"{scratch}/held"
    os.makedirs(folder, exist_ok=True)
    cuts = [0, total // 3, 2 * total // 3, total]
    for i in range(3):
        part = ordered.filter((F.col("_pos") >= cuts[i]) & (F.col("_pos") < cuts[i + 1])).drop("_pos")
        part.coalesce(1).write.mode("overwrite").parquet(f"{held}/part{i}")
        if i < 2:
            _release(folder, held, i)
    return folder, held


def _release(folder, held, part):
    """Move one written part into the landing folder as a single new file."""
    for name in os.listdir(f"{held}/part{part}"):
        if name.endswith(".parquet"):
            os.replace(f"{held}/part{part}/{name}", f"{folder}/part{part}-{name}")


def test_streams_resume_and_match_batch(spark, scratch, sf001, landing):
    folder, held = landing
    products = read_shop_table(spark, sf001, "products")
    purchases = read_shop_table(spark, sf001, "purchases")
    out = f"{scratch}/streams"

    def run_all():
        def src():
            return streams.purchase_stream(spark, folder, "*.parquet", max_files_per_trigger=1)

        sales = streams.daily_category_sales(spark, src(), products, f"{out}/daily", f"{out}/daily-ck")
        spend = streams.customer_spend(spark, src(), products, f"{out}/spend", f"{out}/spend-ck")
        months = streams.monthly_revenue(spark, src(), products, f"{out}/months", f"{out}/months-ck")
        top = streams.top_customers(spark, src(), products, f"{out}/top", f"{out}/top-ck")
        streams.dedupe_purchases(src(), f"{out}/dedupe", f"{out}/dedupe-ck")
        streams.ingest_purchases(src(), f"{out}/clean", f"{out}/quarantine", f"{out}/ingest-ck")
        return sales, spend, months, top

    run_all()
    _release(folder, held, 2)
    sales, spend, months, top = run_all()

    assert_same_rows(sales, reports.sales_by_category(purchases, products).toPandas())
    assert_same_rows(spend, reports.customer_spend(purchases, products).toPandas())
    assert_same_rows(top, reports.top_customers_by_revenue(purchases, products).toPandas(), ordered=True)
    monthly = reports.monthly_trends(purchases, products).select("year_month", "monthly_revenue")
    assert_same_rows(months.select("year_month", "monthly_revenue"), monthly.toPandas())

    deduped = spark.read.parquet(f"{out}/dedupe")
    assert deduped.count() == deduped.select("order_id").distinct().count()
    assert deduped.count() == purchases.select("order_id").distinct().count()
    clean = spark.read.parquet(f"{out}/clean").drop("batch_id")
    quarantined = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    assert clean.filter(F.col("product_id").isNull()).count() == 0
    assert clean.count() == clean.select("order_id").distinct().count()
    assert clean.count() + quarantined.count() == purchases.select("order_id").distinct().count()


def test_results_are_put_together_from_the_last_whole_one(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "WHOLE_EVERY", 3)
    folder, schema = f"{scratch}/change-log", T.StructType.fromDDL("k long, v long")
    sink = streams.change_log_sink(folder, ["k"])

    def current():
        return {row.k: row.v for row in streams.latest_rows(spark, folder, ["k"], ["v"], schema).collect()}

    assert current() == {}
    want = {}
    for batch_id in range(8):
        rows = {k: 10 * batch_id + k for k in (batch_id, batch_id // 2, 100)}
        want |= rows
        # A replay writes the same batch again, also one that stores the whole result.
        for _ in range(2):
            sink(spark.createDataFrame(list(rows.items()), schema), batch_id)
        assert current() == want
    assert streams._last_whole(spark, folder) == 5
    # A whole result that was cut off while it was written is passed over.
    os.remove(f"{folder}/_whole/batch_id=5/_SUCCESS")
    assert streams._last_whole(spark, folder) == 2 and current() == want
    # Readers of the log see the changes only.
    assert spark.read.parquet(folder).count() == sum(len({i, i // 2, 100}) for i in range(8))


def test_watermarked_hours_drop_only_late_rows(spark, scratch, sf001, landing):
    folder, _ = landing
    products = read_shop_table(spark, sf001, "products")
    table = f"{scratch}/hourly"
    src = streams.purchase_stream(spark, folder, "*.parquet", max_files_per_trigger=1)
    streams.hourly_revenue_watermarked(src, products, table, f"{scratch}/hourly-ck", lateness="2 days")
    hours = spark.read.parquet(table)
    assert hours.count() > 0
    assert hours.count() == hours.select("hour_start", "category").distinct().count()
    assert hours.filter(F.minute("hour_start") != 0).count() == 0


def test_stream_jobs_read_a_table_stored_as_a_folder(spark, scratch, sf001):
    from tillroll import jobs

    shop = f"{scratch}/folder-shop"
    for name in ("shoppers", "products", "vocab"):
        read_shop_table(spark, sf001, name).write.mode("overwrite").parquet(f"{shop}/{name}.parquet")
    purchases = read_shop_table(spark, sf001, "purchases")
    purchases.repartition(3).write.mode("overwrite").parquet(f"{shop}/purchases.parquet")
    products = read_shop_table(spark, sf001, "products")
    got = jobs.streaming_customer_spend(spark, shop, out_dir=f"{scratch}/folder-shop-out")
    assert_same_rows(got, reports.customer_spend(purchases, products).toPandas())


def test_registered_stream_works_off_a_backlog_in_batches(spark, scratch, sf001):
    folder = f"{scratch}/backlog"
    read_shop_table(spark, sf001, "purchases").repartition(12).write.parquet(f"{folder}/purchases.parquet")
    read_shop_table(spark, sf001, "products").write.parquet(f"{folder}/products.parquet")
    got = jobs.streaming_monthly_revenue(spark, folder, out_dir=f"{scratch}/backlog-out", files_per_batch=5)
    batches = [name for name in os.listdir(f"{scratch}/backlog-out/results") if name.startswith("batch_id=")]
    assert len(batches) == 3
    want = {r["year_month"]: r["monthly_revenue"] for r in jobs.monthly_trends(spark, sf001).collect()}
    rows = {r["year_month"]: r["monthly_revenue"] for r in got.collect()}
    assert rows.keys() == want.keys() and all(abs(rows[m] - want[m]) < 0.011 for m in want)


def test_alerts_survive_a_broken_batch_and_any_cut(spark, scratch, sf001, monkeypatch):
    arrivals = read_shop_table(spark, sf001, "arrivals")
    whole = {tuple(r) for r in jobs.streaming_purchase_alerts(spark, sf001).collect()}
    folder, out = f"{scratch}/arriving", f"{scratch}/alerts"
    cuts = ["2025-01-01", "2025-10-20", "2025-11-02 10:11:12", "2025-12-24", "2026-01-01"]

    def arrive(i):
        # Rows of one file are in any order.
        part = arrivals.filter(f"arrived_at >= '{cuts[i]}' and arrived_at < '{cuts[i + 1]}'").orderBy(F.xxhash64("arrival_id"))
        part.coalesce(1).write.parquet(f"{scratch}/arriving-{i}")
        os.makedirs(folder, exist_ok=True)
        for name in os.listdir(f"{scratch}/arriving-{i}"):
            if name.endswith(".parquet"):
                os.replace(f"{scratch}/arriving-{i}/{name}", f"{folder}/{i}-{name}")

    def run():
        stream = streams.purchase_stream(spark, folder, max_files_per_trigger=1, schema=schemas.ARRIVALS)
        return [tuple(r) for r in streams.purchase_alerts(spark, stream, out, f"{out}/checkpoint").collect()]

    arrive(0)
    first = run()
    arrive(1)
    write = streams._write_batch

    def breaks(df, where, batch_id):
        # Made to fail between the two tables of a batch.
        if where.endswith("totals"):
            raise OSError("made to fail")
        write(df, where, batch_id)

    monkeypatch.setattr(streams, "_write_batch", breaks)
    with pytest.raises(Exception, match="made to fail"):
        run()
    monkeypatch.setattr(streams, "_write_batch", write)
    run()
    arrive(2)
    arrive(3)
    found = run()
    assert len(found) == len(set(found)) and set(first) < set(found) == whole
