"""Runnable jobs: each reads the shop tables from a folder and returns one DataFrame.

Every function takes a Spark session and the folder holding ``shoppers``,
``products``, ``purchases`` and ``vocab`` as Parquet, reads what it needs
under the declared schemas and returns its result without collecting it.
Jobs that write tables take an optional output folder; by default they use a
fresh folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.calendar import midnight
from tillroll.functions.draws import keyed_uniform, pareto_weight
from tillroll.operators import pairs, quality
from tillroll.operators.pricing import priced_rows
from tillroll.operators.sampling import weighted_draws
from tillroll.plans import accounts, arrivals, behaviour, estimates, generate, merchandising, reports, suite
from tillroll.session import run_dir
from tillroll.sources import parquet
from tillroll.streaming import jobs as streams


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [parquet.read_shop_table(spark, folder, name) for name in names]


def _sales(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    purchases, products = _tables(spark, folder, "purchases", "products")
    return purchases, products


# --- the standard reports ---------------------------------------------------------


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest all-time spend."""
    return reports.top_customers_by_revenue(*_sales(spark, folder), n=10)


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per calendar day and category, latest days first."""
    return reports.sales_by_category(*_sales(spark, folder))


def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with the previous sales month's revenue and growth in percent."""
    return reports.monthly_trends(*_sales(spark, folder))


def sales_by_category_head(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the daily category report."""
    return reports.sales_by_category_head(*_sales(spark, folder), n=20)


def monthly_trends_head(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 months of the monthly trend report."""
    return reports.monthly_trends_head(*_sales(spark, folder), n=20)


def report_suite(
    spark: SparkSession, folder: str, out_dir: str | None = None, show: bool = True
) -> DataFrame:
    """The three standard reports as one long result; prints their usual view unless ``show`` is off."""
    result = suite.report_suite(*_sales(spark, folder), n=10, work_dir=out_dir)
    if show:
        suite.show_report_suite(result)
    return result


def load_shop_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each shop table, read under its declared schema."""
    return parquet.load_shop_tables(spark, folder)


def priced_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase paired with each listing of its product, with the line revenue."""
    return priced_rows(*_sales(spark, folder))


# --- customers ---------------------------------------------------------------------


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """All-time spend of every customer with priced purchases."""
    return reports.customer_spend(*_sales(spark, folder))


def customer_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and units of every customer in every month it bought priced products."""
    return reports.customer_monthly_spend(*_sales(spark, folder))


def top_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten biggest-spending customers of every month, ranked."""
    return reports.top_customers_per_month(*_sales(spark, folder), n=10)


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows, units, first and last order and spend per buying customer."""
    return reports.customer_lifetime_summary(*_sales(spark, folder))


def customer_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of revenue brought in by the busiest fifth of customers."""
    return reports.customer_revenue_concentration(*_sales(spark, folder))


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Registered shoppers who never appear in the purchase log."""
    return reports.customers_without_orders(*_tables(spark, folder, "shoppers", "purchases"))


def new_vs_returning_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, first-time buyers and buyers who had bought before."""
    (purchases,) = _tables(spark, folder, "purchases")
    return reports.new_vs_returning_monthly(purchases)


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and buying customers per shopper country."""
    return reports.revenue_by_country(*_tables(spark, folder, "shoppers", "purchases", "products"))


def top_cities_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty shopper cities with the highest revenue."""
    return reports.top_cities_by_revenue(
        *_tables(spark, folder, "shoppers", "purchases", "products"), n=20
    )


def revenue_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and buying customers per ten-year age band."""
    return reports.revenue_by_age_band(*_tables(spark, folder, "shoppers", "purchases", "products"))


def registration_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and active customers per registration cohort and order month."""
    return reports.registration_cohort_revenue(
        *_tables(spark, folder, "shoppers", "purchases", "products")
    )


def customer_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each registration cohort buying in each later month."""
    return reports.customer_retention_by_cohort(*_tables(spark, folder, "shoppers", "purchases"))


def days_to_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Every shopper with its first purchase time and the days to it."""
    return reports.days_to_first_purchase(*_tables(spark, folder, "shoppers", "purchases"))


def revenue_by_price_band(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and products sold per band of unit price."""
    return reports.revenue_by_price_band(*_sales(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets (a customer's distinct products on one day) per basket size."""
    (purchases,) = _tables(spark, folder, "purchases")
    return reports.basket_size_distribution(purchases)


def shoppers_by_email_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Registered shoppers per e-mail domain, ignoring case and spaces."""
    (shoppers,) = _tables(spark, folder, "shoppers")
    return reports.shoppers_by_email_domain(shoppers)


# --- products and calendar --------------------------------------------------------------


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """All-time revenue and units of every product with priced purchases."""
    return reports.product_revenue(*_sales(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest all-time revenue."""
    return reports.top_products_by_revenue(*_sales(spark, folder), n=10)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-revenue products of every category, ranked."""
    return reports.top_products_per_category(*_sales(spark, folder), n=5)


def category_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time revenue, units and priced rows per category."""
    return reports.category_revenue_totals(*_sales(spark, folder))


def stock_value_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, units in stock and stock value per category."""
    (products,) = _tables(spark, folder, "products")
    return reports.stock_value_by_category(products)


def monthly_category_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per category with its previous month and growth."""
    return reports.monthly_category_trends(*_sales(spark, folder))


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue with the previous sales day's revenue and growth."""
    return reports.daily_revenue_trend(*_sales(spark, folder))


def yearly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue with the previous year's revenue and growth."""
    return reports.yearly_revenue_growth(*_sales(spark, folder))


def cumulative_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with the running total since the first month."""
    return reports.cumulative_monthly_revenue(*_sales(spark, folder))


def category_share_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's monthly revenue and its share of the month."""
    return reports.category_share_of_month(*_sales(spark, folder))


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per ISO day of week."""
    return reports.revenue_by_weekday(*_sales(spark, folder))


def revenue_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per hour of day."""
    return reports.revenue_by_hour(*_sales(spark, folder))


# --- data quality -----------------------------------------------------------------------


def orphan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows with a null or unknown product or an unknown customer."""
    return quality.orphan_purchases(*_tables(spark, folder, "shoppers", "purchases", "products"))


def orders_before_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows dated before their buyer registered."""
    return quality.orders_before_registration(*_tables(spark, folder, "shoppers", "purchases"))


def orders_with_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows of known customers with the buyer's registration time."""
    return quality.orders_with_registration(*_tables(spark, folder, "shoppers", "purchases"))


def product_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids listed more than once, and whether the listings agree."""
    (products,) = _tables(spark, folder, "products")
    return quality.product_key_duplicates(products)


def arrival_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving purchase rows per whole day between order and arrival."""
    return arrivals.lateness_profile(*_tables(spark, folder, "arrivals"))


def revenue_yet_to_arrive(spark: SparkSession, folder: str) -> DataFrame:
    """Received and still expected revenue of the last 30 days, now and as of 30 days ago."""
    return arrivals.revenue_yet_to_arrive(*_tables(spark, folder, "arrivals", "products"), days=30)


def dedupe_purchases(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """De-duplicated purchase log, stored in place of the earlier one and read back."""
    (purchases,) = _tables(spark, folder, "purchases")
    target = out_dir or run_dir(spark, "dedupe_purchases")
    parquet.refuse_overlap(spark, target, parquet.table_path(folder, "purchases"))
    stored = parquet.write_table(quality.dedupe_purchases(purchases), target)
    return parquet.read_table(spark, stored, schemas.PURCHASES)


def validate_purchases(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Verdict per stored purchase row; valid and failing rows are appended to two tables.

    Under ``out_dir``, ``outcome=clean`` receives the valid rows and
    ``outcome=quarantine`` the failing rows with their reason. Both are
    written by one append, each run into folders of its own, so a run that
    stops halfway leaves no rows behind and can be repeated. Returns this
    run's (order_id, reason) rows, read back from the two tables.
    """
    shoppers, purchases, products = _tables(spark, folder, "shoppers", "purchases", "products")
    target = (out_dir or run_dir(spark, "validate_purchases")).rstrip("/")
    verdicts = quality.validation_verdicts(shoppers, purchases, products)
    run = f"run-{uuid.uuid4().hex}"
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    labelled = verdicts.withColumns({"outcome": outcome, "run": F.lit(run)})
    labelled.write.mode("append").partitionBy("outcome", "run").parquet(target)
    # Read under the known schema: an empty log writes no partition folders.
    stored = spark.read.schema(labelled.schema).parquet(target)
    return stored.filter(F.col("run") == run).select("order_id", "reason")


def build_sales_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The trusted sales table: valid orders once each, with clean categories, prices and revenue.

    Stored as Parquet by order month and read back. A new run replaces the
    earlier table in ``out_dir``, which must not hold the input.
    """
    shoppers, purchases, products = _tables(spark, folder, "shoppers", "purchases", "products")
    target = out_dir or run_dir(spark, "build_sales_table")
    for name in ("shoppers", "purchases", "products"):
        parquet.refuse_overlap(spark, target, parquet.table_path(folder, name))
    merchandising.store_sales(merchandising.valid_sales(shoppers, purchases, products), target)
    return merchandising.read_sales(spark, target).drop("order_month")


def merge_arrivals_into_sales(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The sales table of all orders before the feed of arrivals begins, brought up to date with the feed.

    Months that no arrival touches keep their files. To merge a further feed into
    a stored table, call :func:`tillroll.plans.merchandising.merge_arrivals`.
    """
    shoppers, purchases, products, feed = _tables(spark, folder, "shoppers", "purchases", "products", "arrivals")
    target = out_dir or run_dir(spark, "merge_arrivals_into_sales")
    for name in ("shoppers", "purchases", "products", "arrivals"):
        parquet.refuse_overlap(spark, target, parquet.table_path(folder, name))
    # A single value; without a feed every order is an earlier one.
    begin = feed.agg(F.min(F.to_date("arrived_at"))).first()[0]
    earlier = purchases.filter(F.col("order_date") < midnight(begin)) if begin else purchases
    merchandising.store_sales(merchandising.valid_sales(shoppers, earlier, products), target)
    merchandising.merge_arrivals(shoppers, feed, products, target)
    return merchandising.read_sales(spark, target).drop("order_month")


def write_orders_chunked(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The purchase log stored in files of at most 1,000,000 rows, read back."""
    (purchases,) = _tables(spark, folder, "purchases")
    target = out_dir or run_dir(spark, "write_orders_chunked")
    parquet.refuse_overlap(spark, target, parquet.table_path(folder, "purchases"))
    stored = parquet.write_table(purchases, target, max_rows=parquet.MAX_ROWS_PER_FILE)
    return parquet.read_table(spark, stored, schemas.PURCHASES)


# --- what to offer, reorder and expect --------------------------------------------------


def product_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten widely bought products that each shopper has not bought yet."""
    return merchandising.product_suggestions(*_tables(spark, folder, "shoppers", "purchases", "products"), n=10)


def stock_cover_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Days each product's stock lasts at the pace of the last 90 days."""
    return merchandising.stock_cover(*_sales(spark, folder), days=90)


def repeat_purchase_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Each shopper's chance of buying within 90 days, now and as of 90 days ago."""
    return merchandising.repeat_purchase_prediction(*_tables(spark, folder, "shoppers", "purchases"), days=90)


def product_pairs_same_day(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 product pairs most often bought by one customer on one day."""
    (purchases,) = _tables(spark, folder, "purchases")
    items = purchases.select("customer_id", F.to_date("order_date").alias("order_day"), "product_id")
    return pairs.top_pairs(items, ["customer_id", "order_day"], "product_id", n=100)


# --- how customers come back ------------------------------------------------------------


def duplicate_shopper_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers who probably have more than one account, and which accounts are one person's."""
    return accounts.duplicate_accounts(*_tables(spark, folder, "shoppers"))


def shopping_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of a customer at most 30 minutes apart, put together into visits."""
    return behaviour.shopping_visits(*_sales(spark, folder), gap_minutes=30)


def repurchase_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new customers who bought again within so many days."""
    return behaviour.repurchase_curve(*_tables(spark, folder, "purchases"))


def active_customers_30_days(spark: SparkSession, folder: str) -> DataFrame:
    """For every day, the different customers who bought within the last 30 days."""
    return behaviour.active_customers(*_tables(spark, folder, "purchases"), days=30)


# --- estimates and models ---------------------------------------------------------------


def approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten biggest spenders found with a bounded-memory summary."""
    return estimates.approx_top_customers(*_sales(spark, folder), n=10)


def approx_distinct_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per day."""
    (purchases,) = _tables(spark, folder, "purchases")
    return estimates.approx_distinct_customers_per_day(purchases)


def approx_customer_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customer spend."""
    return estimates.approx_customer_spend_quantiles(*_sales(spark, folder))


def sampled_category_revenue(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Category revenue estimated from a 1% sample of priced rows."""
    purchases, products = _sales(spark, folder)
    return estimates.sampled_category_revenue(purchases, products, 0.01, seed)


def customer_spend_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency-frequency-spend segments of buying customers."""
    return estimates.customer_spend_segments(*_sales(spark, folder))


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue forecast per category for the next three months."""
    return estimates.monthly_revenue_forecast(*_sales(spark, folder))


# --- synthetic data ---------------------------------------------------------------------


def keyed_uniform_draws(
    spark: SparkSession, folder: str, seed: int = 42, stream: str = "shoppers"
) -> DataFrame:
    """A reproducible uniform draw per shopper, keyed on seed and stream."""
    (shoppers,) = _tables(spark, folder, "shoppers")
    return shoppers.select("customer_id", keyed_uniform(seed, stream, "customer_id").alias("u"))


def pareto_key_weights(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Heavy-tailed weight per shopper and its share of all weights."""
    (shoppers,) = _tables(spark, folder, "shoppers")
    weights = shoppers.select(
        "customer_id",
        pareto_weight(keyed_uniform(seed, "pareto", "customer_id"), generate.PARETO_SHAPE).alias("weight"),
    )
    # A single value: the sum of all weights.
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.withColumn("probability", F.col("weight") / F.lit(total))


def weighted_key_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """As many draws as purchase rows, each picking a customer by its share of rows."""
    (purchases,) = _tables(spark, folder, "purchases")
    counts = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    # A single value: the number of purchase rows, which is also the number of draws.
    draws_wanted = purchases.count()
    draws = spark.range(1, draws_wanted + 1).select(
        F.col("id").alias("draw_id"), keyed_uniform(seed, "draw", "id").alias("_u")
    )
    return weighted_draws(counts, "customer_id", "rows", draws, "_u").select("draw_id", "customer_id")


def _sizes(spark: SparkSession, folder: str) -> tuple[int, int, int]:
    # Three row counts, read from Parquet footers.
    shoppers, products, purchases = _tables(spark, folder, "shoppers", "products", "purchases")
    return shoppers.count(), products.count(), purchases.count()


def generate_customers(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A synthetic customer table as large as the shopper table."""
    shoppers, vocab = _tables(spark, folder, "shoppers", "vocab")
    return generate.generate_customers(spark, shoppers.count(), vocab, seed)


def generate_products(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A synthetic product catalogue as large as the product table."""
    products, vocab = _tables(spark, folder, "products", "vocab")
    return generate.generate_products(spark, products.count(), vocab, seed)


def generate_orders(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Synthetic orders as many as the purchase rows, with skewed popularity."""
    shoppers, products, purchases = _tables(spark, folder, "shoppers", "products", "purchases")
    return generate.generate_orders(spark, purchases.count(), shoppers, products, seed)


def generate_dataset(
    spark: SparkSession, folder: str, out_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Generate and store customers, products and orders, and check them."""
    (vocab,) = _tables(spark, folder, "vocab")
    n, m, k = _sizes(spark, folder)
    target = out_dir or run_dir(spark, "generate_dataset")
    return generate.generate_dataset(spark, target, n, m, k, vocab, seed)


# --- streams ------------------------------------------------------------------------------

# Files that one micro-batch of a stream reads: a backlog is worked off in steps, and a failure repeats one.
FILES_PER_BATCH = 200


def _stream_dirs(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    root = (out_dir or run_dir(spark, job)).rstrip("/")
    return f"{root}/results", f"{root}/checkpoint"


def streaming_daily_category_sales(spark: SparkSession, folder: str, out_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Daily category sales kept current from the purchase stream."""
    (products,) = _tables(spark, folder, "products")
    results, checkpoint = _stream_dirs(spark, "streaming_daily_category_sales", out_dir)
    stream = streams.table_stream(spark, parquet.table_path(folder, "purchases"), files_per_batch)
    return streams.daily_category_sales(spark, stream, products, results, checkpoint)


def streaming_customer_spend(spark: SparkSession, folder: str, out_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Customer spend kept current from the purchase stream."""
    (products,) = _tables(spark, folder, "products")
    results, checkpoint = _stream_dirs(spark, "streaming_customer_spend", out_dir)
    stream = streams.table_stream(spark, parquet.table_path(folder, "purchases"), files_per_batch)
    return streams.customer_spend(spark, stream, products, results, checkpoint)


def streaming_monthly_revenue(spark: SparkSession, folder: str, out_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Monthly revenue and units kept current from the purchase stream."""
    (products,) = _tables(spark, folder, "products")
    results, checkpoint = _stream_dirs(spark, "streaming_monthly_revenue", out_dir)
    stream = streams.table_stream(spark, parquet.table_path(folder, "purchases"), files_per_batch)
    return streams.monthly_revenue(spark, stream, products, results, checkpoint)


def streaming_top_customers(spark: SparkSession, folder: str, out_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The ten biggest spenders, refreshed after every stream batch."""
    (products,) = _tables(spark, folder, "products")
    results, checkpoint = _stream_dirs(spark, "streaming_top_customers", out_dir)
    stream = streams.table_stream(spark, parquet.table_path(folder, "purchases"), files_per_batch)
    return streams.top_customers(spark, stream, products, results, checkpoint, n=10)


def streaming_dedupe_purchases(spark: SparkSession, folder: str, out_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The purchase stream with re-sent copies dropped, stored once per id."""
    results, checkpoint = _stream_dirs(spark, "streaming_dedupe_purchases", out_dir)
    streams.dedupe_purchases(streams.table_stream(spark, parquet.table_path(folder, "purchases"), files_per_batch), results, checkpoint)
    return parquet.read_table(spark, results, schemas.PURCHASES)


def streaming_purchase_ingest(spark: SparkSession, folder: str, out_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Clean purchase table from the stream; rows without product quarantined."""
    root = (out_dir or run_dir(spark, "streaming_purchase_ingest")).rstrip("/")
    clean, quarantine = f"{root}/clean", f"{root}/quarantine"
    streams.ingest_purchases(
        streams.table_stream(spark, parquet.table_path(folder, "purchases"), files_per_batch), clean, quarantine, f"{root}/checkpoint"
    )
    return parquet.read_table(spark, clean, schemas.PURCHASES)


def streaming_hourly_revenue_watermarked(
    spark: SparkSession, folder: str, out_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH, lateness: str = "1 day"
) -> DataFrame:
    """Hourly category revenue, each hour closed after a lateness allowance."""
    (products,) = _tables(spark, folder, "products")
    results, checkpoint = _stream_dirs(spark, "streaming_hourly_revenue_watermarked", out_dir)
    stream = streams.table_stream(spark, parquet.table_path(folder, "purchases"), files_per_batch)
    streams.hourly_revenue_watermarked(stream, products, results, checkpoint, lateness)
    return spark.read.parquet(results)


def streaming_purchase_alerts(spark: SparkSession, folder: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Alerts for customers who suddenly buy at least five times their usual quantity.

    Files must come in order of arrival if they are read in several batches.
    """
    results, checkpoint = _stream_dirs(spark, "streaming_purchase_alerts", out_dir)
    stream = streams.table_stream(spark, parquet.table_path(folder, "arrivals"), files_per_batch, schemas.ARRIVALS)
    return streams.purchase_alerts(spark, stream, results, checkpoint, factor=5, least_rows=5)
