"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duck
from tillroll import jobs
from tillroll.operators import quality_sql
from tillroll.plans import arrivals_sql, behaviour_sql, generate_sql, merchandising_sql, reports_sql
from tillroll.sources import parquet_sql
from tillroll.streaming import jobs_sql

ORDERED = {
    "product_pairs_same_day",
    "top_customers_by_revenue",
    "sales_by_category",
    "sales_by_category_head",
    "monthly_trends",
    "monthly_trends_head",
    "top_products_by_revenue",
    "top_cities_by_revenue",
    "daily_revenue_trend",
    "yearly_revenue_growth",
    "cumulative_monthly_revenue",
}

CASES = {
    "top_customers_by_revenue": (jobs.top_customers_by_revenue, reports_sql.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "sales_by_category": (jobs.sales_by_category, reports_sql.SALES_BY_CATEGORY_SQL),
    "monthly_trends": (jobs.monthly_trends, reports_sql.MONTHLY_TRENDS_SQL),
    "sales_by_category_head": (jobs.sales_by_category_head, reports_sql.SALES_BY_CATEGORY_HEAD_SQL),
    "monthly_trends_head": (jobs.monthly_trends_head, reports_sql.MONTHLY_TRENDS_HEAD_SQL),
    "report_suite": (jobs.report_suite, reports_sql.REPORT_SUITE_SQL),
    "load_shop_tables": (jobs.load_shop_tables, parquet_sql.LOAD_SHOP_TABLES_SQL),
    "priced_orders": (jobs.priced_orders, reports_sql.PRICED_ORDERS_SQL),
    "customer_spend": (jobs.customer_spend, reports_sql.CUSTOMER_SPEND_SQL),
    "customer_monthly_spend": (jobs.customer_monthly_spend, reports_sql.CUSTOMER_MONTHLY_SPEND_SQL),
    "top_customers_per_month": (jobs.top_customers_per_month, reports_sql.TOP_CUSTOMERS_PER_MONTH_SQL),
    "customer_lifetime_summary": (jobs.customer_lifetime_summary, reports_sql.CUSTOMER_LIFETIME_SUMMARY_SQL),
    "customer_revenue_concentration": (
        jobs.customer_revenue_concentration,
        reports_sql.CUSTOMER_REVENUE_CONCENTRATION_SQL,
    ),
    "customers_without_orders": (jobs.customers_without_orders, reports_sql.CUSTOMERS_WITHOUT_ORDERS_SQL),
    "new_vs_returning_monthly": (jobs.new_vs_returning_monthly, reports_sql.NEW_VS_RETURNING_MONTHLY_SQL),
    "revenue_by_country": (jobs.revenue_by_country, reports_sql.REVENUE_BY_COUNTRY_SQL),
    "top_cities_by_revenue": (jobs.top_cities_by_revenue, reports_sql.TOP_CITIES_BY_REVENUE_SQL),
    "revenue_by_age_band": (jobs.revenue_by_age_band, reports_sql.REVENUE_BY_AGE_BAND_SQL),
    "registration_cohort_revenue": (
        jobs.registration_cohort_revenue,
        reports_sql.REGISTRATION_COHORT_REVENUE_SQL,
    ),
    "shoppers_by_email_domain": (jobs.shoppers_by_email_domain, reports_sql.SHOPPERS_BY_EMAIL_DOMAIN_SQL),
    "customer_retention_by_cohort": (
        jobs.customer_retention_by_cohort,
        reports_sql.CUSTOMER_RETENTION_BY_COHORT_SQL,
    ),
    "days_to_first_purchase": (jobs.days_to_first_purchase, reports_sql.DAYS_TO_FIRST_PURCHASE_SQL),
    "revenue_by_price_band": (jobs.revenue_by_price_band, reports_sql.REVENUE_BY_PRICE_BAND_SQL),
    "basket_size_distribution": (jobs.basket_size_distribution, reports_sql.BASKET_SIZE_DISTRIBUTION_SQL),
    "product_revenue": (jobs.product_revenue, reports_sql.PRODUCT_REVENUE_SQL),
    "top_products_by_revenue": (jobs.top_products_by_revenue, reports_sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    "top_products_per_category": (jobs.top_products_per_category, reports_sql.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "category_revenue_totals": (jobs.category_revenue_totals, reports_sql.CATEGORY_REVENUE_TOTALS_SQL),
    "stock_value_by_category": (jobs.stock_value_by_category, reports_sql.STOCK_VALUE_BY_CATEGORY_SQL),
    "monthly_category_trends": (jobs.monthly_category_trends, reports_sql.MONTHLY_CATEGORY_TRENDS_SQL),
    "daily_revenue_trend": (jobs.daily_revenue_trend, reports_sql.DAILY_REVENUE_TREND_SQL),
    "yearly_revenue_growth": (jobs.yearly_revenue_growth, reports_sql.YEARLY_REVENUE_GROWTH_SQL),
    "cumulative_monthly_revenue": (jobs.cumulative_monthly_revenue, reports_sql.CUMULATIVE_MONTHLY_REVENUE_SQL),
    "category_share_of_month": (jobs.category_share_of_month, reports_sql.CATEGORY_SHARE_OF_MONTH_SQL),
    "revenue_by_weekday": (jobs.revenue_by_weekday, reports_sql.REVENUE_BY_WEEKDAY_SQL),
    "revenue_by_hour": (jobs.revenue_by_hour, reports_sql.REVENUE_BY_HOUR_SQL),
    "orphan_purchases": (jobs.orphan_purchases, quality_sql.ORPHAN_PURCHASES_SQL),
    "orders_before_registration": (jobs.orders_before_registration, quality_sql.ORDERS_BEFORE_REGISTRATION_SQL),
    "orders_with_registration": (jobs.orders_with_registration, quality_sql.ORDERS_WITH_REGISTRATION_SQL),
    "product_key_duplicates": (jobs.product_key_duplicates, quality_sql.PRODUCT_KEY_DUPLICATES_SQL),
    "dedupe_purchases": (jobs.dedupe_purchases, quality_sql.DEDUPE_PURCHASES_SQL),
    "arrival_lateness_profile": (jobs.arrival_lateness_profile, arrivals_sql.ARRIVAL_LATENESS_PROFILE_SQL),
    "validate_purchases": (jobs.validate_purchases, quality_sql.VALIDATE_PURCHASES_SQL),
    "write_orders_chunked": (jobs.write_orders_chunked, parquet_sql.WRITE_ORDERS_CHUNKED_SQL),
    "build_sales_table": (jobs.build_sales_table, merchandising_sql.BUILD_SALES_TABLE_SQL),
    "merge_arrivals_into_sales": (jobs.merge_arrivals_into_sales, merchandising_sql.MERGE_ARRIVALS_INTO_SALES_SQL),
    "product_pairs_same_day": (jobs.product_pairs_same_day, merchandising_sql.PRODUCT_PAIRS_SAME_DAY_SQL),
    "shopping_visits": (jobs.shopping_visits, behaviour_sql.SHOPPING_VISITS_SQL),
    "repurchase_curve": (jobs.repurchase_curve, behaviour_sql.REPURCHASE_CURVE_SQL),
    "active_customers_30_days": (jobs.active_customers_30_days, behaviour_sql.ACTIVE_CUSTOMERS_30_DAYS_SQL),
    "product_suggestions": (jobs.product_suggestions, merchandising_sql.PRODUCT_SUGGESTIONS_SQL),
    "stock_cover_by_product": (jobs.stock_cover_by_product, merchandising_sql.STOCK_COVER_BY_PRODUCT_SQL),
    "keyed_uniform_draws": (jobs.keyed_uniform_draws, generate_sql.KEYED_UNIFORM_DRAWS_SQL),
    "weighted_key_sample": (jobs.weighted_key_sample, generate_sql.WEIGHTED_KEY_SAMPLE_SQL),
    "streaming_daily_category_sales": (
        jobs.streaming_daily_category_sales,
        jobs_sql.STREAMING_DAILY_CATEGORY_SALES_SQL,
    ),
    "streaming_customer_spend": (jobs.streaming_customer_spend, jobs_sql.STREAMING_CUSTOMER_SPEND_SQL),
    "streaming_monthly_revenue": (jobs.streaming_monthly_revenue, jobs_sql.STREAMING_MONTHLY_REVENUE_SQL),
    "streaming_top_customers": (jobs.streaming_top_customers, jobs_sql.STREAMING_TOP_CUSTOMERS_SQL),
    "streaming_purchase_alerts": (jobs.streaming_purchase_alerts, jobs_sql.STREAMING_PURCHASE_ALERTS_SQL),
    "streaming_dedupe_purchases": (jobs.streaming_dedupe_purchases, jobs_sql.STREAMING_DEDUPE_PURCHASES_SQL),
    "streaming_purchase_ingest": (jobs.streaming_purchase_ingest, jobs_sql.STREAMING_PURCHASE_INGEST_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), duck(folder, sql), ordered=name in ORDERED)


# Jobs that sum purchases per product before the catalogue join when the
# catalogue cannot be broadcast.
PRE_AGGREGATED = [
    "product_revenue",
    "top_products_by_revenue",
    "top_products_per_category",
    "category_revenue_totals",
    "monthly_trends",
    "monthly_trends_head",
    "monthly_category_trends",
    "yearly_revenue_growth",
    "cumulative_monthly_revenue",
    "category_share_of_month",
    "revenue_by_weekday",
    "revenue_by_hour",
    "revenue_by_price_band",
]


@pytest.mark.parametrize("name", PRE_AGGREGATED)
def test_pre_aggregated_join_matches_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    job, sql = CASES[name]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = job(spark, folder).toPandas()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert_same_rows(got, duck(folder, sql), ordered=name in ORDERED)
