"""Reports that slice the same revenue agree with each other."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_revenue_totals_agree_across_reports(spark, data_root, scale):
    folder = os.path.join(data_root, scale)

    def total(df, column):
        return df.agg(F.sum(column)).first()[0] or 0.0

    by_customer = jobs.customer_spend(spark, folder)
    totals = [
        total(by_customer, "total_spend"),
        total(jobs.sales_by_category(spark, folder), "daily_revenue"),
        total(jobs.monthly_trends(spark, folder), "monthly_revenue"),
        total(jobs.category_revenue_totals(spark, folder), "revenue"),
        total(jobs.product_revenue(spark, folder), "revenue"),
        total(jobs.revenue_by_hour(spark, folder), "revenue"),
    ]
    # Each report rounds its groups to cents, so totals differ by at most a
    # cent per group.
    groups = by_customer.count() + jobs.sales_by_category(spark, folder).count()
    assert max(totals) - min(totals) <= 0.005 * groups + 1e-6


def test_top_customers_are_the_head_of_customer_spend(spark, sf001):
    head = (
        jobs.customer_spend(spark, sf001)
        .orderBy(F.col("total_spend").desc_nulls_last(), "customer_id")
        .limit(10)
        .collect()
    )
    assert [tuple(r) for r in head] == [tuple(r) for r in jobs.top_customers_by_revenue(spark, sf001).collect()]


def test_new_customers_add_up_to_all_buyers(spark, sf001):
    from tillroll.sources.parquet import read_shop_table

    new = jobs.new_vs_returning_monthly(spark, sf001).agg(F.sum("new_customers")).first()[0]
    buyers = read_shop_table(spark, sf001, "purchases").select("customer_id").distinct().count()
    assert new == buyers
