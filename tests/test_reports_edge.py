"""The standard reports on a hand-made case with ties, nulls, gaps and month edges."""

from __future__ import annotations

import datetime as dt

from tests.fixtures import edge_products, edge_purchases, edge_shoppers
from tillroll.plans import reports
from tillroll.plans.suite import report_rows, report_suite


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_customers_breaks_ties_by_id(spark):
    got = reports.top_customers_by_revenue(edge_purchases(spark), edge_products(spark), n=2)
    assert rows(got) == [(3, 31.5), (1, 20.0)]


def test_customer_spend_keeps_null_spend_last(spark):
    got = reports.top_customers_by_revenue(edge_purchases(spark), edge_products(spark), n=10)
    assert rows(got) == [(3, 31.5), (1, 20.0), (2, 20.0), (5, 10.0), (4, 0.0), (6, None)]


def test_sales_by_category(spark):
    got = reports.sales_by_category(edge_purchases(spark), edge_products(spark))
    d = dt.date
    assert rows(got) == [
        (d(2021, 5, 5), "Toys", 10.0, 1),
        (d(2021, 5, 5), "Sports", None, 3),
        (d(2021, 4, 10), "Toys", 0.0, 5),
        (d(2021, 2, 1), "Grocery", 10.5, 2),
        (d(2021, 1, 31), "Toys", 40.0, 4),
        (d(2021, 1, 31), "Grocery", 21.0, 4),
    ]


def test_monthly_trends(spark):
    got = reports.monthly_trends(edge_purchases(spark), edge_products(spark))
    assert rows(got) == [
        ("2021-01", 61.0, None, 0.0),
        ("2021-02", 10.5, 61.0, -82.79),
        ("2021-04", 0.0, 10.5, -100.0),
        ("2021-05", 10.0, 0.0, 0.0),
    ]


def test_suite_gives_back_each_report(spark, scratch):
    purchases, products = edge_purchases(spark), edge_products(spark)
    suite = report_suite(purchases, products, n=10, work_dir=f"{scratch}/suite-edge")
    assert rows(report_rows(suite, "top_customers")) == rows(
        reports.top_customers_by_revenue(purchases, products, n=10)
    )
    assert rows(report_rows(suite, "sales_by_category")) == rows(
        reports.sales_by_category(purchases, products)
    )
    assert rows(report_rows(suite, "monthly_trends")) == rows(reports.monthly_trends(purchases, products))


def test_empty_purchases_give_empty_reports_with_schema(spark, scratch):
    purchases, products = edge_purchases(spark).limit(0), edge_products(spark)
    for df in (
        reports.top_customers_by_revenue(purchases, products),
        reports.sales_by_category(purchases, products),
        reports.monthly_trends(purchases, products),
        report_suite(purchases, products, work_dir=f"{scratch}/suite-empty"),
    ):
        assert df.count() == 0
    assert reports.monthly_trends(purchases, products).columns == [
        "year_month",
        "monthly_revenue",
        "previous_month_revenue",
        "mom_growth_pct",
    ]


def test_reports_agree_under_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = reports.monthly_trends(edge_purchases(spark), edge_products(spark))
        assert rows(got)[3] == ("2021-05", 10.0, 0.0, 0.0)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_email_domains_ignore_case_and_spaces(spark):
    got = dict(rows(reports.shoppers_by_email_domain(edge_shoppers(spark))))
    assert got == {"example.com": 2, "mail.example": 1}


def test_age_bands_keep_null_band(spark):
    got = dict(
        (band, (rev, n))
        for band, rev, n in rows(
            reports.revenue_by_age_band(edge_shoppers(spark), edge_purchases(spark), edge_products(spark))
        )
    )
    assert got[10] == (31.5, 1)
    assert got[None] == (20.0, 1)
    assert got[90] == (0.0, 1)


def test_concentration_counts_top_fifth(spark):
    got = rows(reports.customer_revenue_concentration(edge_purchases(spark), edge_products(spark)))
    # Five customers with a spend; the top one holds 31.5 of 81.5.
    assert got == [(5, 1, round(31.5 / 81.5, 4))]


def test_concentration_of_nothing(spark):
    got = rows(reports.customer_revenue_concentration(edge_purchases(spark).limit(0), edge_products(spark)))
    assert got == [(0, 0, None)]
