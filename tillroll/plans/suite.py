"""The three standard sales reports, computed together from one set of priced rows.

Customer spend, daily category sales and monthly revenue are one grouping-sets
aggregate over the priced rows: one scan of the purchase log, one join with
the catalogue and one shuffle. The aggregate is written once as a Parquet
table partitioned by grouping set under the session's shared folder, and each
report reads back only its own partition. Left to the optimizer, each report
would push its grouping-set filter below the expansion and scan the purchase
log again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label, month_start, order_day
from tillroll.functions.money import growth_pct
from tillroll.operators.ordering import previous_in_order, top_n
from tillroll.operators.pricing import priced_rows
from tillroll.plans.reports import sales_by_category_order, top_customers_order
from tillroll.session import run_dir

SUITE_COLUMNS = [
    ("report", "string"),
    ("position", "int"),
    ("customer_id", "bigint"),
    ("order_day", "date"),
    ("category", "string"),
    ("year_month", "string"),
    ("revenue", "double"),
    ("units_sold", "bigint"),
    ("previous_month_revenue", "double"),
    ("mom_growth_pct", "double"),
]

# Bits of grouping_id() for the three grouping sets over
# (customer_id, order_day, category, month); a set bit is a rolled-up key.
_CUSTOMER_SET = 0b0111
_DAY_CATEGORY_SET = 0b1001
_MONTH_SET = 0b1110


def shared_totals(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per customer, per (day, category) and per month, in one aggregate."""
    priced = priced_rows(purchases, products).select(
        "customer_id",
        order_day("order_date").alias("order_day"),
        "category",
        month_start("order_date").alias("month"),
        "quantity",
        "line_revenue",
    )
    return priced.groupingSets(
        [["customer_id"], ["order_day", "category"], ["month"]],
        "customer_id",
        "order_day",
        "category",
        "month",
    ).agg(
        F.round(F.sum("line_revenue"), 2).alias("revenue"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.grouping_id().alias("gid"),
    )


def _positioned(df: DataFrame, order: list) -> DataFrame:
    # Every input here is bounded: n rows, or one row per day or month and category.
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def report_suite(
    purchases: DataFrame, products: DataFrame, n: int = 10, work_dir: str | None = None
) -> DataFrame:
    """Top customers, daily category sales and monthly trends stacked into one long result.

    ``report`` names the report and ``position`` is the row's 1-based place
    in that report's own order; columns a report lacks are null. The shared
    aggregate is stored in a fresh folder under ``work_dir`` (by default under
    the session's shared folder); nothing else there is touched.
    """
    spark = purchases.sparkSession
    folder = f"{work_dir.rstrip('/')}/report-suite-{uuid.uuid4().hex}" if work_dir else run_dir(spark, "report_suite")
    shared = shared_totals(purchases, products)
    shared.write.partitionBy("gid").parquet(folder)
    # The declared schema lets an empty result (no partitions written) read back too.
    totals = spark.read.schema(shared.schema).parquet(folder)

    spend = totals.filter(F.col("gid") == _CUSTOMER_SET).select(
        "customer_id", F.col("revenue").alias("total_spend")
    )
    top = _positioned(top_n(spend, top_customers_order(), n), top_customers_order()).select(
        F.lit("top_customers").alias("report"),
        "position",
        "customer_id",
        F.col("total_spend").alias("revenue"),
    )

    daily = totals.filter(F.col("gid") == _DAY_CATEGORY_SET).select(
        "order_day", "category", F.col("revenue").alias("daily_revenue"), "units_sold"
    )
    daily = _positioned(daily, sales_by_category_order()).select(
        F.lit("sales_by_category").alias("report"),
        "position",
        "order_day",
        "category",
        F.col("daily_revenue").alias("revenue"),
        "units_sold",
    )

    monthly = totals.filter(F.col("gid") == _MONTH_SET).select(
        month_label("month").alias("year_month"), "revenue"
    )
    month_order = [F.col("year_month").asc_nulls_first()]
    monthly = _positioned(
        monthly.withColumn("previous_month_revenue", previous_in_order("revenue", month_order))
        .withColumn("mom_growth_pct", growth_pct("revenue", "previous_month_revenue")),
        month_order,
    ).select(
        F.lit("monthly_trends").alias("report"),
        "position",
        "year_month",
        "revenue",
        "previous_month_revenue",
        "mom_growth_pct",
    )

    stacked = top.unionByName(daily, allowMissingColumns=True).unionByName(
        monthly, allowMissingColumns=True
    )
    return stacked.select([F.col(name).cast(kind).alias(name) for name, kind in SUITE_COLUMNS])


def report_rows(suite: DataFrame, report: str) -> DataFrame:
    """One report of the suite, in its own order, with only its own columns."""
    columns = {
        "top_customers": [("customer_id", "customer_id"), ("revenue", "total_spend")],
        "sales_by_category": [
            ("order_day", "order_day"),
            ("category", "category"),
            ("revenue", "daily_revenue"),
            ("units_sold", "units_sold"),
        ],
        "monthly_trends": [
            ("year_month", "year_month"),
            ("revenue", "monthly_revenue"),
            ("previous_month_revenue", "previous_month_revenue"),
            ("mom_growth_pct", "mom_growth_pct"),
        ],
    }[report]
    return (
        suite.filter(F.col("report") == report)
        .orderBy("position")
        .select([F.col(src).alias(dst) for src, dst in columns])
    )


def show_report_suite(suite: DataFrame) -> None:
    """Print the 10 top customers, the first 20 category rows and the first 20 months."""
    for report, rows in (("top_customers", 10), ("sales_by_category", 20), ("monthly_trends", 20)):
        print(f"== {report}")
        report_rows(suite, report).show(rows, truncate=False)
