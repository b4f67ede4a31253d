"""Sales reports over the purchase log and the product catalogue.

Every report is a function of DataFrames. Priced rows are purchases matched
to every catalogue listing with the same product_id (see
:mod:`tillroll.operators.pricing`); revenue is quantity times the listing's
current price, summed and then rounded once to cents. Reports keyed by month,
year, hour, weekday, category or product use ``priced_sums``, which sums
purchases per product before the catalogue join whenever the catalogue is
too large to broadcast.

Shapes that would not survive a large cluster are avoided throughout:
aggregates combine inside each task before they shuffle (so a wholesale
account with a tenth of all rows sends one partial row per task), joins with
the shopper table happen after the purchases are reduced to one row per
customer, and only results bounded by the calendar (months, days, years) are
ever ordered in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import (
    calendar_year,
    hour_of_day,
    iso_weekday,
    month_label,
    month_start,
    order_day,
)
from tillroll.functions.money import growth_pct, money_total
from tillroll.operators.ordering import previous_in_order, running_totals, top_n, top_n_per_group
from tillroll.operators.pricing import priced_rows, priced_sums


def _revenue(name: str = "revenue") -> Column:
    return money_total("line_revenue").alias(name)


def _units(name: str = "units_sold") -> Column:
    return F.sum("quantity").cast("long").alias(name)


# --- customers ---------------------------------------------------------------


def customer_spend_from(priced: DataFrame) -> DataFrame:
    return priced.groupBy("customer_id").agg(_revenue("total_spend"))


def customer_spend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """All-time spend of every customer with priced purchases."""
    return customer_spend_from(priced_rows(purchases, products))


def top_customers_order() -> list[Column]:
    return [F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc_nulls_first()]


def top_customers_from(priced: DataFrame, n: int = 10) -> DataFrame:
    return top_n(customer_spend_from(priced), top_customers_order(), n)


def top_customers_by_revenue(purchases: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest all-time spend, ties by customer_id."""
    return top_customers_from(priced_rows(purchases, products), n)


def customer_monthly_spend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Spend and units of every customer in every month with priced purchases."""
    return (
        priced_rows(purchases, products)
        .groupBy("customer_id", month_start("order_date").alias("_month"))
        .agg(_revenue("spend"), _units("units"))
        .select("customer_id", month_label("_month").alias("year_month"), "spend", "units")
    )


def top_customers_per_month(purchases: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` biggest-spending customers of every month, with their rank."""
    monthly = customer_monthly_spend(purchases, products)
    order = [F.col("spend").desc_nulls_last(), F.col("customer_id").asc()]
    return top_n_per_group(monthly, ["year_month"], order, n).select(
        "year_month", F.col("rank").cast("int").alias("rank"), "customer_id", "spend"
    )


def customer_lifetime_summary(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows, units, first and last order time and spend of every buying customer.

    Counts use every purchase row; spend uses priced rows only. The catalogue
    is first reduced to one row per product id (the sum and count of its
    listings' prices), so a single left join prices every purchase across
    all its listings without multiplying rows, and one pass over the
    purchase log yields all five figures.
    """
    catalogue = products.groupBy("product_id").agg(
        F.sum("price").alias("_price_sum"), F.count("price").alias("_prices")
    )
    spend = F.when(F.col("_prices") > 0, F.col("quantity") * F.col("_price_sum"))
    return (
        purchases.join(catalogue, "product_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            _units("units"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.round(F.sum(spend), 2).alias("total_spend"),
        )
    )


def customer_revenue_concentration(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Share of all revenue that the busiest fifth of customers brings in.

    Spend is ranked by a distributed running sum (range partitioning plus
    per-range offsets), so no task sees more than its range of customers.
    Spends are whole cents, so the sums are exact.
    """
    spend = customer_spend(purchases, products).filter(F.col("total_spend").isNotNull())
    cents = spend.select(
        "customer_id", F.round(F.col("total_spend") * 100).cast("long").alias("cents")
    )
    ranked = running_totals(
        cents, [F.col("cents").desc(), F.col("customer_id").asc()], "cents", total="top_cents"
    )
    overall = ranked.agg(
        F.count(F.lit(1)).alias("customers"), F.sum("cents").cast("long").alias("all_cents")
    ).withColumn("top_customers", F.ceil(F.col("customers") / 5).cast("long"))
    # ``overall`` is one row, so both joins below meet a one-row side.
    kth = (
        ranked.join(
            F.broadcast(overall.select("top_customers")),
            F.col("position") == F.col("top_customers"),
        )
        .select("top_customers", "top_cents")
    )
    return overall.join(kth, "top_customers", "left").select(
        "customers",
        "top_customers",
        F.round(F.try_divide(F.col("top_cents").cast("double"), F.col("all_cents")), 4).alias(
            "top_share"
        ),
    )


# --- products and categories ---------------------------------------------------


def product_revenue(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """All-time revenue and units of every product with priced purchases."""
    sums = priced_sums(purchases, products, [], ("product_id",))
    return sums.select("product_id", F.round("raw", 2).alias("revenue"), F.col("units").alias("units_sold"))


def top_products_by_revenue(purchases: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest all-time revenue, ties by product_id."""
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    return top_n(product_revenue(purchases, products), order, n)


def top_products_per_category(purchases: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue products within each category, with their rank."""
    per_product = priced_sums(purchases, products, [], ("category", "product_id")).select(
        "category", "product_id", F.round("raw", 2).alias("revenue")
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    return top_n_per_group(per_product, ["category"], order, n).select(
        "category", F.col("rank").cast("int").alias("rank"), "product_id", "revenue"
    )


def category_revenue_totals(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """All-time revenue, units and priced order rows per category as stored."""
    return priced_sums(purchases, products, [], ("category",)).select(
        "category",
        F.round("raw", 2).alias("revenue"),
        F.col("units").alias("units_sold"),
        F.col("rows").alias("order_rows"),
    )


def stock_value_by_category(products: DataFrame) -> DataFrame:
    """Listings, units in stock and stock value at current prices per category."""
    both = F.col("price").isNotNull() & F.col("stock").isNotNull()
    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("stock").cast("long").alias("units_in_stock"),
        F.round(F.sum(F.when(both, F.col("price") * F.col("stock"))), 2).alias("stock_value"),
    )


# --- calendar reports -------------------------------------------------------------

def sales_by_category_order() -> list[Column]:
    return [
        F.col("order_day").desc(),
        F.col("daily_revenue").desc_nulls_last(),
        F.col("category").asc_nulls_first(),
    ]


def sales_by_category_unordered(priced: DataFrame) -> DataFrame:
    return priced.groupBy(order_day("order_date").alias("order_day"), "category").agg(
        _revenue("daily_revenue"), _units()
    )


def sales_by_category_from(priced: DataFrame) -> DataFrame:
    return sales_by_category_unordered(priced).orderBy(*sales_by_category_order())


def sales_by_category(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per calendar day and category, latest days first."""
    return sales_by_category_from(priced_rows(purchases, products))


def sales_by_category_head(purchases: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the daily category report: the most recent days."""
    report = sales_by_category_unordered(priced_rows(purchases, products))
    return top_n(report, sales_by_category_order(), n)


def monthly_revenue(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per month with priced rows (months without sales are absent)."""
    sums = priced_sums(purchases, products, [("_month", month_start("order_date"))])
    return sums.select(
        month_label("_month").alias("year_month"), F.round("raw", 2).alias("monthly_revenue")
    )


def monthly_trends_from(monthly: DataFrame) -> DataFrame:
    """Monthly revenue with the previous month's revenue and growth, in month order."""
    # One row per month: the lag runs over a calendar-sized table.
    month_order = [F.col("year_month").asc_nulls_first()]
    return (
        monthly
        .withColumn("previous_month_revenue", previous_in_order("monthly_revenue", month_order))
        .withColumn("mom_growth_pct", growth_pct("monthly_revenue", "previous_month_revenue"))
        .orderBy(*month_order)
    )


def monthly_trends(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue, the previous sales month's revenue and growth in percent."""
    return monthly_trends_from(monthly_revenue(purchases, products))


def monthly_trends_head(purchases: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` months of the monthly trend report."""
    return monthly_trends(purchases, products).limit(n)


def monthly_category_trends(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per category with that category's previous month and growth."""
    monthly = priced_sums(
        purchases, products, [("_month", month_start("order_date"))], ("category",)
    ).select(
        "category",
        "_month",
        month_label("_month").alias("year_month"),
        F.round("raw", 2).alias("monthly_revenue"),
    )
    previous = previous_in_order("monthly_revenue", [F.col("_month")], ["category"])
    return (
        monthly.withColumn("previous_month_revenue", previous)
        .withColumn("mom_growth_pct", growth_pct("monthly_revenue", "previous_month_revenue"))
        .select(
            "category", "year_month", "monthly_revenue", "previous_month_revenue", "mom_growth_pct"
        )
    )


def daily_revenue_trend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Daily revenue with the previous sales day's revenue and day-over-day growth."""
    daily = (
        priced_rows(purchases, products)
        .groupBy(order_day("order_date").alias("order_day"))
        .agg(_revenue("daily_revenue"))
    )
    day_order = [F.col("order_day").asc()]
    return (
        daily.withColumn("previous_day_revenue", previous_in_order("daily_revenue", day_order))
        .withColumn("growth_pct", growth_pct("daily_revenue", "previous_day_revenue"))
        .orderBy(*day_order)
    )


def yearly_revenue_growth(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per calendar year with the previous year's and year-over-year growth."""
    yearly = priced_sums(
        purchases, products, [("order_year", calendar_year("order_date").cast("int"))]
    ).select("order_year", F.round("raw", 2).alias("yearly_revenue"))
    year_order = [F.col("order_year").asc()]
    return (
        yearly.withColumn("previous_year_revenue", previous_in_order("yearly_revenue", year_order))
        .withColumn("yoy_growth_pct", growth_pct("yearly_revenue", "previous_year_revenue"))
        .orderBy(*year_order)
    )


def cumulative_monthly_revenue(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue with the running total since the first month."""
    upto = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        monthly_revenue(purchases, products)
        .withColumn("cumulative_revenue", F.round(F.sum("monthly_revenue").over(upto), 2))
        .orderBy("year_month")
    )


def category_share_of_month(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue per month and its percentage of the month's revenue."""
    per_pair = priced_sums(
        purchases, products, [("_month", month_start("order_date"))], ("category",)
    ).withColumn("year_month", month_label("_month"))
    month_total = F.round(F.sum("raw").over(Window.partitionBy("year_month")), 2)
    revenue = F.round("raw", 2)
    return per_pair.select(
        "year_month",
        "category",
        revenue.alias("revenue"),
        F.round(F.try_divide(revenue * 100, month_total), 2).alias("share_pct"),
    )


def revenue_by_weekday(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units by ISO day of week of the order time."""
    sums = priced_sums(purchases, products, [("weekday", iso_weekday("order_date"))])
    return sums.select("weekday", F.round("raw", 2).alias("revenue"), F.col("units").alias("units_sold"))


def revenue_by_hour(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units by hour of day of the order time."""
    sums = priced_sums(purchases, products, [("hour", hour_of_day("order_date"))])
    return sums.select("hour", F.round("raw", 2).alias("revenue"), F.col("units").alias("units_sold"))


# --- shoppers ----------------------------------------------------------------------


def _customer_totals(purchases: DataFrame, products: DataFrame, *keys: Column) -> DataFrame:
    """Unrounded revenue and units per customer (and ``keys``) over priced rows."""
    return (
        priced_rows(purchases, products)
        .groupBy("customer_id", *keys)
        .agg(F.sum("line_revenue").alias("raw"), F.sum("quantity").alias("units"))
    )


def revenue_by_country(shoppers: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and buying customers per shopper country as stored."""
    per_customer = _customer_totals(purchases, products)
    return (
        per_customer.join(shoppers.select("customer_id", "country"), "customer_id")
        .groupBy("country")
        .agg(
            F.round(F.sum("raw"), 2).alias("revenue"),
            F.sum("units").cast("long").alias("units_sold"),
            F.count(F.lit(1)).alias("customers"),
        )
    )


def top_cities_by_revenue(
    shoppers: DataFrame, purchases: DataFrame, products: DataFrame, n: int = 20
) -> DataFrame:
    """The ``n`` shopper cities with the highest all-time revenue."""
    per_customer = _customer_totals(purchases, products)
    cities = shoppers.filter(F.col("city").isNotNull()).select("customer_id", "city")
    per_city = (
        per_customer.join(cities, "customer_id")
        .groupBy("city")
        .agg(F.round(F.sum("raw"), 2).alias("revenue"))
    )
    return top_n(per_city, [F.col("revenue").desc_nulls_last(), F.col("city").asc()], n)


def revenue_by_age_band(shoppers: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and buying customers per ten-year age band."""
    per_customer = _customer_totals(purchases, products)
    bands = shoppers.select(
        "customer_id", (F.floor(F.col("age") / 10) * 10).cast("long").alias("age_band")
    )
    return (
        per_customer.join(bands, "customer_id")
        .groupBy("age_band")
        .agg(F.round(F.sum("raw"), 2).alias("revenue"), F.count(F.lit(1)).alias("customers"))
    )


def registration_cohort_revenue(
    shoppers: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Revenue and active customers per registration-month cohort and order month."""
    per_customer_month = _customer_totals(
        purchases, products, month_start("order_date").alias("_month")
    )
    cohorts = shoppers.select("customer_id", month_start("registration_date").alias("_cohort"))
    return (
        per_customer_month.join(cohorts, "customer_id")
        .groupBy("_cohort", "_month")
        .agg(
            F.round(F.sum("raw"), 2).alias("revenue"),
            F.count(F.lit(1)).alias("active_customers"),
        )
        .select(
            month_label("_cohort").alias("cohort_month"),
            month_label("_month").alias("year_month"),
            "revenue",
            "active_customers",
        )
    )


def customers_without_orders(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Registered shoppers who never appear in the purchase log."""
    # Buyers are reduced to distinct ids inside each task before the anti-join.
    buyers = purchases.select("customer_id").distinct()
    return shoppers.join(buyers, "customer_id", "left_anti").select(
        "customer_id", "registration_date"
    )


def new_vs_returning_monthly(purchases: DataFrame) -> DataFrame:
    """Per month, buying customers new that month and those who had bought before."""
    active = purchases.select("customer_id", month_start("order_date").alias("_month")).distinct()
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    flagged = active.withColumn("is_new", F.col("_month") == first)
    return flagged.groupBy("_month").agg(
        F.count(F.when(F.col("is_new"), 1)).alias("new_customers"),
        F.count(F.when(~F.col("is_new"), 1)).alias("returning_customers"),
    ).select(month_label("_month").alias("year_month"), "new_customers", "returning_customers")


def shoppers_by_email_domain(shoppers: DataFrame) -> DataFrame:
    """Registered shoppers per e-mail domain, ignoring case and surrounding spaces."""
    domain = F.lower(
        F.regexp_replace(F.substring_index(F.col("email"), "@", -1), r"^\s+|\s+$", "")
    )
    return (
        shoppers.filter(F.col("email").contains("@"))
        .select(domain.alias("domain"))
        .filter(F.col("domain") != "")
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("shoppers"))
    )


def customer_retention_by_cohort(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Share of each registration-month cohort buying in each month after registering.

    ``months_since_registration`` counts calendar months from the cohort
    month to the order month (negative for orders dated before
    registration). Purchases are reduced to distinct (customer, month) pairs
    inside each task before they meet the one-row-per-customer shopper table.
    """
    active = purchases.select("customer_id", month_start("order_date").alias("_month")).distinct()
    cohorts = shoppers.select("customer_id", month_start("registration_date").alias("_cohort"))
    months = (
        F.year("_month") * 12 + F.month("_month") - F.year("_cohort") * 12 - F.month("_cohort")
    ).cast("int")
    counts = (
        active.join(cohorts, "customer_id")
        .groupBy("_cohort", months.alias("months_since_registration"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "_cohort").select(
        month_label("_cohort").alias("cohort_month"),
        "months_since_registration",
        "active_customers",
        "cohort_size",
        F.round(F.col("active_customers") * 100.0 / F.col("cohort_size"), 2).alias("retention_pct"),
    )


def days_to_first_purchase(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every registered shopper with the time of its first purchase row and the days to it.

    ``days_to_first_order`` is the whole calendar days from the registration
    date to the first order's date (negative when the first order predates
    registration); both are null for shoppers who never bought.
    """
    first = purchases.groupBy("customer_id").agg(F.min("order_date").alias("first_order"))
    return shoppers.select("customer_id", "registration_date").join(first, "customer_id", "left").select(
        "customer_id",
        "registration_date",
        "first_order",
        F.datediff(F.to_date("first_order"), F.to_date("registration_date")).alias("days_to_first_order"),
    )


def revenue_by_price_band(purchases: DataFrame, products: DataFrame, width: float = 100.0) -> DataFrame:
    """Revenue, units and products sold per band of current unit price.

    ``price_band`` is the lower edge of a band ``width`` wide (0, 100, 200,
    ... by default); listings without a price form a null band.
    """
    per_listing = priced_sums(purchases, products, [], ("product_id", "price"))
    band = (F.floor(F.col("price") / width) * width).alias("price_band")
    return per_listing.groupBy(band).agg(
        F.round(F.sum("raw"), 2).alias("revenue"),
        F.sum("units").cast("long").alias("units_sold"),
        F.count_distinct("product_id").alias("products"),
    )


def basket_size_distribution(purchases: DataFrame) -> DataFrame:
    """How many baskets hold each number of distinct products.

    A basket is the set of distinct non-null product_ids one customer bought
    on one calendar day; copies and repeat buys change nothing. Both steps
    combine inside each task before they shuffle, so even the busiest
    customer's baskets reach the shuffle as one partial row per day and task.
    """
    lines = purchases.filter(F.col("product_id").isNotNull()).select(
        "customer_id", order_day("order_date").alias("_day"), "product_id"
    )
    sizes = lines.distinct().groupBy("customer_id", "_day").agg(
        F.count(F.lit(1)).alias("basket_size")
    )
    counts = sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("baskets"))
    # One row per basket size.
    total = F.sum("baskets").over(Window.partitionBy())
    return counts.select(
        "basket_size", "baskets", F.round(F.col("baskets") * 100.0 / total, 4).alias("share_pct")
    )
