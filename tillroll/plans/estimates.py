"""Approximate reports: sketches, samples and models over the shop tables."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, order_day
from tillroll.functions.draws import keyed_uniform
from tillroll.operators.ordering import top_n
from tillroll.operators.pricing import priced_rows, priced_sums
from tillroll.operators.sketches import approx_distinct_per_group, approx_quantiles, heavy_hitter_candidates
from tillroll.plans.reports import customer_spend
from tillroll.session import shared_dir


# Rounds after which segments that still move count as a failure, far beyond what settling takes.
MAX_ROUNDS = 5000
# How much a month's weight in the forecast fades with every month it lies back.
TREND_FADE, LEVEL_FADE, SHARE_FADE = 0.25, 0.6, 0.1


def approx_distinct_customers_per_day(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per calendar day, over all purchase rows."""
    return approx_distinct_per_group(
        purchases.select(order_day("order_date").alias("order_day"), "customer_id"),
        ["order_day"],
        "customer_id",
        rsd,
    ).select("order_day", F.col("estimate").cast("long").alias("est_customers"))


def approx_customer_spend_quantiles(
    purchases: DataFrame, products: DataFrame, quantiles: tuple = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customer all-time spend."""
    spend = customer_spend(purchases, products).filter(F.col("total_spend").isNotNull())
    return approx_quantiles(spend, "total_spend", list(quantiles)).select(
        F.col("quantile").cast("double").alias("quantile"), F.col("value").alias("spend")
    )


def approx_top_customers(
    purchases: DataFrame, products: DataFrame, n: int = 10, counters: int = 2000
) -> DataFrame:
    """The ``n`` biggest spenders found with a Misra-Gries summary of ``counters`` counters.

    The summary keeps every customer whose spend exceeds total / (counters +
    1); those candidates are then summed exactly over the priced rows, so the
    returned spends are exact and any customer missed spends less than
    total / (counters + 1).
    """
    priced = priced_rows(purchases, products).select("customer_id", "line_revenue")
    candidates = heavy_hitter_candidates(priced, "customer_id", "line_revenue", counters)
    # At most ``counters`` ids: a broadcast of known size. Purchases are cut
    # to the candidates before they meet the catalogue again.
    chosen = purchases.join(F.broadcast(candidates), "customer_id", "left_semi")
    exact = (
        priced_rows(chosen, products)
        .groupBy("customer_id")
        .agg(F.round(F.sum("line_revenue"), 2).alias("est_total_spend"))
    )
    order = [F.col("est_total_spend").desc_nulls_last(), F.col("customer_id").asc()]
    return top_n(exact, order, n)


def sampled_category_revenue(
    purchases: DataFrame, products: DataFrame, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Revenue per category estimated from a Bernoulli sample of priced rows, scaled up.

    A priced row pairs the c-th copy of an order row with the j-th listing of
    its product, and its coin is keyed on the order id, c and j: coins are
    independent, and the sample is the same however and wherever the rows are
    stored. One draw per order gives the first of its pairs whose coin lands.
    Orders that can't have so many pairs are dropped before anything is joined,
    so no row is copied and only about ``fraction`` of the log goes on; later
    pairs toss their own coins after the join.
    """
    # A single value: the most listings any product id has (1 on clean data).
    most = products.groupBy("product_id").count().agg(F.max("count")).first()[0] or 0
    if most == 0:
        return products.select("category").filter(F.lit(False)).select(
            "category",
            F.lit(None).cast("double").alias("est_revenue"),
            F.lit(0).cast("long").alias("sampled_rows"),
        )

    # A single value: the most copies any order row has (2 where copies are re-sent once).
    copies = purchases.groupBy("order_id").count().agg(F.max("count")).first()[0] or 0
    # The number of failures before the first success, from one uniform.
    draw = keyed_uniform(seed, "sample", F.col("order_id").cast("string"))
    first = F.floor(F.log1p(-draw) / F.log1p(F.lit(-fraction))) + 1
    kept = purchases.select("order_id", "product_id", "quantity", first.alias("_first"))
    # Copies share their draw, so all copies of an order are still there to be numbered.
    kept = kept.filter(F.col("_first") <= int(most * copies)).withColumn(
        "_copy", F.row_number().over(Window.partitionBy("order_id").orderBy("product_id", "quantity"))
    )
    # Listings of one product id are a handful of rows; equal ones are interchangeable.
    columns = [c for c in products.columns if c != "product_id"]
    numbered = products.select(
        "product_id",
        "category",
        "price",
        F.row_number().over(Window.partitionBy("product_id").orderBy(*columns)).alias("_listing"),
    )
    pair = (F.col("_copy") - 1) * int(most) + F.col("_listing")
    own_coin = keyed_uniform(seed, "sample", F.concat_ws("/", F.col("order_id"), pair)) < fraction
    return (
        kept.join(numbered, "product_id")
        .filter((pair == F.col("_first")) | ((pair > F.col("_first")) & own_coin))
        .groupBy("category")
        .agg(
            F.round(F.sum(F.col("quantity") * F.col("price")) / fraction, 2).alias("est_revenue"),
            F.count(F.lit(1)).alias("sampled_rows"),
        )
    )


def customer_spend_segments(
    purchases: DataFrame, products: DataFrame, segments: int = 4, seed: int = 42
) -> DataFrame:
    """Recency-frequency-spend segments of buying customers by k-means.

    Each customer with priced purchases is described by days since its last
    order (counted back from the last order in the log), its number of
    priced order rows and its spend, on a log scale and standardised; Lloyd
    iterations (Spark ML k-means) re-assign customers until the centres
    settle; should they still move after ``MAX_ROUNDS``, the job fails.
    Segments are numbered 0.. by increasing mean spend. An empty purchase log
    has no segments.
    """
    priced = priced_rows(purchases, products)
    per_customer = priced.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.round(F.sum("line_revenue"), 2), F.lit(0.0)).alias("monetary"),
    )
    # A single value: the day of the last order in the log (a date, so no
    # time zone can move it).
    as_of = purchases.agg(F.max(F.to_date("order_date"))).first()[0]
    if as_of is None:
        return per_customer.select(
            "customer_id", F.lit(0).alias("segment"), F.lit(0).alias("recency_days"), "frequency", "monetary"
        ).limit(0)
    rfm = per_customer.select(
        "customer_id",
        F.datediff(F.lit(as_of), F.to_date("last_order")).alias("recency_days"),
        "frequency",
        "monetary",
    )
    features = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(
        rfm.withColumn("_r", F.log1p("recency_days"))
        .withColumn("_f", F.log1p("frequency"))
        .withColumn("_m", F.log1p("monetary"))
    )
    # Every Lloyd iteration scans its input: materialise the per-customer
    # features once so iterations read them instead of the purchase log.
    shared_dir(purchases.sparkSession)
    features = features.checkpoint(eager=True)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True).fit(features).transform(features)
    model = KMeans(k=segments, seed=seed, maxIter=MAX_ROUNDS, tol=1e-6, featuresCol="features", predictionCol="_cluster").fit(scaled)
    if model.summary.numIter >= MAX_ROUNDS:
        raise RuntimeError(f"customer segments still move after {MAX_ROUNDS} rounds")
    assigned = model.transform(scaled).select("customer_id", "recency_days", "frequency", "monetary", "_cluster")
    # One row per cluster.
    ranks = assigned.groupBy("_cluster").agg(F.avg("monetary").alias("_mean")).select(
        "_cluster", (F.row_number().over(Window.orderBy("_mean", "_cluster")) - 1).cast("int").alias("segment")
    )
    return assigned.join(F.broadcast(ranks), "_cluster").select(
        "customer_id", "segment", "recency_days", "frequency", "monetary"
    )


def monthly_revenue_forecast(purchases: DataFrame, products: DataFrame, horizon: int = 3) -> DataFrame:
    """Revenue forecast per category for the ``horizon`` months after the log's last month of sales.

    The shop's total revenue follows an exponential trend, and each category
    keeps its share of it. All months count, with weights that fade by a fixed
    part for every month they lie back: ``TREND_FADE`` for the trend's slope,
    ``LEVEL_FADE`` for its level and ``SHARE_FADE`` for the shares.
    """
    # One row per category and month from here on.
    monthly = priced_sums(
        purchases, products, [("_month", month_start("order_date"))], ("category",)
    ).select("category", (F.year("_month") * 12 + F.month("_month") - 1).alias("t"), F.col("raw").alias("revenue"))
    shared_dir(purchases.sparkSession)
    monthly = monthly.filter("revenue is not null").checkpoint()
    # A single value: the last month of sales.
    last = monthly.agg(F.max("t")).first()[0] or 0

    def weight(fade: float) -> Column:
        return F.pow(F.lit(1 - fade), F.lit(last) - F.col("t"))

    totals = monthly.groupBy("t").agg(F.sum("revenue").alias("revenue"))
    x, y, w = F.col("t") - F.lit(last), F.log("revenue"), weight(TREND_FADE)
    # One row of sums describes the whole trend.
    sums = totals.filter("revenue > 0").agg(
        *[F.sum(v).alias(n) for n, v in {"w": w, "x": w * x, "y": w * y, "xx": w * x * x, "xy": w * x * y}.items()],
        *[F.sum(weight(LEVEL_FADE) * v).alias(n) for n, v in {"lw": F.lit(1.0), "lx": x, "ly": y}.items()],
    ).first()
    slope = level = 0.0
    if sums["w"]:
        spread = sums["xx"] * sums["w"] - sums["x"] ** 2
        slope = (sums["xy"] * sums["w"] - sums["x"] * sums["y"]) / spread if spread > 1e-9 else 0.0
        level = (sums["ly"] - slope * sums["lx"]) / sums["lw"]
    # A single value: all revenue, weighted as the shares are.
    whole = totals.agg(F.sum(weight(SHARE_FADE) * F.col("revenue"))).first()[0]
    shares = monthly.groupBy("category").agg(
        F.try_divide(F.sum(weight(SHARE_FADE) * F.col("revenue")), F.lit(whole).cast("double")).alias("share"),
        F.count(F.lit(1)).alias("months"),
    )
    month = F.lit(last) + F.col("step")
    return shares.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).select(
        "category",
        F.format_string("%04d-%02d", F.floor(month / 12).cast("int"), month % 12 + 1).alias("year_month"),
        F.col("step").alias("months_ahead"),
        F.round(F.greatest(F.lit(0.0), F.coalesce("share", F.lit(0.0)) * F.exp(level + slope * F.col("step"))), 2).alias("forecast_revenue"),
        F.col("months").alias("history_months"),
    )
