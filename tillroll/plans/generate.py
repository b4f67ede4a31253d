"""Synthetic shop data generated as distributed Spark jobs.

Customers, products and orders are built from ``spark.range`` with keyed
draws (:mod:`tillroll.functions.draws`), so every value depends only on the
seed, the column's stream name and the row key: the same seed gives the same
rows under any partitioning, and no step holds a table in one place.

Orders pick customers and products with probability proportional to a
heavy-tailed weight. The picks are an equi-join on ticket buckets
(:mod:`tillroll.operators.sampling`), which keeps the load even however
popular the hottest keys are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.calendar import midnight, seconds_between
from tillroll.functions.draws import (
    clip_truncate,
    keyed_uniform,
    keyed_uniform_pair,
    normal,
    pareto_weight,
    pick,
    round_half_up,
    uniform_int,
    uniform_real,
)
from tillroll.operators.sampling import weighted_draws
from tillroll.sources.parquet import MAX_ROWS_PER_FILE, read_table, write_table

DEFAULT_SEED = 42
# Integer weights are this many times 1 + Pareto(1.16), floored, so sums are exact.
WEIGHT_SCALE = 1000
PARETO_SHAPE = 1.16
DAYS_IN_RANGE = 1826  # 2021-01-01 up to, not including, 2026-01-01


def _keys(spark: SparkSession, n: int, name: str) -> DataFrame:
    return spark.range(1, n + 1).select(F.col("id").cast("long").alias(name))


def _numbered_words(vocab: DataFrame, list_name: str, out: str) -> DataFrame:
    """Words of one vocab list numbered 0.. in word_id order."""
    # A vocab list is a fixed word list of at most a few thousand words.
    words = vocab.filter(F.col("list") == list_name)
    return words.select(
        (F.row_number().over(Window.orderBy("word_id")) - 1).cast("long").alias(f"{out}_idx"),
        F.col("word").alias(out),
    )


def _list_sizes(vocab: DataFrame) -> dict[str, int]:
    # One row per vocab list.
    return {r["list"]: int(r["n"]) for r in vocab.groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect()}


def _word_index(sizes: dict, list_name: str, u) -> object:
    size = sizes.get(list_name, 0)
    if size == 0:
        raise ValueError(f"vocab has no words in list {list_name}")
    return uniform_int(u, 0, size)


def _with_words(df: DataFrame, vocab: DataFrame, sizes: dict, picks: list) -> DataFrame:
    """Join in one word per (list, output column, uniform) of ``picks``."""
    df = df.select("*", *[_word_index(sizes, lst, u).alias(f"{out}_idx") for lst, out, u in picks])
    for list_name, out, _ in picks:
        df = df.join(_numbered_words(vocab, list_name, out), f"{out}_idx").drop(f"{out}_idx")
    return df


def generate_customers(spark: SparkSession, n: int, vocab: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` customers with ids 1..n, names, e-mail addresses, ages, places and registration days."""
    sizes = _list_sizes(vocab)
    u_first, u_last = keyed_uniform_pair(seed, "customers:name", "customer_id")
    u_domain, u_day = keyed_uniform_pair(seed, "customers:mail_day", "customer_id")
    u_city, u_country = keyed_uniform_pair(seed, "customers:place", "customer_id")
    df = _with_words(
        _keys(spark, n, "customer_id").select(
            "customer_id", uniform_int(u_day, 0, DAYS_IN_RANGE).alias("_day")
        ),
        vocab,
        sizes,
        [
            ("first_name", "first", u_first),
            ("last_name", "last", u_last),
            ("mail_domain", "domain", u_domain),
            ("city", "city", u_city),
            ("country", "country", u_country),
        ],
    )
    age = clip_truncate(normal(seed, "customers:age", "customer_id", 35.0, 10.0), 18, 90)
    registration = F.date_add(F.lit(schemas.DATA_START).cast("date"), F.col("_day").cast("int")).cast(
        "timestamp_ntz"
    )
    return df.select(
        "customer_id",
        F.concat_ws(" ", "first", "last").alias("name"),
        F.concat(F.lower("first"), F.lit("."), F.lower("last"), F.lit("@"), F.col("domain")).alias("email"),
        age.alias("age"),
        "city",
        "country",
        registration.alias("registration_date"),
    ).transform(lambda d: schemas.conform(d, schemas.CUSTOMERS))


def generate_products(spark: SparkSession, m: int, vocab: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``m`` products with ids 1..m, names, categories, prices, stock levels and ratings."""
    sizes = _list_sizes(vocab)
    u_word, u_category = keyed_uniform_pair(seed, "products:word_category", "product_id")
    u_price, u_stock = keyed_uniform_pair(seed, "products:price_stock", "product_id")
    u_rating = keyed_uniform(seed, "products:rating", "product_id")
    df = _with_words(
        _keys(spark, m, "product_id").select(
            "product_id",
            u_category.alias("_u_category"),
            u_price.alias("_u_price"),
            u_stock.alias("_u_stock"),
            u_rating.alias("_u_rating"),
        ),
        vocab,
        sizes,
        [("product_word", "word", u_word)],
    )
    category = pick(F.col("_u_category"), schemas.CATEGORIES)
    label = F.concat(F.upper(F.substring("word", 1, 1)), F.lower(F.substring("word", 2, 1 << 20)))
    return df.select(
        "product_id",
        F.concat_ws(" ", label, F.split(category, " ").getItem(0)).alias("product_name"),
        category.alias("category"),
        round_half_up(uniform_real(F.col("_u_price"), 5.0, 1200.0), 2).alias("price"),
        uniform_int(F.col("_u_stock"), 0, 2001).alias("stock"),
        round_half_up(uniform_real(F.col("_u_rating"), 1.0, 5.0), 1).alias("rating"),
    ).transform(lambda d: schemas.conform(d, schemas.PRODUCTS))


def popularity_weights(keys: DataFrame, key: str, seed: int, stream: str) -> DataFrame:
    """Every distinct key with an integer heavy-tailed weight, WEIGHT_SCALE x (1 + Pareto)."""
    weight = F.floor(
        F.lit(WEIGHT_SCALE) * pareto_weight(keyed_uniform(seed, stream, key), PARETO_SHAPE)
    ).cast("long")
    return keys.withColumn("weight", weight)


def generate_orders(
    spark: SparkSession,
    k: int,
    customers: DataFrame,
    products: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """``k`` orders with Pareto-popular customers and products, dated after registration.

    ``customers`` needs customer_id and registration_date, ``products``
    needs product_id; repeated keys count once.
    """
    buyers = popularity_weights(
        customers.select("customer_id", "registration_date").dropDuplicates(["customer_id"]),
        "customer_id",
        seed,
        "orders:customer_weight",
    )
    items = popularity_weights(
        products.select("product_id").distinct(), "product_id", seed, "orders:product_weight"
    )
    u_customer, u_product = keyed_uniform_pair(seed, "orders:keys", "order_id")
    orders = _keys(spark, k, "order_id").select(
        "order_id", u_customer.alias("_u_customer"), u_product.alias("_u_product")
    )
    with_customer = weighted_draws(
        buyers, "customer_id", "weight", orders, "_u_customer", carry=["registration_date"]
    )
    with_both = weighted_draws(items, "product_id", "weight", with_customer, "_u_product")
    span = seconds_between("registration_date", midnight(schemas.DATA_END))
    u_quantity, u_time = keyed_uniform_pair(seed, "orders:values", "order_id")
    offset = F.when(span > 0, F.floor(u_time * span)).otherwise(F.lit(0))
    return with_both.select(
        "order_id",
        "customer_id",
        "product_id",
        uniform_int(u_quantity, 1, 6).alias("quantity"),
        F.timestamp_add("SECOND", offset.cast("long"), F.col("registration_date")).alias("order_date"),
    ).transform(lambda d: schemas.conform(d, schemas.ORDERS))


def generate_dataset(
    spark: SparkSession,
    folder: str,
    n_customers: int,
    n_products: int,
    n_orders: int,
    vocab: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate customers, products and orders from one seed and store them under ``folder``.

    Earlier output in ``folder`` is replaced; orders go into files of at most
    1,000,000 rows. Returns one row per stored table, measured on the table
    read back: row count, null cells, orders with a dangling key and orders
    dated before registration or at or after the end of the range.
    """
    customers = generate_customers(spark, n_customers, vocab, seed)
    products = generate_products(spark, n_products, vocab, seed)
    paths = {name: f"{folder.rstrip('/')}/{name}.parquet" for name in ("customers", "products", "orders")}
    stored_customers = read_table(spark, write_table(customers, paths["customers"]), schemas.CUSTOMERS)
    stored_products = read_table(spark, write_table(products, paths["products"]), schemas.PRODUCTS)
    orders = generate_orders(spark, n_orders, stored_customers, stored_products, seed)
    stored_orders = read_table(spark, write_table(orders, paths["orders"], max_rows=MAX_ROWS_PER_FILE), schemas.ORDERS)
    return dataset_checks(stored_customers, stored_products, stored_orders)


def dataset_checks(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Row count, null cells, dangling keys and out-of-range dates per table."""

    def plain(df: DataFrame, name: str, schema) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(schemas.null_cells(schema)), F.lit(0)).cast("long").alias("null_cells"),
        ).select(F.lit(name).alias("table_name"), "*", F.lit(0).cast("long").alias("bad_references"), F.lit(0).cast("long").alias("early_orders"))

    known_customers = customers.select("customer_id", "registration_date").dropDuplicates(["customer_id"])
    known_products = products.select("product_id").distinct().withColumn("_known_product", F.lit(True))
    checked = orders.join(known_customers, "customer_id", "left").join(known_products, "product_id", "left")
    dangling = F.col("registration_date").isNull() | F.col("_known_product").isNull()
    early = (F.col("order_date") < F.col("registration_date")) | (
        F.col("order_date") >= midnight(schemas.DATA_END)
    )
    order_row = checked.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(schemas.null_cells(schemas.ORDERS)), F.lit(0)).cast("long").alias("null_cells"),
        F.count(F.when(dangling, 1)).cast("long").alias("bad_references"),
        F.count(F.when(early, 1)).cast("long").alias("early_orders"),
    ).select(F.lit("orders").alias("table_name"), "*")
    parts = [
        plain(customers, "customers", schemas.CUSTOMERS),
        plain(products, "products", schemas.PRODUCTS),
        order_row,
    ]
    return reduce(DataFrame.unionByName, parts)
