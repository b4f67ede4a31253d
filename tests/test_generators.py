"""Generated tables: sizes, keys, ranges, distributions and reproducibility."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.draws import keyed_uniform
from tillroll.operators.sampling import weighted_draws
from tillroll.plans import generate
from tillroll.sources.parquet import read_shop_table


@pytest.fixture(scope="module")
def vocab(spark, sf001):
    return read_shop_table(spark, sf001, "vocab")


def test_keyed_uniform_vectors(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    got = [r[0] for r in df.select(keyed_uniform(42, "x", "k")).collect()]
    assert got == pytest.approx([0.8875963192842319, 0.3569443400743829, 0.6404532054921416], abs=1e-15)


def test_keyed_uniform_ignores_partitioning(spark):
    df = spark.range(1, 5001).select(F.col("id").alias("k"))
    a = df.repartition(1).select("k", keyed_uniform(42, "s", "k").alias("u"))
    b = df.repartition(7).select("k", keyed_uniform(42, "s", "k").alias("u"))
    assert a.exceptAll(b).count() == 0


def test_customers(spark, vocab):
    n = 20_000
    df = generate.generate_customers(spark, n, vocab).cache()
    assert df.schema == schemas.CUSTOMERS or [f.name for f in df.schema] == schemas.CUSTOMERS.fieldNames()
    stats = df.agg(
        F.count("*").alias("n"),
        F.countDistinct("customer_id").alias("ids"),
        F.min("customer_id").alias("lo"),
        F.max("customer_id").alias("hi"),
        F.avg("age").alias("mean_age"),
        F.avg((F.col("age") == 18).cast("double")).alias("share_18"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.sum(schemas.null_cells(schemas.CUSTOMERS)).alias("nulls"),
        F.min("registration_date").alias("first_reg"),
        F.max("registration_date").alias("last_reg"),
        F.sum((F.hour("registration_date") + F.minute("registration_date") > 0).cast("int")).alias("not_midnight"),
    ).first()
    assert (stats["n"], stats["ids"], stats["lo"], stats["hi"]) == (n, n, 1, n)
    assert stats["nulls"] == 0 and stats["not_midnight"] == 0
    assert 34.4 < stats["mean_age"] < 35.0 and 0.045 < stats["share_18"] < 0.065
    assert stats["min_age"] >= 18 and stats["max_age"] <= 90
    assert str(stats["first_reg"]) >= "2021-01-01" and str(stats["last_reg"]) < "2026-01-01"
    bad_mail = df.filter(
        F.split("email", "@").getItem(0) != F.lower(F.regexp_replace("name", " ", "."))
    ).count()
    assert bad_mail == 0
    years = {r[0]: r[1] / n for r in df.groupBy(F.year("registration_date")).count().collect()}
    assert all(0.18 < share < 0.22 for share in years.values())


def test_products(spark, vocab):
    m = 10_000
    df = generate.generate_products(spark, m, vocab).cache()
    stats = df.agg(
        F.count("*").alias("n"),
        F.avg("price").alias("price"),
        F.avg("stock").alias("stock"),
        F.avg("rating").alias("rating"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("stock").alias("min_stock"),
        F.max("stock").alias("max_stock"),
        F.sum(schemas.null_cells(schemas.PRODUCTS)).alias("nulls"),
    ).first()
    assert stats["n"] == m and stats["nulls"] == 0
    assert abs(stats["price"] - 602.5) < 10 and abs(stats["stock"] - 1000) < 20
    assert abs(stats["rating"] - 3.0) < 0.03
    assert stats["min_price"] >= 5 and stats["max_price"] <= 1200
    assert stats["min_stock"] >= 0 and stats["max_stock"] <= 2000
    shares = {r[0]: r[1] / m for r in df.groupBy("category").count().collect()}
    assert set(shares) == set(schemas.CATEGORIES)
    assert all(abs(s - 0.125) < 0.01 for s in shares.values())
    suffix = df.filter(
        F.element_at(F.split("product_name", " "), -1) != F.split("category", " ").getItem(0)
    ).count()
    assert suffix == 0


def test_orders(spark, vocab):
    customers = generate.generate_customers(spark, 2_000, vocab)
    products = generate.generate_products(spark, 300, vocab)
    k = 30_000
    orders = generate.generate_orders(spark, k, customers, products).cache()
    joined = orders.join(customers.select("customer_id", "registration_date"), "customer_id")
    stats = joined.agg(
        F.count("*").alias("n"),
        F.countDistinct("order_id").alias("ids"),
        F.sum((F.col("order_date") < F.col("registration_date")).cast("int")).alias("early"),
        F.sum((F.col("order_date") >= F.lit("2026-01-01").cast("timestamp_ntz")).cast("int")).alias("late"),
        F.min("quantity").alias("qmin"),
        F.max("quantity").alias("qmax"),
    ).first()
    assert (stats["n"], stats["ids"], stats["early"], stats["late"]) == (k, k, 0, 0)
    assert (stats["qmin"], stats["qmax"]) == (1, 5)
    assert orders.join(products, "product_id", "left_anti").count() == 0
    counts = sorted((r[1] for r in orders.groupBy("customer_id").count().collect()), reverse=True)
    busiest_fifth = sum(counts[: len(counts) // 5 + 1])
    assert busiest_fifth / k > 0.55


def test_orders_reproduce_under_other_partitioning(spark, vocab):
    customers = generate.generate_customers(spark, 500, vocab)
    products = generate.generate_products(spark, 50, vocab)
    a = generate.generate_orders(spark, 3_000, customers, products)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate.generate_orders(spark, 3_000, customers.repartition(5), products.repartition(2))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    c = generate.generate_orders(spark, 3_000, customers, products, seed=7)
    assert a.exceptAll(c).count() > 2_000


def test_zero_orders_keep_schema(spark, vocab):
    customers = generate.generate_customers(spark, 10, vocab)
    products = generate.generate_products(spark, 10, vocab)
    empty = generate.generate_orders(spark, 0, customers, products)
    assert empty.count() == 0 and empty.columns == schemas.ORDERS.fieldNames()


def test_weighted_draws_follow_weights(spark):
    # Key 1 holds half of all weight; keys of weight 0 are never drawn.
    keys = spark.createDataFrame(
        [(1, 5000), (2, 0)] + [(k, 1) for k in range(3, 5003)], "k long, w long"
    )
    draws = spark.range(1, 40_001).select(F.col("id").alias("d"), keyed_uniform(3, "d", "id").alias("u"))
    got = weighted_draws(keys, "k", "w", draws, "u")
    counts = {r[0]: r[1] for r in got.groupBy("k").count().collect()}
    assert sum(counts.values()) == 40_000
    assert 2 not in counts
    assert abs(counts[1] - 20_000) < 6 * (20_000**0.5)


def test_dataset_round_trip(spark, scratch, vocab):
    target = f"{scratch}/dataset"
    got = {r["table_name"]: r.asDict() for r in generate.generate_dataset(spark, target, 300, 40, 2_500, vocab).collect()}
    assert {t: got[t]["row_count"] for t in got} == {"customers": 300, "products": 40, "orders": 2_500}
    assert all(got[t]["null_cells"] == 0 and got[t]["bad_references"] == 0 for t in got)
    assert got["orders"]["early_orders"] == 0
    assert os.path.isdir(f"{target}/orders.parquet")
    again = generate.generate_dataset(spark, target, 300, 40, 2_500, vocab)
    assert again.count() == 3


def test_exact_order_counts_for_awkward_sizes(spark, vocab):
    customers = generate.generate_customers(spark, 1_000, vocab)
    products = generate.generate_products(spark, 100, vocab)
    for k in (1, 12_345):
        orders = generate.generate_orders(spark, k, customers, products)
        stats = orders.agg(F.count("*").alias("n"), F.min("order_id").alias("lo"), F.max("order_id").alias("hi")).first()
        assert (stats["n"], stats["lo"], stats["hi"]) == (k, 1, k)


def test_customers_reproduce_under_other_partitioning(spark, vocab):
    a = generate.generate_customers(spark, 3_000, vocab, seed=9)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate.generate_customers(spark, 3_000, vocab.repartition(4), seed=9)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    c = generate.generate_customers(spark, 3_000, vocab, seed=10)
    assert a.exceptAll(c).count() > 2_500
