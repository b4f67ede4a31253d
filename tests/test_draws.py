"""Statistical properties of keyed draws, Pareto weights and weighted samples."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions.draws import keyed_uniform, pareto_weight
from tillroll.plans import generate
from tillroll.sources.parquet import read_shop_table


def test_uniform_deciles_and_stream_independence(spark):
    keys = spark.range(1, 20_001).select(F.col("id").alias("k"))
    draws = keys.select(keyed_uniform(42, "a", "k").alias("a"), keyed_uniform(42, "b", "k").alias("b")).cache()
    deciles = {r[0]: r[1] for r in draws.groupBy(F.floor(F.col("a") * 10)).count().collect()}
    assert set(deciles) == set(range(10))
    assert all(abs(n / 20_000 - 0.1) <= 0.015 for n in deciles.values())
    assert abs(draws.stat.corr("a", "b")) < 0.03
    assert draws.filter((F.col("a") <= 0) | (F.col("a") >= 1)).count() == 0


def test_pareto_weights_shape(spark):
    weights = spark.range(1, 100_001).select(
        pareto_weight(keyed_uniform(42, "pareto", "id"), generate.PARETO_SHAPE).alias("w")
    )
    median = weights.approxQuantile("w", [0.5], 0.0005)[0]
    above_ten = weights.filter(F.col("w") > 10).count() / 100_000
    assert abs(median - 1.818) <= 0.03 * 1.818
    assert abs(above_ten - 0.069) <= 0.005
    assert weights.agg(F.min("w")).first()[0] >= 1


def test_pareto_key_weights_sum_to_one(spark, sf001):
    got = jobs.pareto_key_weights(spark, sf001)
    total = got.agg(F.sum("probability")).first()[0]
    assert abs(total - 1) < 1e-9
    assert got.count() == read_shop_table(spark, sf001, "shoppers").count()


def test_weighted_sample_follows_row_shares(spark, sf001):
    purchases = read_shop_table(spark, sf001, "purchases")
    weights = {r[0]: r[1] for r in purchases.groupBy("customer_id").count().collect()}
    total = sum(weights.values())
    drawn = {r[0]: r[1] for r in jobs.weighted_key_sample(spark, sf001).groupBy("customer_id").count().collect()}
    assert sum(drawn.values()) == total
    assert set(drawn) <= set(weights)
    for customer, w in weights.items():
        expected = total * w / total
        assert abs(drawn.get(customer, 0) - expected) <= 6 * math.sqrt(expected) + 1


def test_zero_sized_dataset_keeps_schemas(spark, scratch, sf001):
    vocab = read_shop_table(spark, sf001, "vocab")
    got = {r["table_name"]: r["row_count"] for r in generate.generate_dataset(spark, f"{scratch}/zero", 0, 0, 0, vocab).collect()}
    assert got == {"customers": 0, "products": 0, "orders": 0}
