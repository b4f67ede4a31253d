"""Running totals and positions do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators.ordering import running_totals, top_n_per_group


def test_running_totals_match_a_sequential_sum(spark):
    df = spark.range(1, 2001).select(
        F.col("id").alias("k"), ((F.col("id") * 7919) % 13).alias("w")
    )
    expected, acc = {}, 0
    for k in range(1, 2001):
        acc += (k * 7919) % 13
        expected[k] = (acc, k)
    for parts in (1, 3, 7):
        got = running_totals(df.repartition(5), [F.col("k")], "w", partitions=parts).collect()
        assert {r["k"]: (r["running_total"], r["position"]) for r in got} == expected


def test_running_totals_descending_with_ties_broken(spark):
    df = spark.createDataFrame([(1, 5), (2, 9), (3, 5), (4, 1)], "k long, w long")
    got = running_totals(df, [F.col("w").desc(), F.col("k")], "w", partitions=3).orderBy("position")
    assert [(r["k"], r["running_total"], r["position"]) for r in got.collect()] == [
        (2, 9, 1),
        (1, 14, 2),
        (3, 19, 3),
        (4, 20, 4),
    ]


def test_top_n_per_group_ranks_within_groups(spark):
    df = spark.createDataFrame(
        [("a", 1, 5.0), ("a", 2, 7.0), ("a", 3, None), ("b", 4, 1.0)], "g string, k long, v double"
    )
    got = top_n_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("k")], 2)
    assert sorted((r["g"], r["rank"], r["k"]) for r in got.collect()) == [
        ("a", 1, 2),
        ("a", 2, 1),
        ("b", 1, 4),
    ]
