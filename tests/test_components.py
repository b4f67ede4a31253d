"""Connected components of long and of very wide graphs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators.components import connected_components


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1001, 3000).select(F.lit(1000).cast("long").alias("a"), F.col("id").alias("b"))
    got = connected_components(chain.union(star)).groupBy("component").count().collect()
    assert {tuple(row) for row in got} == {(1, 300), (1000, 2000)}
