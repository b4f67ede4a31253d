"""Connected components of a graph of any size, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node: (node long, component long).

    ``edges`` has long columns a and b in any order; loops and repeats do no
    harm, and an edge with a null end is left out. Nodes without edges are not
    listed, so an empty graph gives no rows.

    Each round hangs the larger neighbours of every node on its smallest one,
    then does the same among the smaller ones, until every component is a star
    around its smallest node; the number of rounds grows with the logarithm of
    the longest path. Each round's edges are written to the shared folder, so a
    lost executor costs a part of one round. A node with very many edges is
    joined to its one minimum, which Spark splits over tasks.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, turn = None, 0
    while True:
        # The table holds (larger, smaller) pairs; equal sums mean that nothing moved.
        pairs.write.parquet(f"{folder}/{turn}")
        pairs = spark.read.parquet(f"{folder}/{turn}")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct()
            )
        before, turn = now, turn + 1
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Every node's larger neighbours hang on the smallest node around it.
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        # Every node and its smaller neighbours hang on the smallest of these.
        small = large.join(least, "a")
        pairs = small.select("b", "m").union(least.select("a", "m")).toDF("a", "b").filter("a <> b").distinct()
