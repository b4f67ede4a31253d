"""Weighted draws with replacement and reproducible row samples.

Weighted draws map every draw to the key whose interval of the cumulative
weight holds the draw's ticket, which is a range lookup. Spark would plan a
range join as a nested loop, so it is turned into an equi-join instead:

1. Integer weights are turned into intervals ``[lo, hi)`` by an exact,
   distributed running sum (:func:`tillroll.operators.ordering.running_totals`).
2. The ticket space ``[0, W)`` is cut into buckets of equal width, about two
   per key, and every interval is listed once for each bucket it touches
   (about three rows per key in total; long intervals are listed in two
   steps so no task expands a hot key alone).
3. A ticket joins the intervals of its bucket on the bucket number and keeps
   the one with ``lo <= ticket < hi``.

Tickets are uniform, so buckets are evenly loaded however skewed the
weights are, and each ticket meets only the few intervals of its bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import ranked_with_totals
from tillroll.session import broadcast_limit

# Intervals touching more buckets than this are expanded in two steps.
_CHUNK = 4096


def key_intervals(
    keys: DataFrame, key: str, weight: str, carry: Sequence[str] = ()
) -> tuple[DataFrame, int, int]:
    """Keys in ``key`` order with their cumulative-weight interval ``[lo, hi)``.

    Returns the intervals, the total weight and the number of keys.
    ``weight`` must be a non-negative integer column; keys of weight 0 get an
    empty interval and are never drawn.
    """
    ranked, total, count = ranked_with_totals(
        keys.select(key, F.col(weight).cast("long").alias("_w"), *carry), [F.col(key)], "_w", total="hi"
    )
    intervals = ranked.select(key, *carry, (F.col("hi") - F.col("_w")).alias("lo"), "hi")
    return intervals, total, count


def _interval_buckets(intervals: DataFrame, width: int, partitions: int) -> DataFrame:
    live = intervals.filter(F.col("hi") > F.col("lo")).select(
        "*",
        F.floor(F.col("lo") / width).cast("long").alias("_first"),
        F.floor((F.col("hi") - 1) / width).cast("long").alias("_last"),
    )
    short = live.filter(F.col("_last") - F.col("_first") < _CHUNK).withColumn(
        "bucket", F.explode(F.sequence("_first", "_last"))
    )
    long_chunks = (
        live.filter(F.col("_last") - F.col("_first") >= _CHUNK)
        .withColumn("_chunk", F.explode(F.sequence("_first", "_last", F.lit(_CHUNK).cast("long"))))
        .repartition(partitions)
    )
    long = long_chunks.withColumn(
        "bucket",
        F.explode(F.sequence("_chunk", F.least(F.col("_chunk") + (_CHUNK - 1), F.col("_last")))),
    ).drop("_chunk")
    return short.unionByName(long).drop("_first", "_last")


def weighted_draws(
    keys: DataFrame,
    key: str,
    weight: str,
    draws: DataFrame,
    u: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Give every row of ``draws`` a ``key`` picked with probability weight / total.

    ``u`` is a uniform column of ``draws`` in (0, 1); the pick is the key
    whose interval holds ``floor(u * total)``. ``carry`` names key columns
    brought along with the pick. Draws against keys of total weight 0 give
    no rows.
    """
    spark = keys.sparkSession
    intervals, total, count = key_intervals(keys, key, weight, carry)
    if total == 0:
        kinds = {f.name: f.dataType for f in intervals.schema.fields}
        return draws.filter(F.lit(False)).select(
            "*", *[F.lit(None).cast(kinds[c]).alias(c) for c in (key, *carry)]
        )
    width = total // max(1, 2 * count) + 1
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = _interval_buckets(intervals, width, partitions)
    # Bucket rows are at most (total / width + 1) + 2 per key, about three per
    # key, so their size is known before the join; broadcast only under the
    # session's threshold.
    bound_rows = total // width + 1 + 2 * count
    bound_bytes = bound_rows * 8 * (4 + len(carry))
    limit = broadcast_limit(spark)
    if 0 <= bound_bytes <= limit:
        buckets = F.broadcast(buckets)
    tickets = draws.withColumn("_ticket", F.floor(F.col(u) * total).cast("long")).withColumn(
        "bucket", F.floor(F.col("_ticket") / width).cast("long")
    )
    return (
        tickets.join(buckets, "bucket")
        .filter((F.col("lo") <= F.col("_ticket")) & (F.col("_ticket") < F.col("hi")))
        .drop("bucket", "_ticket", "lo", "hi")
    )
