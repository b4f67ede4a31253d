"""Top-n cuts and positions in a global order, without funnelling rows into one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import shared_dir


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """First ``n`` rows in ``order``; planned as a per-task top-n plus a final merge."""
    if n < 0:
        raise ValueError("n must not be negative")
    return df.orderBy(*order).limit(n)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank"
) -> DataFrame:
    """First ``n`` rows of every group in ``order``, with their 1-based ``rank``.

    ``row_number() <= n`` lets Spark cut every group to ``n`` rows inside each
    task before the shuffle, so a large group reaches its final task as at most
    ``n`` rows per upstream task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def previous_in_order(value: str, order: Sequence[Column], partition: Sequence[str] = ()) -> Column:
    """The value of the preceding row in ``order`` (within ``partition``); null on the first row."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.lag(value, 1).over(w)


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    total: str = "running_total",
    position: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add the inclusive running sum of ``value`` and the 1-based position in ``order``.

    ``order`` must be total (ties broken by a key) for the result to be
    fixed. Rows are range-partitioned on the order and sorted in each task;
    each task sums its own range, the per-range sums (one row per range) are
    turned into offsets, and every row adds its range's offset. Ranged rows
    are checkpointed so the offsets and the rows come from one partitioning.
    ``value`` must be an integral column; sums are exact.
    """
    return ranked_with_totals(df, order, value, total, position, partitions)[0]


def ranked_with_totals(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    total: str = "running_total",
    position: str = "position",
    partitions: int | None = None,
) -> tuple[DataFrame, int, int]:
    """:func:`running_totals` plus the grand total of ``value`` and the row count.

    The two numbers come from the one-row-per-range table, not from another
    pass over the rows. The per-range running sum is an Arrow-batched pandas
    step over rows Spark has already range-partitioned and sorted: a window
    function would first shuffle every row again by range number.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    out_schema = T.StructType(
        list(df.schema.fields)
        + [
            T.StructField("_range", T.IntegerType()),
            T.StructField("_local_total", T.LongType()),
            T.StructField("_local_pos", T.LongType()),
        ]
    )

    def local_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        carry_total, carry_pos = 0, 0
        for pdf in batches:
            sums = pdf[value].fillna(0).astype("int64").cumsum() + carry_total
            pos = pd.Series(range(carry_pos + 1, carry_pos + len(pdf) + 1), index=pdf.index)
            if len(pdf):
                carry_total, carry_pos = int(sums.iloc[-1]), int(pos.iloc[-1])
            yield pdf.assign(_range=part, _local_total=sums, _local_pos=pos)

    local = ranged.mapInPandas(local_sums, out_schema).checkpoint(eager=True)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: its size is bounded by the partition count.
    per_range = (
        local.groupBy("_range")
        .agg(F.max("_local_total").alias("_range_total"), F.max("_local_pos").alias("_range_rows"))
        .checkpoint(eager=True)
    )
    sums = per_range.agg(
        F.coalesce(F.sum("_range_total"), F.lit(0)).alias("t"),
        F.coalesce(F.sum("_range_rows"), F.lit(0)).alias("n"),
    ).first()
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_total_offset"),
        F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_pos_offset"),
    )
    ranked = (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(total, (F.col("_total_offset") + F.col("_local_total")).cast("long"))
        .withColumn(position, (F.col("_pos_offset") + F.col("_local_pos")).cast("long"))
        .drop("_range", "_local_total", "_local_pos", "_total_offset", "_pos_offset")
    )
    return ranked, int(sums["t"]), int(sums["n"])
