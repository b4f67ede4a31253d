"""Approximate answers in bounded memory: distinct counts, quantiles and heavy hitters.

Distinct counts and quantiles use Spark's own mergeable sketches
(HyperLogLog++ and Greenwald-Khanna summaries), which combine per task before
anything is shuffled. Heavy hitters use a weighted Misra-Gries summary: each
task folds its rows into at most ``k`` counters, summaries merge in a
shallow tree, and the surviving candidates (at most ``k``, so a bounded
broadcast) are summed exactly in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "key long, weight double"
# Summaries per merge task in the tree of merges.
_FAN_IN = 64


def _fold(keys: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Misra-Gries reduction of (key, weight) pairs to at most ``k`` counters.

    Weights of equal keys are added; when more than ``k`` keys remain, the
    (k+1)-th largest weight is subtracted from the ``k`` largest ones, which
    stay even at zero (ties: the smaller key). Each counter then undercounts
    its key by at most total weight / (k + 1).
    """
    if len(keys) == 0:
        return keys, weights
    uniq, inverse = np.unique(keys, return_inverse=True)
    sums = np.bincount(inverse, weights=weights)
    if len(uniq) > k:
        order = np.argsort(-sums, kind="stable")
        keep = np.sort(order[:k])
        uniq, sums = uniq[keep], np.maximum(sums[keep] - sums[order[k]], 0)
    return uniq, sums


def _summarise(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = np.empty(0, dtype=np.int64)
        weights = np.empty(0, dtype=np.float64)
        for pdf in batches:
            keys = np.concatenate([keys, pdf["key"].to_numpy(dtype=np.int64)])
            weights = np.concatenate([weights, pdf["weight"].fillna(0.0).to_numpy(dtype=np.float64)])
            keys, weights = _fold(keys, weights, k)
        yield pd.DataFrame({"key": keys, "weight": weights})

    return run


def heavy_hitter_candidates(df: DataFrame, key: str, weight: str, k: int) -> DataFrame:
    """Keys whose weight may exceed total / (k + 1), at most ``k`` of them.

    Every key with a total weight above total / (k + 1) is among them.
    Memory per task is O(k + batch size) whatever the data size.
    """
    summary = df.select(F.col(key).cast("long").alias("key"), F.col(weight).cast("double").alias("weight"))
    summary = summary.mapInPandas(_summarise(k), _SUMMARY_SCHEMA)
    # Levels follow from a setting: counting the summaries would run the query that makes them.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    while parts > 1:
        parts = max(1, -(-parts // _FAN_IN))
        summary = summary.repartition(parts).mapInPandas(_summarise(k), _SUMMARY_SCHEMA)
    return summary.select(F.col("key").alias(key))


def approx_distinct_per_group(df: DataFrame, group: list, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct ``value`` count per group."""
    return df.groupBy(*group).agg(F.approx_count_distinct(value, rsd).alias("estimate"))


def approx_quantiles(df: DataFrame, value: str, quantiles: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row per quantile with a value from ``df`` whose rank is within 1/accuracy of it.

    No rows when ``value`` has no non-null entries.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    row = df.agg(F.percentile_approx(value, qs, accuracy).alias("_values"))
    return (
        row.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("_values").alias("value"))).alias("z"))
        .select(F.col("z.quantile").alias("quantile"), F.col("z.value").alias("value"))
        .filter(F.col("value").isNotNull())
    )
