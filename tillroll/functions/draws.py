"""Keyed random draws as Spark expressions.

A draw is a pure function of (seed, stream, key): the first 13 hex digits of
``md5("<seed>:<stream>:<key>")`` read as an integer ``h`` give
``u = (h + 0.5) / 2**52``, strictly inside (0, 1). Rows therefore come out
the same under any partitioning, row order or table size, and any engine
with md5 can reproduce them. Every random column uses its own stream name;
two columns sharing a stream would be correlated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**52)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digest(seed: int, stream: str, key: Column | str) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(stream), _col(key).cast("string")))


def _uniform_from(digest: Column, start: int) -> Column:
    digits = F.substring(digest, start, 13)
    # Hex digits always convert; the fallback only tells the optimizer the
    # draw is never null, so it adds no null checks that repeat the hashing.
    h = F.coalesce(F.conv(digits, 16, 10).cast("double"), F.lit(0.0))
    return (h + 0.5) / _SCALE


def keyed_uniform(seed: int, stream: str, key: Column | str) -> Column:
    """Uniform double in (0, 1) fixed by (seed, stream, key)."""
    return _uniform_from(_digest(seed, stream, key), 1)


def keyed_uniform_pair(seed: int, stream: str, key: Column | str) -> tuple[Column, Column]:
    """Two independent uniforms from one digest: hex digits 1-13 and 14-26.

    Used in one projection, Spark hashes once for both.
    """
    digest = _digest(seed, stream, key)
    return _uniform_from(digest, 1), _uniform_from(digest, 14)


def normal(seed: int, stream: str, key: Column | str, mean: float, sd: float) -> Column:
    """Gaussian draw by the Box-Muller transform of two keyed uniforms."""
    u1, u2 = keyed_uniform_pair(seed, stream, key)
    return F.lit(mean) + F.lit(sd) * F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def uniform_real(u: Column, low: float, high: float) -> Column:
    return F.lit(low) + u * F.lit(high - low)


def uniform_int(u: Column, low: int, high_exclusive: int) -> Column:
    """Integer in [low, high_exclusive)."""
    return (F.lit(low) + F.floor(u * F.lit(high_exclusive - low))).cast("long")


def round_half_up(x: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves up, the same way in any engine."""
    scale = 10.0**places
    return F.floor(x * scale + 0.5) / scale


def pick(u: Column, values: Sequence[str]) -> Column:
    """One of ``values``, each with equal probability."""
    index = (F.floor(u * len(values)) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def pareto_weight(u: Column, shape: float = 1.16) -> Column:
    """1 plus a Pareto(shape) draw: ``u ** (-1 / shape)``, at least 1."""
    return F.pow(u, F.lit(-1.0 / shape))


def clip_truncate(x: Column, low: int, high: int) -> Column:
    """Clamp to [low, high], then drop the fraction."""
    return F.floor(F.least(F.greatest(x, F.lit(low)), F.lit(high))).cast("long")
