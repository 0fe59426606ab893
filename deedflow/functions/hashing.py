"""Keyed pseudo-random numbers that depend only on a key, never on partitioning.

``keyed_hash(tag, seed, key)`` is the integer value of the first 8 hex digits of the
MD5 digest of the UTF-8 text ``tag:seed:key``; ``keyed_uniform`` divides it by 2^32.
The tag keeps draws for different purposes independent even under one seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def keyed_hash(tag: str, seed: int | Column, key: Column) -> Column:
    """Unsigned 32-bit hash of ``tag:seed:key`` as a bigint."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat_ws(":", F.lit(tag), seed_col.cast("string"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_uniform(tag: str, seed: int | Column, key: Column) -> Column:
    """Uniform number in [0, 1) drawn from ``keyed_hash``."""
    return keyed_hash(tag, seed, key) / F.lit(TWO_POW_32)


def poisson_draws(u: Column, mean: float = 1.0, max_k: int = 30) -> Column:
    """Inverse Poisson CDF: smallest k >= 0 with u < P(K <= k).

    The CDF thresholds are literals, so the expression stays in generated code. At
    mean 1, P(K > 30) is below 1e-33, far under the 2^-32 resolution of ``u``.
    """
    thresholds = []
    p = math.exp(-mean)
    cdf = p
    for k in range(max_k + 1):
        thresholds.append(cdf)
        p = p * mean / (k + 1)
        cdf += p
    expr = None
    for k, t in enumerate(thresholds):
        expr = F.when(u < F.lit(t), F.lit(k)) if expr is None else expr.when(u < F.lit(t), F.lit(k))
    return expr.otherwise(F.lit(max_k + 1))
