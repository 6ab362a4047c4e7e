"""Reproducible stratified sampling.

Each row draws a uniform number from a 64-bit hash of its key and the seed,
so the sample depends only on the data and the seed, never on partitioning
or task order, and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) determined by ``key`` and ``seed``."""
    return F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit(_MANTISSA)) / F.lit(float(1 << 53))


def stratified_sample(df: DataFrame, key: str, stratum: str, rates: Mapping[str, float],
                      default_rate: float, seed: int) -> DataFrame:
    """Keep each row independently with its stratum's rate (``default_rate`` otherwise)."""
    rate = F.lit(default_rate)
    for value, p in rates.items():
        rate = F.when(F.col(stratum) == value, F.lit(p)).otherwise(rate)
    return df.filter(uniform(F.col(key), seed) < rate)
