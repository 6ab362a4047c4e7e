"""Join helpers that keep lookups unique and hot keys apart.

* A lookup (``UPDATE ... FROM`` in SQL terms) must never multiply rows, so the
  lookup side is first reduced to one row per key.
* Whether a side is broadcast is left to Spark, which goes by measured sizes.
* Rows that cannot match, and those with a key that very many rows share, are
  spread over salted keys. Hash-partitioning them as they are would send every
  one of them to the same task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of one hot key are spread over.
SALTS = 64


def grouped_apart(df: DataFrame, keys: Sequence[str], *values: Column) -> DataFrame:
    """``df.groupBy(keys).agg(values)``, laid out so that a join on ``keys`` can split hot ones.

    Spark joins an aggregate where it lies when it is partitioned by the join keys,
    and then the other side's rows of a hot key all meet it in one task. Grouping by
    a value computed from the keys as well leaves the groups as they are, but makes the join
    shuffle this small side once more; adaptive execution can then split both.
    """
    apart = F.pmod(F.xxhash64(*keys), F.lit(1))  # always 0, but computed, so that it is kept as a key
    return df.groupBy(*keys, apart.alias("_apart")).agg(*values).drop("_apart")


def spread_join(df: DataFrame, other: DataFrame, key: str, how: str = "left") -> DataFrame:
    """``df.join(other, key, how)`` for a ``left``, ``left_semi`` or ``left_anti`` join.

    Rows without a key match nothing, yet a plain join would send all of them to one
    task; here they are dealt over ``SALTS`` parts by the first column of ``df``.
    Rows with a key get part 0. The part is a second join key, so ``other`` is
    shuffled for the join even if it was grouped by ``key``, and adaptive execution
    can split a key that very many rows share.
    """
    salt = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(df.columns[0]), F.lit(SALTS)))
    zero = F.pmod(F.xxhash64(key), F.lit(1))  # computed, so that it is kept as a join key
    return (
        df.withColumn("_part", F.coalesce(salt, zero))
        .join(other.withColumn("_part", zero), [key, "_part"], how).drop("_part")
    )


def unique_lookup(dim: DataFrame, key: Column, value: str, key_name: str = "_lookup_key",
                  value_name: str = "_lookup_value") -> DataFrame:
    """One row per non-NULL lookup key, carrying the smallest ``value``.

    Ties between several dimension rows with the same key are resolved to the
    lowest id, so the lookup is deterministic.
    """
    named = dim.select(key.alias(key_name), F.col(value).alias(value_name))
    return grouped_apart(named.filter(F.col(key_name).isNotNull()), [key_name],
                         F.min(value_name).alias(value_name))


def fill_from_lookup(df: DataFrame, target: str, needs: Column, probe_key: Column,
                     lookup: DataFrame, key_name: str = "_lookup_key",
                     value_name: str = "_lookup_value",
                     hot_keys: Sequence[object] = (), split: bool = False) -> DataFrame:
    """Fill ``target`` from ``lookup`` on rows where ``needs`` holds.

    Rows without a probe key and those whose key is in ``hot_keys`` (values many
    rows are known to share) are dealt over ``SALTS`` salted keys by the first
    column of ``df``, its id; the lookup rows of hot keys are repeated for each
    salt. An existing ``target`` is never overwritten.

    With ``split``, rows that have nothing to look up stay where they are, however
    large the lookup is. ``df`` is then read twice, which suits rows that come
    straight from a stored table.
    """
    cols = df.columns
    if split:
        looked_up = F.coalesce(needs & probe_key.isNotNull(), F.lit(False))
        return df.filter(~looked_up).unionByName(fill_from_lookup(
            df.filter(looked_up), target, needs, probe_key, lookup, key_name, value_name, hot_keys))
    is_hot = F.col(key_name).isin(*hot_keys) if hot_keys else F.lit(False)
    part = F.pmod(F.xxhash64(cols[0]), F.lit(SALTS)).cast("int")
    probed = df.withColumn(key_name, F.when(needs, probe_key)).withColumn(
        "_salt", F.when(F.col(key_name).isNull() | is_hot, part).otherwise(0))
    salted = lookup.withColumn("_salt", F.explode(
        F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))))
    return (
        probed.join(salted, [key_name, "_salt"], "left")
        .withColumn(target, F.coalesce(F.col(target), F.col(value_name)))
        .select(*cols)
    )


def flag_missing_parent(df: DataFrame, key: str, parent_keys: DataFrame, out: str,
                        parent_key: str | None = None) -> DataFrame:
    """Add boolean ``out``: true when ``key`` is NULL or names no parent row.

    ``parent_keys`` is reduced to distinct keys first, so the join never
    multiplies rows. Rows with a NULL key are flagged without entering the join.
    """
    pk = parent_key or key
    parents = grouped_apart(parent_keys.select(F.col(pk).alias(key)).filter(F.col(key).isNotNull()),
                            [key], F.lit(True).alias("_parent_found"))
    cols = df.columns
    with_key = df.filter(F.col(key).isNotNull())
    without = df.filter(F.col(key).isNull()).withColumn(out, F.lit(True))
    joined = (
        with_key.join(parents, key, "left")
        .withColumn(out, F.col("_parent_found").isNull())
        .select(*cols, out)
    )
    return joined.unionByName(without.select(*cols, out))
