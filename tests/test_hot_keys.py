"""Keys that very many rows share, and missing ones, are not left to a single task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from safeward.operators import joins


@pytest.fixture
def shuffled(spark):
    """Joins of small test rows, made as those of large tables: shuffled, skew split early."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _largest_share(df) -> float:
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot", [None, 5])
def test_no_task_joins_all_rows_of_a_frequent_key(shuffled, hot):
    rows = shuffled.range(0, 200_000, 1, 16).select(
        "id", F.when(F.col("id") % 2 == 0, F.lit(hot)).otherwise(F.col("id")).cast("long").alias("k"))
    others = joins.grouped_apart(rows.filter("k is not null"), ["k"], F.count("*").alias("n"))
    joined = joins.spread_join(rows, others, "k")
    assert _largest_share(joined.select("id", "n")) < 0.3
    wrong = joined.filter(~F.col("n").eqNullSafe(
        F.when(F.col("id") % 2 == 0, F.lit(None if hot is None else 100_001)).when(
            F.col("id") == (hot or -1), 100_001).otherwise(1)))
    assert joined.count() == 200_000 and wrong.count() == 0


def test_semi_and_anti_joins_divide_the_rows(spark):
    rows = spark.createDataFrame([(1, 7), (2, None), (3, 8), (4, 7)], "id long, k long")
    some = spark.createDataFrame([(7,)], "k long")
    assert [r.id for r in joins.spread_join(rows, some, "k", "left_semi").orderBy("id").collect()] == [1, 4]
    rest = joins.spread_join(rows, some, "k", "left_anti")
    assert set(rest.columns) == {"id", "k"}
    assert [r.id for r in rest.orderBy("id").collect()] == [2, 3]
