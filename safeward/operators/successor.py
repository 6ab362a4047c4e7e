"""Next greater id within groups, without putting a large owner's rows in one task.

Rows belong to an owner, such as a patient, and to several groups within it. For every
row and group the operator finds the smallest greater id. The rows are shuffled once, by
owner, and a ``lead`` over each group then works on them where they lie.

An owner with more than ``2**bucket_bits`` rows would be too much for one task, so its
ids are cut into fixed-width buckets and each bucket is placed by itself. No window
partition then holds more than ``2**bucket_bits`` rows.

The last row of a group in such a bucket needs the group's smallest id in its next
non-empty bucket. The first id of every group and bucket is aggregated (map-side
combined) and, with a ``lead`` over those few rows, becomes a *sentinel* row added to the
previous bucket. It belongs to that one group only, and its id is larger than every id
of the bucket it joins, so the same ``lead`` answers every row; nothing is joined back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default bucket width (ids per bucket) as a power of two.
BUCKET_BITS = 20

#: Rows per task, on average. So few are sorted in memory, however many there are in all.
TASK_ROWS = 1 << 17


def next_greater(rows: DataFrame, owner: str, groups: Mapping[str, Column], id_col: str = "id",
                 bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Add, for each entry of ``groups``, the smallest greater id of the same owner and group.

    An entry names the new column and gives the key that rows of one group share; all keys
    have one type. A row whose key is NULL is in no such group. The new column is NULL when
    no greater id exists. Owners are non-NULL. Rows with the same owner and id are copies,
    of which one is returned. ``rows`` are read several times, so they should be stored.
    """
    tasks = 1 + rows.count() // TASK_ROWS
    # At most one owner for every 2**bucket_bits rows, so this side is always small.
    large = (rows.groupBy(owner).agg(F.count("*").alias("_rows"))
             .filter(F.col("_rows") > (1 << bucket_bits)).select(owner, F.lit(True).alias("_large")))
    placed = rows.join(F.broadcast(large), owner, "left").withColumn(
        "_bucket", F.when(F.col("_large"), F.shiftright(id_col, bucket_bits)).otherwise(0))
    sentinels = (
        placed.filter("_large")
        .select(owner, "_bucket", id_col, F.explode(F.array(*(
            F.struct(F.lit(name).alias("name"), key.alias("key")) for name, key in groups.items()))).alias("_only"))
        .filter(F.col("_only.key").isNotNull())
        .groupBy(owner, "_only", "_bucket").agg(F.min(id_col).alias("_first"))
        .withColumn("_next_first", F.lead("_first").over(Window.partitionBy(owner, "_only").orderBy("_bucket")))
        .filter(F.col("_next_first").isNotNull())
        .select(owner, "_bucket", F.col("_next_first").alias(id_col), "_only")
    )
    together = (placed.drop("_large").unionByName(sentinels, allowMissingColumns=True)
                .repartition(tasks, owner, "_bucket").distinct())
    only = F.col("_only")
    for name, key in groups.items():  # one key at a time, so that the sorted rows stay narrow
        within = Window.partitionBy(owner, "_bucket", "_in").orderBy(id_col)
        together = (
            together.withColumn("_in", F.when(only.isNull(), key).when(only["name"] == name, only["key"]))
            .withColumn(name, F.when(F.col("_in").isNotNull(), F.lead(id_col).over(within)))
            .drop("_in"))
    return together.filter(only.isNull()).select(*rows.columns, *groups)
