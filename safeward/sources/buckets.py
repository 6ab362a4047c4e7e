"""Stored tables in buckets, so that a change rewrites only the buckets it touches.

Every row belongs to one numbered bucket. A commit names, for each bucket, the version
folder that holds its rows. Replacing some buckets writes a new version folder with
just those and commits a list in which all others stay where they are. Readers see the
list before or after the change, as with :func:`~safeward.sources.tables.write_table`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import tables

_BUCKET = "_bucket"


def hash_bucket(many: int, *keys: Column) -> Column:
    """One of ``many`` buckets, by the first key that is not NULL and its place."""
    placed = [F.when(k.isNotNull(), F.xxhash64(F.lit(i), k)) for i, k in enumerate(keys)]
    return F.pmod(F.coalesce(*placed, F.lit(0)), F.lit(many)).cast("int")


def range_bucket(width: int, key: Column) -> Column:
    """The bucket of ``width`` neighbouring ids; new ids fall into few of them."""
    return F.coalesce(F.floor(key / width), F.lit(-1)).cast("int")


def numbers(df: DataFrame, bucket: Column) -> list[int]:
    """The buckets that rows of ``df`` belong to, at most as many as the table has."""
    return sorted(r[0] for r in df.select(bucket.alias(_BUCKET)).distinct().collect())


class BucketedTable:
    """The bucketed table ``name`` under folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.root, self.name = spark, root.rstrip("/"), name

    def _listed(self) -> dict:
        text = tables.current_tag(self.spark, self.root, self.name)
        return json.loads(text) if text else {"schema": None, "tag": "", "versions": {}}

    @property
    def tag(self) -> str:
        return self._listed()["tag"]

    def folders(self, buckets: Iterable[int] | None = None) -> list[str]:
        """Where the rows of ``buckets`` lie, by default of all."""
        wanted = None if buckets is None else set(buckets)
        return [f"{self.root}/{self.name}/{version}/{_BUCKET}={k}"
                for version, held in self._listed()["versions"].items() for k in held if wanted is None or k in wanted]

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows of ``buckets``, by default of all."""
        schema, folders = self._listed()["schema"], self.folders(buckets)
        if schema is None:
            raise FileNotFoundError(f"no committed table {self.name!r} under {self.root}")
        schema = StructType.fromJson(schema)
        return (self.spark.read.schema(schema).parquet(*folders) if folders
                else self.spark.createDataFrame([], schema))

    def replace(self, df: DataFrame, bucket: Column, touched: Iterable[int] | None = None, tag: str = "") -> None:
        """Put the rows of ``df`` in place of those of the ``touched`` buckets, by default of all.

        Rows of ``df`` may only belong to touched buckets. Small buckets are written
        as one file, large ones as several.
        """
        version = f"v-{uuid.uuid4().hex}"
        target = f"{self.root}/{self.name}/{version}"
        df.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(target)
        written = [int(k) for k in tables.subfolders(self.spark, target, _BUCKET)]
        versions = {version: sorted(written)} if written else {}
        if touched is not None:
            gone = set(touched)
            if not gone.issuperset(written):
                raise ValueError(f"rows of buckets that were not to be replaced: {sorted(set(written) - gone)[:5]}")
            for earlier, held in self._listed()["versions"].items():
                if kept := [k for k in held if k not in gone]:
                    versions[earlier] = kept
        listed = {"schema": df.schema.jsonValue(), "tag": tag, "versions": versions}
        tables.commit(self.spark, self.root, self.name, f"buckets {json.dumps(listed, separators=(',', ':'))}")
