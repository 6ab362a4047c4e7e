"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept. Its result is written as
Parquet and read again, so a stage can be repeated by itself.

Any column may be NULL, and a table may be empty. Further columns are dropped, whatever
their names. Texts are read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeward.llm import (near_copies, packing, quality_model, queries, repeated_passages, source_mix)
from safeward.llm.words import word_count
from safeward.sources.tables import stored_rows, table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labelled = spark.read.parquet(table_path(sf_dir, "documents"))
    model = quality_model.fit(labelled, spark.read.parquet(table_path(sf_dir, "labels")))
    return quality_model.with_quality(docs, model).filter("predicted = 1").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return near_copies.keep_one_of_each(docs).select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document that is left without a word goes."""
    cut = repeated_passages.without_repeats(docs)
    return cut.filter((F.size("removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn(
        "n_chars", F.when(F.size("removed") == 0, F.col("n_chars"))
        .otherwise(F.char_length("text").cast("long"))).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document used twice comes twice."""
    docs = docs.select(*COLUMNS)
    taken, _ = source_mix.mix(docs, F.array("source"), word_count(F.col("text")), queries.mix_weights)
    uses = stored_rows(taken.filter("uses > 0").select(
        F.col("doc_id").alias("key"), "text_hash", F.get("sources", F.lit(0)).alias("name"), "uses")
        .distinct(), "source-mix")
    same = (docs["doc_id"].eqNullSafe(uses["key"]) & docs["source"].eqNullSafe(uses["name"])
            & F.xxhash64(docs["text"]).eqNullSafe(uses["text_hash"]))
    return (docs.join(uses, same).withColumn("use", F.explode(F.sequence(F.lit(1), "uses")))
            .select(*COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into training sequences."""
    return packing.pack_documents(docs, word_count(F.col("text")))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passage removal", cut_repeats),
    ("source mix", mix_sources),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns where each document was packed."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored_rows(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
