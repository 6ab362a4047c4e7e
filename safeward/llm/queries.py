"""The operators of this subpackage, applied to the tables of one folder.

Every function takes ``(spark, root)``, where ``root`` holds the tables
``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet, and returns its
result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import scratch_root, stored_rows, table_path
from . import (near_copies, neighbours, packing, phrases, quality_model, quality_votes, repeated_passages,
               source_mix, token_counts, toxic_terms, url_rules)
from .words import word_count

#: Which URLs to take: host, start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Weights of the sources in order of their names, repeating.
MIX_WEIGHTS = (3, 1, 2)


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _part(key: Column, parts: int) -> Column:
    """A fixed part of all keys, for holding labels out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts, F.lit(-1))


def mix_weights(sources: list) -> dict:
    return {s: MIX_WEIGHTS[i % len(MIX_WEIGHTS)] for i, s in enumerate(sources)}


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint in hex and the smallest id among its near copies."""
    groups = near_copies.near_copy_groups(_read(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_read(spark, root, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and where they were."""
    return repeated_passages.without_repeats(_read(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labels."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    model = quality_model.fit(docs, labels.filter(_part(F.col("doc_id"), 5) != 0))
    return quality_model.with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (_part(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _read(spark, root, "documents")
    taken, wanted = source_mix.mix(docs, F.array("source"), word_count(F.col("text")), mix_weights)
    targets = spark.createDataFrame([(s, *map(float, v)) for s, v in wanted.items()],
                                    "source string, source_size double, target double")
    taken = taken.withColumn("name", F.get("sources", F.lit(0)))
    return taken.join(targets, taken["name"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
        (F.col("size") * F.col("uses")).alias("taken"), "source")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return neighbours.nearest_neighbours(_read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labels."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    lexicon = toxic_terms.learn(docs, labels.filter(_part(F.col("doc_id"), 4) != 2))
    return toxic_terms.with_toxicity(docs.select("doc_id", "text"), lexicon).select(
        "doc_id", (_part(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence and place of every document, by number of words."""
    docs = _read(spark, root, "documents")
    return packing.pack_documents(docs, word_count(F.col("text")))


def token_totals(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Documents, tokens and characters by source and language, from a first full batch.

    The batch is committed twice, as by a job that is started again, and counts once.
    ``tokenizers`` is the folder of the rank files, by default ``TOKENIZER_DIR``.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = _read(spark, root, "documents").select(
        "source", "lang", "text", F.char_length("text").alias("characters"))
    rollup = scratch_root(spark, "token-totals")
    changes = stored_rows(token_counts.signed(token_counts.with_tokens(docs, ranks)), "token-changes")
    for _ in range(2):
        token_counts.commit_batch(changes, rollup, "first")
    return token_counts.totals(spark, rollup)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document's text, and whether rules that vote would keep it."""
    return quality_votes.judge_quality(_read(spark, root, "documents"))


def strongest_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return phrases.strongest_phrases(_read(spark, root, "documents"))
