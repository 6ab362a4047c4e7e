"""Token totals by source, language and tokenizer, kept up to date by signed changes.

Documents are tokenised when they come, go or change, never all again. Each batch of
changes is added up to signed sums and committed under its own id; the totals are the
sums over all committed batches. Committing a batch again replaces its sums by the
same ones, in one step, so a job that was stopped can simply be repeated and readers
see each batch either whole or not at all.
"""

from __future__ import annotations

import base64
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import current_version, subfolders, write_table
from .words import with_columns

GROUP = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens", "characters"]
_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, characters long"
#: How the rank files' vocabularies expect text to be split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are tokenised at once; bounds the time and memory of very long runs.
_CHUNK = 100_000
_loaded: dict = {}


def _encoding(name: str, ranks: bytes):
    if name not in _loaded:
        import tiktoken
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        _loaded[name] = tiktoken.Encoding(name, pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in pairs})
    return _loaded[name]


def _pieces(text: str):
    """Cut very long text in front of a blank between words, where a token ends anyway."""
    while len(text) > _CHUNK:
        at = _CHUNK
        while at < len(text) and not (text[at] == " " and text[at - 1] > " "):
            at += 1
        yield text[:at]
        text = text[at:]
    yield text


def with_tokens(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the length of the whole text in tokens, and ``tokenizer``.

    ``rank_file`` is read here and sent to the executors; its name is the
    tokenizer's version. NULL and empty texts have no tokens.
    """
    name = os.path.basename(rank_file).rsplit(".", 1)[0]
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batch: dict[str, list]) -> dict[str, list]:
        encoding = _encoding(name, ranks.value)
        return {"tokens": [sum(len(encoding.encode_ordinary(p)) for p in _pieces(t or ""))
                           for t in batch["_text"]]}

    return with_columns(docs.drop("tokens", "tokenizer").withColumn("_text", F.col(text)), ["_text"],
                        "tokens long", count).withColumn("tokenizer", F.lit(name))


def signed(counted: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Changes to the totals: ``sign`` is 1 for documents that come and -1 for those that go.

    ``counted`` has the group columns, ``tokens`` and ``characters``. A revised
    document is its old count with -1 and its new count with 1.
    """
    by = F.lit(sign) if isinstance(sign, int) else sign
    return counted.select(*GROUP, by.cast("long").alias("documents"),
                          (by * F.coalesce("tokens", F.lit(0))).cast("long").alias("tokens"),
                          (by * F.coalesce("characters", F.lit(0))).cast("long").alias("characters"))


def commit_batch(changes: DataFrame, rollup: str, batch: str) -> None:
    """Add ``changes`` (see :func:`signed`) to the rollup in folder ``rollup``, as ``batch``.

    Committing the same batch again replaces what it had committed.
    """
    write_table(changes.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in SUMS)), rollup, f"batch={batch}")


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Current totals by source, language and tokenizer; groups that are empty again are left out."""
    batches = [current_version(spark, rollup, f"batch={b}") for b in subfolders(spark, rollup, "batch")]
    committed = [b for b in batches if b]
    sums = spark.read.schema(_SCHEMA).parquet(*committed) if committed else spark.createDataFrame([], _SCHEMA)
    return (
        sums.groupBy(*GROUP)
        .agg(*(F.sum(c).alias(c) for c in SUMS))
        .filter(F.greatest(*(F.abs(c) for c in SUMS)) > 0)
    )
