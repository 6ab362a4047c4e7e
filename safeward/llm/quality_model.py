"""A text quality classifier with learned subword embeddings.

Each word, each pair of neighbouring words and each run of 2 to 4 bytes is hashed
to a bucket with a vector of its own. A document is the average of its vectors;
a linear layer and a softmax turn that into a probability. Vectors and layer are
learned together by stochastic gradient descent.

The model is fitted on a bounded sample of labelled documents, whose features are
counted on the executors. Scoring covers whole texts of any number of documents:
since everything after the hashing is linear, each bucket is reduced to one number
before the model is sent out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import with_columns

BUCKET_BITS = 17
#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 4_000
#: Bytes that are hashed at once; bounds the memory that a very long text takes.
_CHUNK = 1 << 20
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_P = np.uint32(0x01000193)
_MIX = np.uint32(0x9E3779B1)
_POWERS = np.cumprod(np.concatenate(([1], np.full(63, _P, np.uint32))), dtype=np.uint32)


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes + np.uint32(kind * 0x85EBCA6B & 0xFFFFFFFF)) * _MIX) >> np.uint32(32 - BUCKET_BITS)


def features(text: bytes | None):
    """Yield arrays of bucket numbers for all features of the text, chunk by chunk."""
    for at in range(0, len(text or b""), _CHUNK):
        data = np.frombuffer(text, np.uint8, min(_CHUNK, len(text) - at), at)
        run = data.astype(np.uint32)
        for size in (2, 3, 4):
            run = run[:-1] * _P + data[size - 1:]
            yield _bucket(run, size)
        inside = ~_BLANK[data]
        begins = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1])))
        if len(begins):
            index = np.arange(len(data))
            place = np.zeros_like(index)
            place[begins] = begins
            place = index - np.maximum.accumulate(place)
            words = np.add.reduceat((data + np.uint32(1)) * _POWERS[place & 63] * inside, begins,
                                    dtype=np.uint32)
            yield _bucket(words, 0)
            # The difference of two word hashes is 0 for a repeated word, whichever it is.
            yield _bucket(words[1:] - words[:-1], 1)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` holds each bucket's share in the log-odds of label 1."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        """Probability of label 1; a text without features gets that of the bias alone."""
        total, count = 0.0, 0
        for buckets in features(text):
            total += float(self.weights[buckets].sum(dtype=np.float64))
            count += len(buckets)
        odds = self.bias + (total / count if count else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, epochs: int = 6,
          rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit on ``(bucket numbers, counts, label 0 or 1)`` by stochastic gradient descent."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    layer, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    steps, done = max(1, epochs * len(examples)), 0
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            buckets, counts, label = examples[i]
            step = rate * (1 - done / steps)
            done += 1
            share = (counts / max(1, counts.sum())).astype(np.float32)
            mean = share @ vectors[buckets]
            odds = layer @ mean + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            # Frequent features of a long text have small shares; as in a text read word by
            # word, each vector takes the whole step for its document.
            vectors[buckets] -= step * np.minimum(1, share * 50)[:, None] * (error @ layer)
            layer -= step * np.outer(error, mean)
            bias -= step * 0.1 * error
    return QualityModel((vectors @ (layer[1] - layer[0])).astype(np.float32),
                        float(bias[1] - bias[0]))


def _counts(batch: dict[str, list]) -> dict[str, list]:
    found = []
    for text in batch["_bytes"]:
        total = np.zeros(1 << BUCKET_BITS, np.int32)
        for buckets in features(text):
            total += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        found.append(total)
    buckets = [np.flatnonzero(t) for t in found]
    return {"buckets": buckets, "counts": [t[b] for t, b in zip(found, buckets, strict=True)]}


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
        text: str = "text", max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their key.

    Labels other than 0 and 1 and those without a document are left out. Without
    any, the model answers 0.5.
    """
    chosen = (
        labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "label").limit(max_rows)
    )
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("_bytes")).join(
        F.broadcast(chosen), "key").select("key", "label", "_bytes")
    found = with_columns(rows, ["_bytes"], "buckets array<int>, counts array<int>", _counts).toArrow()
    table = sorted(zip(*(found.column(c) for c in ("key", "label", "buckets", "counts")), strict=True),
                   key=lambda r: (r[0].as_py(), r[1].as_py(), len(r[2])))
    return train([(b.values.to_numpy(), c.values.to_numpy(), y.as_py()) for _, y, b, c in table])


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                 threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Every row is scored on its whole text; NULL counts as empty. Columns of
    ``docs`` named ``score`` or ``predicted`` are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("score", "predicted").withColumn("_bytes", F.col(text).cast("binary"))
    return with_columns(rows, ["_bytes"], "score double", lambda batch: {
        "score": [sent.value.score(t) for t in batch["_bytes"]]}).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
