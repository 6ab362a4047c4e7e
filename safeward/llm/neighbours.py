"""Approximate nearest neighbours by inner product, over learned partitions.

On a sample, each vector's nearest neighbours form a graph, and the graph is cut
into parts of equal size so that few neighbours are separated. A small softmax
classifier learns which parts hold the neighbours of a vector. It files every row
under its likeliest part and sends a query to its most probable parts, where exact
inner products in double precision rank the candidates.

A part that has grown large is divided once more in the same way, by a classifier of
its own that is learned on the executors, so the rows that a query is compared with
grow far slower than the table. Where vectors have no structure that allows it, the
part stays whole. What still holds more rows than one task should read is searched in blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored_rows

#: Different vectors that the parts are learned on, at most.
SAMPLE = 8_000
#: Rows above which a part is divided, rows of its divisions, about, and divisions at most.
DIVIDE, DIVISION, DIVISIONS = 2_048, 512, 128
#: Candidates and queries that are compared in one task, about.
CANDIDATES, QUERIES = 16_384, 8_192


def _nearest(vectors: np.ndarray, k: int) -> np.ndarray:
    found = []
    for at in range(0, len(vectors), 512):
        near = vectors[at:at + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 25) -> np.ndarray:
    """Divide the graph's nodes into equal parts with few edges between them.

    Starts from halving along the direction of most variance, then moves nodes to
    the part that holds most of their neighbours, best gains first, while no part
    outgrows the mean by over 5%.
    """
    label = np.zeros(len(graph), np.int64)
    groups = [np.arange(len(graph))]
    while len(groups) < parts:
        group = groups.pop(0)
        centred = vectors[group] - vectors[group].mean(axis=0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = group[np.argsort(along, kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    for number, group in enumerate(groups):
        label[group] = number
    most = int(1.05 * len(graph) / parts) + 1
    nodes = np.arange(len(graph))
    linked = np.concatenate((np.repeat(nodes, graph.shape[1]), graph.ravel()))
    others = np.concatenate((graph.ravel(), np.repeat(nodes, graph.shape[1])))
    for _ in range(rounds):
        votes = np.zeros((len(graph), parts))
        np.add.at(votes, (linked, label[others]), 1)
        gain = votes - votes[nodes, label][:, None]
        sizes, moved = np.bincount(label, minlength=parts), 0
        for node in np.argsort(-gain.max(axis=1), kind="stable"):
            for part in np.argsort(-gain[node], kind="stable")[:3]:
                if gain[node, part] > 0 and sizes[part] < most:
                    sizes[label[node]] -= 1
                    sizes[part] += 1
                    label[node] = part
                    moved += 1
                    break
            if gain[node].max() <= 0:
                break
        if moved < len(graph) // 500:
            break
    return label


def learn_router(vectors: np.ndarray, parts: int, recall: float, k: int = 20,
                 least: int = 0) -> tuple[np.ndarray, int]:
    """Weights of a classifier for a vector's parts, and how many parts a query should visit.

    An eighth of the vectors is held out. They show how many parts hold the share
    ``recall`` of a vector's neighbours. Parts that would get fewer than ``least`` of the
    vectors are left to the others.
    """
    parts = max(1, min(parts, len(vectors) // 64))
    if parts == 1:
        return np.zeros((vectors.shape[1] + 1, 1)), 1
    held_out = np.arange(len(vectors)) % 8 == 0
    weights = _train(vectors[~held_out], parts, k)
    odds = np.hstack((vectors, np.ones((len(vectors), 1)))) @ weights
    filled = np.bincount(odds.argmax(axis=1), minlength=odds.shape[1]) >= least
    weights, odds = weights[:, filled], odds[:, filled]
    place = np.argsort(np.argsort(-odds[held_out], axis=1), axis=1)
    near = odds.argmax(axis=1)[_nearest(vectors, k)[held_out]]
    visits = np.sort(place[np.arange(len(place))[:, None], near].ravel())
    return weights, 1 + int(visits[min(len(visits) - 1, int(recall * len(visits)))])


def _train(vectors: np.ndarray, parts: int, k: int, epochs: int = 30, seed: int = 3) -> np.ndarray:
    weights = np.zeros((vectors.shape[1] + 1, parts))
    graph = _nearest(vectors, min(k, len(vectors) - 1))
    label = balanced_parts(graph, vectors, parts)
    target = np.zeros((len(vectors), parts))
    for column in (*graph.T, np.arange(len(vectors))):
        target[np.arange(len(vectors)), label[column]] += 1
    target /= target.sum(axis=1, keepdims=True)
    inputs = np.hstack((vectors, np.ones((len(vectors), 1))))
    random, speed = np.random.default_rng(seed), np.zeros_like(weights)
    for epoch in range(epochs):
        order = random.permutation(len(inputs))
        for at in range(0, len(order), 128):
            rows = order[at:at + 128]
            error = _softmax(inputs[rows] @ weights) - target[rows]
            speed = 0.9 * speed - 2.0 * (1 - epoch / epochs) * inputs[rows].T @ error / len(rows)
            weights += speed
    return weights


def _softmax(odds: np.ndarray) -> np.ndarray:
    odds = np.exp(odds - odds.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _divided(filed: DataFrame, held: dict[int, int], size: int, recall: float) -> dict[int, tuple]:
    """Classifier and number of visits for each part that is large and worth dividing.

    Each is learned in a task of its own, on at most about ``SAMPLE`` different vectors of the part.
    """
    large = {part: rows for part, rows in held.items() if rows > DIVIDE}
    if not large:
        return {}
    part, draw = F.col("order")[0], F.pmod(F.xxhash64("vector", F.lit(1)), F.lit(1 << 30))
    share = F.create_map(*(F.lit(x) for p, n in large.items() for x in (p, int(min(1, SAMPLE / n) * (1 << 30)))))
    sample = filed.select(part.alias("part"), "vector").filter(draw < share[part]).distinct()

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        number = int(rows["part"].iloc[0])
        vectors = _matrix(rows["vector"].sort_values(key=lambda c: c.map(tuple)), size)
        weights, visits = learn_router(vectors, min(DIVISIONS, large[number] // DIVISION), recall, least=16)
        return pd.DataFrame({"part": [number], "weights": [weights.ravel()], "visits": [visits]})

    found = sample.groupBy("part").applyInPandas(learn, "part int, weights array<double>, visits int").collect()
    routers = {r.part: (np.array(r.weights).reshape(size + 1, -1), r.visits) for r in found}
    return {p: (w, n) for p, (w, n) in routers.items() if n <= 0.7 * w.shape[1]}


def _matrix(column, size: int) -> np.ndarray:
    found = np.zeros((len(column), size))
    for row, vector in zip(found, column, strict=True):
        row[:len(vector)] = vector
    return found


def _best(queries: np.ndarray, query_ids, rows: np.ndarray, ids, k: int):
    """Positions ``(query, row, score)`` of the ``k`` nearest, ties at the end included."""
    for at in range(0, len(queries), 256):
        near = queries[at:at + 256] @ rows.T
        near[query_ids[at:at + 256][:, None] == ids] = -np.inf
        least = -np.inf if near.shape[1] <= k else np.partition(near, -k, axis=1)[:, -k, None] - 1e-9
        q, r = np.nonzero((near >= least) & (near > -np.inf))
        # Summed in one order for every pair, so that equal vectors score alike.
        score = np.einsum("ij,ij->i", queries[at + q], rows[r])
        order = np.lexsort((ids[r], -score, q))
        q, r, score = q[order], r[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        top = place < k
        yield at + q[top], r[top], score[top]


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, parts: int = 32, recall: float = 0.94,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of each query: ``(query_id, rank, vec_id, score)``.

    ``is_query`` is a condition on ``vectors``. Near means a large inner product;
    ties go to the smaller id. A row is no neighbour of itself, and rows with the
    same id and vector count once. Rows whose id or vector is NULL, or whose vector
    is empty, zero or holds a NULL or non-finite component, take no part; a shorter
    vector counts as filled up with zeros. A query is sent to as
    many of its likeliest parts as the sample needs to find the share ``recall`` of all
    neighbours, and to more where those hold fewer than ``k`` candidates. Other columns are
    ignored, whatever their names; no rows give no rows.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored_rows(
        vectors.filter(F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
        .select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                F.coalesce(is_query, F.lit(False)).alias("asks"))
        .distinct(), "neighbours")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    # Copies would find each other at once and hide how many parts other vectors need to visit.
    place = F.xxhash64("vector")
    last = rows.select(place.alias("place")).distinct().orderBy("place").limit(SAMPLE).agg(F.max("place")).first()[0]
    sample = [r.vector for r in rows.filter(place <= F.lit(last)).select("vector").distinct()
              .orderBy(place, "vector").collect()]
    weights, probes = learn_router(_matrix(sample, size), parts, recall)

    def file(batches):
        for batch in batches:
            given = _matrix(batch.column("vector").to_pylist(), size)
            order = np.argsort(-(np.hstack((given, np.ones((len(given), 1)))) @ weights), axis=1,
                               kind="stable").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(order), pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "order"])

    filed = stored_rows(rows.mapInArrow(
        file, "id long, vector array<double>, asks boolean, order array<int>"), "neighbours")
    held = {r.part: r["count"] for r in filed.groupBy(F.col("order")[0].alias("part")).count().collect()}
    counts = F.array(*[F.lit(held.get(p, 0)) for p in range(weights.shape[1])])
    # Parts in order of probability, until there are enough of them and enough rows in them.
    reached = F.transform("order", lambda _, i: F.aggregate(
        F.slice("order", F.lit(1), i), F.lit(0), lambda n, p: n + F.get(counts, p).cast("int")))
    probed = F.filter("order", lambda _, i: (i < probes) | (F.get(F.col("reached"), i) <= k))
    # The parts' own classifiers find fewer neighbours again, so they aim higher.
    divided = filed.sparkSession.sparkContext.broadcast(_divided(filed, held, size, (1 + recall) / 2))

    def divide(batches):
        for batch in batches:
            given = _matrix(batch.column("vector").to_pylist(), size)
            given = np.hstack((given, np.ones((len(given), 1))))
            home = batch.column("home").to_numpy()
            probes = batch.column("probed")
            asking = np.repeat(np.arange(len(given)), probes.value_lengths().to_numpy())
            asked = probes.flatten().to_numpy()
            cell, rows, cells = home * DIVISIONS, [], []
            for part in np.union1d(home, asked):
                own, others = np.flatnonzero(home == part), asking[asked == part]
                router, visits = divided.value.get(int(part), (np.zeros((size + 1, 1)), 1))
                cell[own] += (given[own] @ router).argmax(axis=1)
                likely = np.argsort(-(given[others] @ router), axis=1, kind="stable")[:, :visits]
                rows.append(np.repeat(others, likely.shape[1]))
                cells.append(part * DIVISIONS + likely.ravel())
            rows, cells = (np.concatenate(x) if x else np.zeros(0, int) for x in (rows, cells))
            ends = np.searchsorted(np.sort(rows), np.arange(len(given) + 1))
            cells = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                             pa.array(cells[np.argsort(rows, kind="stable")], pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(cell, pa.int32()), cells],
                names=["id", "vector", "cell", "cells"])

    placed = stored_rows(
        filed.withColumn("reached", reached).select(
            "id", "vector", F.col("order")[0].alias("home"),
            F.when(F.col("asks"), probed).otherwise(F.array().cast("array<int>")).alias("probed"))
        .mapInArrow(divide, "id long, vector array<double>, cell int, cells array<int>"), "neighbours")
    # One row for each cell, of which there are at most DIVISIONS times the parts.
    cells = F.broadcast(
        placed.groupBy("cell").agg(F.count("*").alias("rows")).join(
            placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("queries")), "cell")
        .select("cell", (1 + F.floor(F.col("rows") / CANDIDATES)).cast("int").alias("blocks"),
                (1 + F.floor(F.col("queries") / QUERIES)).cast("int").alias("shares")))

    def dealt(key: str, into: str):
        return F.pmod(F.xxhash64(key), F.col(into)).cast("int")

    candidates = (
        placed.select("id", "vector", "cell").join(cells, "cell")
        .withColumn("block", dealt("id", "blocks"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .select("cell", "block", "share", "id", "vector"))
    queries = (
        placed.select(F.col("id").alias("query_id"), F.col("vector").alias("asked"), F.explode("cells").alias("cell"))
        .join(cells, "cell")
        .withColumn("share", dealt("query_id", "shares"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cell", "block", "share", "query_id", "asked"))

    def compare(asking: pd.DataFrame, among: pd.DataFrame) -> pd.DataFrame:
        query_ids, ids = asking["query_id"].to_numpy(), among["id"].to_numpy()
        found = [(query_ids[q], ids[r], s) for q, r, s in _best(
            _matrix(asking["asked"], size), query_ids, _matrix(among["vector"], size), ids, k)
        ] if len(asking) and len(among) else []
        return pd.DataFrame({n: np.concatenate([f[i] for f in found]) if found else []
                             for i, n in enumerate(("query_id", "vec_id", "score"))})

    on = ["cell", "block", "share"]
    found = queries.groupBy(*on).cogroup(candidates.groupBy(*on)).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
