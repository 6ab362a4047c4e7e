"""Source mix, packing, neighbours and token totals on small rows."""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from safeward.llm import neighbours, packing, queries, source_mix, token_counts
from safeward.llm.words import word_count


def test_quotas_and_flow():
    got = source_mix.quotas({"a": 100, "b": 10, "c": 0}, {"a": 1, "b": 3, "c": 5}, 165)
    assert got == {"a": 145, "b": 20, "c": 0}
    # b can only be filled from the shared texts, so a has to repeat its own.
    flow = source_mix.route({("a",): 50, ("a", "b"): 50}, {"a": 80, "b": 50})
    assert flow["a", "b"]["b"] == 50
    assert flow["a",]["a"] + flow["a", "b"]["a"] == 80
    # Sources that share nothing do not depend on each other, however many there are.
    alone = source_mix.route({(i,): 10 for i in range(10_000)}, {i: i % 30 for i in range(10_000)})
    assert all(alone[i,] == {i: min(20, i % 30)} for i in range(10_000))


def test_mix_meets_its_quotas(spark):
    rows = [(i, "w " * (i % 7), "s1" if i % 3 else None) for i in range(900)] + [(None, None, "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")

    def taken():
        found, wanted = source_mix.mix(docs, F.array("source"), word_count(F.col("text")),
                                       lambda names: {s: 1 + i for i, s in enumerate(names)})
        return sorted(map(repr, found.collect())), found, wanted

    first, found, wanted = taken()
    sums = {r.s: r.n for r in found.groupBy(F.get("sources", F.lit(0)).alias("s")).agg(
        F.sum(F.col("size") * F.col("uses")).alias("n")).collect()}
    assert len(first) == 901 and taken()[0] == first
    assert all(abs(sums[s] - quota) <= 7 for s, (_, quota) in wanted.items())
    assert found.agg(F.max("uses")).first()[0] <= 2


def test_pack_takes_the_tightest_room():
    assert packing.pack([(7, 1, 1), (6, 2, 2), (3, 3, 3), (3, 1, 4), (1, 4, 5)], 10) == [0, 1, 0, 1, 1]
    assert packing.pack([(3, -1, -1)] * 4, 10) == [0, 0, 0, 1]  # no tags, no conflicts
    assert packing.bits(np.array([5, 9, 9, 7, 5, 9])).tolist() == [1, 0, 0, -1, 1, 0]


def test_packing(spark):
    rows = [(i, f"text {i % 200} " + "w " * (i % 97), f"s{i % 3}") for i in range(3000)]
    rows += [(5000, "v " * 1000, None), (5001, None, "s1"), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = packing.pack_documents(docs, word_count(F.col("text")), capacity=256).toPandas()
    assert got["sequence"].isna().sum() == 2
    full = got.dropna(subset="sequence")
    sums = full.groupby("sequence")["words"].sum()
    assert sums.max() <= 256 and sums.mean() > 0.85 * 256
    assert full.groupby(["doc_id"])["words"].sum().to_dict() == {
        i: len(t.split()) for i, t, _ in rows if i is not None and t and t.split()}
    assert not full.duplicated(["sequence", "text_hash"]).any()  # no copies side by side


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)] + 0.5 * rng.normal(size=(3000, 16)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + rows[:50] + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).toPandas()
    near = vectors[::20] @ vectors.T
    near[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    hits = sum(len(set(g["vec_id"]) & set(np.argsort(-near[q // 20])[:20])) for q, g in got.groupby("query_id"))
    assert len(got) == 150 * 20 and hits >= 0.9 * len(got)
    few = neighbours.nearest_neighbours(frame.filter("vec_id in (0, 1, 2, 9002)"), F.col("vec_id") == 0)
    assert [r["rank"] for r in few.orderBy("rank").collect()] == [1, 2]
    assert neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_large_parts_are_divided(spark, monkeypatch):
    """More rows in the same clusters: each query finds as much and is compared with a smaller share."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(400, 16))
    compared, best = spark.sparkContext.accumulator(0), neighbours._best

    def counted(queries, query_ids, rows, ids, k):
        compared.add(len(queries) * len(rows))
        return best(queries, query_ids, rows, ids, k)

    monkeypatch.setattr(neighbours, "_best", counted)
    shares = []
    for size in (4_000, 40_000):
        vectors = centres[rng.integers(0, 400, size)] + 0.3 * rng.normal(size=(size, 16))
        frame = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(size), "embedding": vectors.tolist()}))
        before = compared.value
        got = neighbours.nearest_neighbours(frame, F.col("vec_id") % 50 == 0, parts=8).toPandas()
        near = vectors[::50] @ vectors.T
        near[np.arange(size // 50), np.arange(0, size, 50)] = -np.inf
        least = np.sort(near, axis=1)[:, -20] - 1e-9
        assert len(got) == size // 50 * 20
        assert (got["score"] >= least[got["query_id"] // 50]).mean() >= 0.9
        shares.append((compared.value - before) / size / (size // 50))
    assert shares[1] < 0.7 * shares[0], shares


def test_copies_do_not_lower_the_recall_of_other_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE", 2000)
    vectors = np.random.default_rng(5).normal(size=(4000, 16))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    # A third of all rows are copies of the two vectors that come first by hash.
    first = [r.vec_id for r in frame.orderBy(F.xxhash64("embedding")).limit(2).collect()]
    copies = spark.createDataFrame([(4000 + i, vectors[first[i % 2]].tolist()) for i in range(2000)], frame.schema)
    everything = np.concatenate((vectors, vectors[[first[i % 2] for i in range(2000)]]))
    got = neighbours.nearest_neighbours(
        frame.unionByName(copies), (F.col("vec_id") % 20 == 0) & (F.col("vec_id") < 4000)).toPandas()
    near = vectors[::20] @ everything.T
    near[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    least = np.sort(near, axis=1)[:, -20] - 1e-9
    assert len(got) == 200 * 20
    assert (got["score"] >= least[got["query_id"] // 20]).mean() >= 0.9


@pytest.fixture
def ranks(tmp_path):
    # A vocabulary of single bytes and one pair, made up for the test.
    path = tmp_path / "bytes.tiktoken"
    tokens = [bytes([b]) for b in range(256)] + [b"ab"]
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    return str(path)


def test_token_totals_follow_changes(spark, tmp_path, ranks):
    def counted(*texts):
        docs = spark.createDataFrame([("s", "en", t) for t in texts], "source string, lang string, text string")
        return token_counts.with_tokens(docs.withColumn("characters", F.char_length("text")), ranks)

    def totals():
        return [tuple(r)[2:] for r in token_counts.totals(spark, rollup).collect()]

    rollup = str(tmp_path / "rollup")
    for _ in range(2):  # a repeated batch changes nothing
        token_counts.commit_batch(token_counts.signed(counted("abc", "x" * 250_000, None)), rollup, "1")
        assert totals() == [("bytes", 3, 250_002, 250_003)]
    revised = token_counts.signed(counted("abc"), -1).unionByName(token_counts.signed(counted("ab ab")))
    token_counts.commit_batch(revised, rollup, "2")
    assert totals() == [("bytes", 3, 250_003, 250_005)]
    token_counts.commit_batch(token_counts.signed(counted("ab ab", "x" * 250_000, None), -1), rollup, "3")
    assert totals() == []


def test_full_batch_committed_again_counts_once(spark, tmp_path, ranks, monkeypatch):
    rows = [("s", "en", "abc"), ("s", "en", "ab ab"), ("t", None, None)]
    spark.createDataFrame(rows, "source string, lang string, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    (tmp_path / "byte_bpe_multi_50k.tiktoken").write_bytes((tmp_path / "bytes.tiktoken").read_bytes())
    commits, commit = [], token_counts.commit_batch

    def noted(changes, rollup, batch):
        commit(changes, rollup, batch)
        commits.append((batch, {tuple(r) for r in token_counts.totals(spark, rollup).collect()}))

    monkeypatch.setattr(token_counts, "commit_batch", noted)
    got = {tuple(r) for r in queries.token_totals(spark, str(tmp_path), str(tmp_path)).collect()}
    assert got == {("s", "en", "byte_bpe_multi_50k", 2, 5, 8), ("t", None, "byte_bpe_multi_50k", 1, 0, 0)}
    assert commits == [("first", got)] * 2
