"""The corpus pipeline, stage by stage and as a whole, on rows made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(901, None), (902, ""), (903, " \n\t"), (904, "word " * 30_000), (905, "!"), (None, "a text without an id")]


def _prose(rng: random.Random, words: int) -> str:
    names = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "sa", "te") for b in ("ran", "del", "mos", "ti", "vor")]
    return " ".join(rng.choice(names) + rng.choice(["", "", "", "", ".", ","]) for _ in range(words))


def _junk(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["$$$", "BUY", "NOW", "###", "click", "!!!", "free", "&&&"]) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """300 good and 100 bad texts in three sources, all labelled, then copies and odd rows."""
    rng = random.Random(11)
    texts = {i: (_junk if i % 4 == 0 else _prose)(rng, 60 + i % 50) for i in range(400)}
    copies = {500 + i: texts[1] for i in range(40)}
    rows = [(i, t) for i, t in (texts | copies).items()] + ODD + ODD[:2]
    rows = [(i, t, ["en", None][(i or 0) % 2], [None, "web", "books"][(i or 0) % 3], len(t or "")) for i, t in rows]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder, texts


def _read(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_quality_stage_keeps_clean_documents(spark, corpus):
    folder, texts = corpus
    kept = pipeline.keep_good(spark, _read(spark, folder), folder)
    assert kept.columns == pipeline.COLUMNS
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    good, bad = {i for i in texts if i % 4}, {i for i in texts if i % 4 == 0}
    assert len(good & set(ids)) >= 0.99 * len(good) and len(bad & set(ids)) <= 0.05 * len(bad)
    assert sum(500 <= (i or 0) < 540 for i in ids) == 40  # copies are none of its business


def test_near_copies_leave_one(spark, corpus):
    folder, texts = corpus
    kept = pipeline.drop_near_copies(spark, _read(spark, folder).filter("doc_id < 600"), folder)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert len(ids & {1, *range(500, 540)}) == 1
    assert {i for i in texts if i % 4} - {1} <= ids


def test_repeated_passages_are_cut_once(spark, corpus):
    folder, _ = corpus
    rng = random.Random(12)
    passage = ". ".join(_prose(rng, 30).replace(".", "").replace(",", "") for _ in range(3)) + "."
    rows = [(i, f"{_prose(rng, 40)}.\n{passage}\n{_prose(rng, 40)}.", "en", "web", -1) for i in range(20)]
    rows += [(50, passage, "en", "web", -1), (51, None, None, None, None)]
    cut = {r.doc_id: r for r in pipeline.cut_repeats(spark, spark.createDataFrame(rows, SCHEMA), folder).collect()}
    assert sum(passage in (r.text or "") for r in cut.values()) == 1
    assert 50 not in cut and cut[51].text is None  # nothing was left of one, nothing taken from the other
    assert all(r.n_chars in (-1, len(r.text)) for r in cut.values() if r.text)


def test_mix_repeats_whole_documents(spark, corpus):
    folder, _ = corpus
    docs = _read(spark, folder).dropDuplicates()
    mixed = pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == pipeline.COLUMNS
    assert mixed.join(docs, "doc_id", "left_anti").filter("doc_id is not null").count() == 0
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_whole_pipeline_places_every_document_that_is_left(spark, corpus):
    folder, texts = corpus
    placed = pipeline.run(spark, folder)
    ids = {r.doc_id for r in placed.select("doc_id").distinct().collect()}
    assert len(ids & {i for i in texts if i % 4 == 0}) <= 5 and len(ids & {i for i in texts if i % 4}) > 150
    assert len(ids & {1, *range(500, 540)}) <= 1


def test_stages_take_clashing_columns_and_no_rows(spark, corpus):
    """Extra columns named like those that the operators work with change nothing."""
    folder, _ = corpus
    docs = _read(spark, folder).filter("doc_id < 60")
    extra = docs.withColumns({c: F.lit(1) for c in ("score", "predicted", "size", "uses", "words", "component_id", "fingerprint")})
    for name, stage in pipeline.STAGES[:4]:
        rows = [sorted(map(repr, stage(spark, df, folder).select(*pipeline.COLUMNS).collect())) for df in (docs, extra)]
        assert rows[0] == rows[1], name
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
