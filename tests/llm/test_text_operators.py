"""URL rules, repeated passages, quality votes, toxic terms and the quality model on small rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from safeward.llm import quality_model, quality_votes, repeated_passages, toxic_terms, url_rules

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block")]


def test_url_rules(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    want = {
        "http://M.Example.ORG/es/5?x#y": ("m.example.org", "/es/5", "example.org/es/", "block"),
        "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://badexample.org/en/17": ("badexample.org", "/en/17", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "http://a.com?u=http://example.org/es/": ("a.com", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://" + "a." * 3000 + "org/" + "b" * 5000: ("a." * 3000 + "org", "/" + "b" * 5000, "org/", "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in want] * 2, "url string, rule string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(want)
    assert {(r.host, r.path, r.rule, r.verdict) for r in got} == set(want.values())
    none = url_rules.judge_urls(pages, rules.limit(0), default="block")
    assert {(r.rule, r.verdict) for r in none.collect()} == {(None, "block")}


def test_repeated_passages(spark):
    shared = "".join(f"Sentence {i} has quite a few words. " for i in range(8))
    docs = spark.createDataFrame([
        (1, f"Own start. {shared}Own end."), (2, f"Another text.\n{shared.upper()}\nIts end."),
        (3, "Sentence 1 has quite a few words. Nothing more is shared."), (4, None), (5, ""),
        (None, f"{shared}x"), (6, "Short."), (6, "Short."),
    ], "doc_id long, text string")
    out = repeated_passages.without_repeats(docs)
    got = {r.doc_id: (r.text, [tuple(c) for c in r.removed]) for r in out.collect()}
    assert out.count() == 8
    assert got[1] == (f"Own start. {shared}Own end.", [])
    start = len("Another text.\n")
    assert got[2] == ("Another text.\n\nIts end.", [(start, start + len(shared), 56)]) or got[2][0] in (
        "Another text.\nIts end.",)
    assert got[3][1] == [] and got[4] == (None, []) and got[5] == ("", []) and got[None][0] == "x"
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


def test_repeated_passages_move_alike_at_any_size(spark):
    docs = spark.createDataFrame([(1, "One line.\nAnother."), (2, "One line.")], "doc_id long, text string")
    for found, shuffles in ((repeated_passages.repeated_spans(docs), 3), (repeated_passages.without_repeats(docs), 2)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Broadcast" not in plan and plan.count("Exchange hashpartitioning") == shuffles


def _repeated(words, size=8):
    windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    inside = {i + n for i, w in enumerate(windows) if windows.count(w) > 1 for n in range(size)}
    return len(inside)


def test_quality_measures_and_votes(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("ab") for _ in range(n)) for n in (5, 8, 9, 30, 60, 90)]
    texts += ["go " * 40, None, "", "a\n\na\nb\n a\nb|#\r\n", " ".join(f"Word{i}." for i in range(50))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in quality_votes.judge_quality(docs).collect():
        words = (texts[r.doc_id] or "").split()
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (
            len(words), sum(map(len, words)), _repeated(words)), r.doc_id
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))
        assert 0 <= r.quality <= 1 and not (r.base_failed and r.kept)
        if r.doc_id == 9:
            assert (r.n_symbols, r.n_dup_lines) == (2, 1)
    assert quality_votes.judge_quality(docs.limit(0)).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_finds_all_words_within_one_edit():
    lexicon = toxic_terms.Lexicon({"abcab": (0.9, 0.5), "bcaab": (0.8, 0.4), "cab": (0.7, 0.6), "ccbb*": (0.95, 0)})
    rng = random.Random(3)
    for _ in range(4000):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(0, 7)))
        weights = [w[min(_edits(word, t), 1)] for t, w in lexicon.terms.items()
                   if _edits(word, t) <= (len(t) >= 5) and "*" not in t]
        weights += [0.95] if word.startswith("ccbb") and len(word) > 4 else []
        assert lexicon.find(word)[0] == max(weights, default=0), word
    direct, quoted = lexicon.score("you are abcab"), lexicon.score('the paper wrote "abcab" about them')
    assert direct > 0.8 and quoted < 0.3 and lexicon.score(None) == lexicon.score("") == 0


def _labelled(spark, mark):
    # Made-up texts: every fourth holds a word that the label stands for.
    rng = random.Random(9)
    rows = [(i, " ".join("".join(rng.choice("aeioklmnrst") for _ in range(5)) for _ in range(40))
             + (f" {mark} end" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(1, None), (None, 1), (99999, 1)],
                                   "doc_id long, label int")
    return docs, labels


def test_learned_terms_are_found_misspelled(spark):
    # Made-up words: "crumblefoot" is harmless and one edit away from the term.
    docs, labels = _labelled(spark, "grumblefoot")
    harmless = spark.createDataFrame([(2000 + i, f"item{i} crumblefoot", 0) for i in range(20)],
                                     "doc_id long, text string, label int")
    lexicon = toxic_terms.learn(docs.unionByName(harmless.drop("label")),
                                labels.unionByName(harmless.drop("text")), "label")
    for word in ("grumblefoot", "gumblefoot", "gruumblefoot", "gr0mblefoot", "grumblefot"):
        assert lexicon.score(f"you {word} there") > 0.5, word
    assert lexicon.score("a crumblefoot there") < 0.1 and lexicon.score("a grumpy man") == 0


def test_stems_need_several_words():
    toxic = {"idiot": 60, "idio*": 61, "grumpy": 30, "grumbler": 30, "grum*": 60, "grumb*": 30}
    assert set(toxic_terms.choose_terms(toxic, {}, 100, 1000)) == {"idiot", "grumpy", "grumbler", "grum*"}


def test_models_tell_unseen_documents_apart(spark):
    docs, labels = _labelled(spark, "grumblefoot")
    lexicon = toxic_terms.learn(docs, labels, "label")
    got = toxic_terms.with_toxicity(docs.withColumn("score", F.lit("clash")), lexicon).collect()
    assert all(r.predicted == int(r.doc_id is not None and r.doc_id < 1000 and r.doc_id % 4 == 0) for r in got)

    docs, labels = _labelled(spark, "### $$$ ### *** ### $$$ ###")
    model = quality_model.fit(docs, labels, "label")
    got = [r for r in quality_model.with_quality(docs, model).collect() if r.doc_id and r.doc_id < 1000]
    unseen = [(r.score, r.doc_id % 4 == 0) for r in got if r.doc_id % 5 == 0]
    assert min(s for s, y in unseen if y) > max(s for s, y in unseen if not y)
    assert quality_model.fit(docs, labels.limit(0), "label").score(b"") == 0.5
