"""Toxicity from a lexicon that also catches misspelled terms, with the context weighed in.

The lexicon is learned from labelled documents: words, and word beginnings, that
come up in toxic documents far more often than chance allows. It is stored as a
trie. A Levenshtein automaton for one edit runs over the trie while a word is read,
so ``idi0t`` and ``idiiot`` are found like ``idiot``, and most words are given up
after a few letters. Harmless words that are one edit away from a term are told apart
by the documents that hold them.

What a find counts for depends on the words around it. Between quotation marks, or
after words like "said" or "called", a term is probably reported and not meant; it
then counts for little, and several such finds count no more than the strongest.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import with_columns

#: Labelled documents that the lexicon is learned from, at most.
TRAINING_ROWS = 20_000
#: Lengths of the word beginnings that may enter the lexicon.
STEMS = range(4, 9)
#: Shortest term that is also looked for with an edit.
FUZZY_FROM = 5
#: Words before and after a find that are looked at.
CONTEXT = 5
_QUOTED = 0.25
#: What a misspelled term counts for until documents show otherwise.
_MISSPELLED = 0.8
#: How likely chance may make the further words of a stem look toxic.
_STEM_DOUBT = 0.01
_OPEN, _CLOSE = "\"“„«‹‘'", "\"”“»›’'"
_REPORTS = frozenset("said says called calls wrote writes quoted quote quotes word term "
                     "sagte nannte schrieb zitat wort dit disait appelé écrit mot "
                     "dijo llamó escribió cita palabra".split())
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_CACHE = 500_000


def term(word: str) -> str:
    """A word in lower case without the marks around it."""
    return word if word.isalpha() else _EDGES.sub("", word)


def keys(text: str | None) -> set[str]:
    """What a text could add to the lexicon: its words, and their beginnings as ``stem*``."""
    words = {term(w) for w in (text or "").lower().split()} - {""}
    return words | {f"{w[:n]}*" for w in words for n in STEMS if n < len(w)}


@dataclass
class Lexicon:
    """Terms with the probability that a document is toxic which holds the term, and
    that one is which holds it with one edit.

    A key that ends in ``*`` stands for every longer word with that beginning. Words in
    ``known`` are one edit away from a term and have a probability of their own.
    """

    terms: dict[str, tuple[float, float]]
    base: float = 0.0
    known: dict[str, float] = field(default_factory=dict)
    _trie: dict = field(default_factory=dict, repr=False)
    _states: dict = field(default_factory=dict, repr=False)
    _seen: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        for key in self.terms:
            node = self._trie
            for letter in key.rstrip("*"):
                node = node.setdefault(letter, {})
            node["stem" if key.endswith("*") else "word"] = key
        self._start = self._state([(self._trie, 0)])

    def _state(self, places: list):
        """An automaton state for ``(trie node, edits so far)``, shared by equal sets."""
        found: dict = {}
        while places:
            node, edits = places.pop()
            if found.get(id(node), (None, 2))[1] > edits:
                found[id(node)] = (node, edits)
                if not edits:  # a letter of the term may be missing in the word
                    places += [(n, 1) for letter, n in node.items() if len(letter) == 1]
        name = frozenset((i, e) for i, (_, e) in found.items())
        return self._states.setdefault(name, (list(found.values()), {})) if name else None

    def _next(self, state, letter: str):
        places = []
        for node, edits in state[0]:
            if letter in node:
                places.append((node[letter], edits))
            if not edits:  # another letter instead, or one too many
                places += [(n, 1) for x, n in node.items() if len(x) == 1 and x != letter]
                places.append((node, 1))
        state[1][letter] = self._state(places)
        return state[1][letter]

    def find(self, word: str) -> tuple[float, str, int]:
        """The strongest term within one edit of ``word``, or stem it begins with.

        Returns its weight, its key and the number of edits; the weight is 0 for none.
        """
        if word in self._seen:
            return self._seen[word]
        found, state, exact = [(0.0, "", 0)], self._start, self._trie
        for read, letter in enumerate(word, 1):
            exact = exact.get(letter) if exact else None
            if exact and "stem" in exact and read < len(word):
                found.append((self.terms[exact["stem"]][0], exact["stem"], 0))
            state = state[1][letter] if letter in state[1] else self._next(state, letter)
            if state is None:
                break
        else:
            keys_found = [(node["word"], edits) for node, edits in state[0]
                          if "word" in node and (not edits or len(node["word"]) >= FUZZY_FROM)]
            found += [(self.known[word] if edits and word in self.known else self.terms[key][edits], key, edits)
                      for key, edits in keys_found]
        if len(self._seen) > _CACHE:
            self._seen.clear()
        self._seen[word] = max(found)
        return self._seen[word]

    def score(self, text: str | None) -> float:
        """Probability that the whole text is toxic; ``base`` if nothing is found."""
        words = (text or "").lower().split()
        finds = {w: p for w in set(words) if (p := self.find(term(w))[0])}
        if not finds:
            return self.base
        clean, reported = 1.0, 0.0
        for at, word in enumerate(words):
            if word in finds:
                if is_reported(words, at):
                    reported = max(reported, _QUOTED * finds[word])
                else:
                    clean *= 1 - finds[word]
        return max(self.base, 1 - clean * (1 - reported))


def is_reported(words: list[str], at: int) -> bool:
    """Whether the word stands in quotation marks or after a word that reports speech."""
    before, after = words[max(0, at - CONTEXT):at + 1], words[at:at + CONTEXT + 1]
    return (any(w[0] in _OPEN for w in before) and any(w.rstrip(".,;:!?")[-1:] in tuple(_CLOSE) for w in after)
            or any(term(w) in _REPORTS for w in before[:-1]))


def choose_terms(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int,
                 least: float = 0.7, doubt: float = 1e-7) -> dict[str, float]:
    """Terms whose documents are toxic with a probability of ``least`` or more.

    A term is left out if chance alone would make as many of its documents toxic
    with a probability over ``doubt``. For a stem, the documents without its commonest
    word have to point the same way, so that several words support it; it then replaces
    the longer stems it covers. Whole words stay, since only they are looked for with an edit.
    """
    share = n_toxic / max(1, n_toxic + n_clean)

    def telling(hits: int, misses: int, doubt: float) -> bool:
        rate = hits / max(1, hits + misses)
        if rate < least or rate <= share:
            return False
        # Chernoff bound on that many toxic ones among as many documents.
        gap = rate * math.log(rate / share) + (
            (1 - rate) * math.log((1 - rate) / (1 - share)) if rate < 1 else 0)
        return (hits + misses) * gap > -math.log(doubt)

    commonest = {f"{word[:n]}*": word for _, word in sorted((hits, key) for key, hits in toxic.items())
                 if not word.endswith("*") for n in STEMS if n < len(word)}
    found = {}
    for key, hits in toxic.items():
        misses, word = clean.get(key, 0), commonest.get(key)
        if telling(hits, misses, doubt) and (
                word is None or telling(hits - toxic[word], misses - clean.get(word, 0), _STEM_DOUBT)):
            found[key] = (hits + 0.5) / (hits + misses + 1)
    return {k: p for k, p in sorted(found.items())
            if not k.endswith("*") or not any(f"{k[:n]}*" in found for n in STEMS if n < len(k) - 1)}


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id",
          text: str = "text", max_rows: int = TRAINING_ROWS) -> Lexicon:
    """Learn the lexicon from at most ``max_rows`` labelled documents, chosen by a hash of their key.

    Labels other than 0 and 1 and those without a document are left out. Without
    any toxic document the lexicon is empty.
    """
    chosen = (
        labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "label").limit(max_rows)
    )
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")

    def count(side: DataFrame, found_in: Callable[[str | None], set[str]], least: int = 5) -> dict[str, int]:
        """Documents by term, for terms that come up in ``least`` or more; ``""`` counts all."""
        def run(batches):
            found: Counter = Counter()
            for batch in batches:
                for t in batch.column(0).to_pylist():
                    found.update(found_in(t) | {""})
            yield pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.string()),
                                              "documents": pa.array(found.values(), pa.int64())})

        sums = side.select("text").mapInArrow(run, "term string, documents long").groupBy("term").agg(
            F.sum("documents").alias("documents"))
        return {r.term: r.documents for r in sums.filter((F.col("documents") >= least) | (F.col("term") == "")).collect()}

    toxic_rows, clean_rows = rows.filter("label = 1"), rows.filter("label = 0")
    toxic = count(toxic_rows, keys)
    known = frozenset(toxic)
    clean = count(clean_rows, lambda t: keys(t) & known, 1)
    n_toxic, n_clean = toxic.pop("", 0), clean.pop("", 0)
    chosen_terms = choose_terms(toxic, clean, n_toxic, n_clean)

    # Any word of a toxic text that was copied many times looks suspicious so far. Counted
    # once for each word that it follows, it does so only if different texts use it.
    suspects = frozenset(chosen_terms)

    def places(t: str | None) -> set[str]:
        words = [term(w) for w in (t or "").lower().split()]
        found = {w: held for w in set(words) if (held := keys(w) & suspects)}
        return {f"{key} {before} {w}" for before, w in zip(["", *words], words) for key in found.get(w, ())}

    toxic, clean = (Counter(place.partition(" ")[0] for place in count(side, places, 1) if place)
                    for side in (toxic_rows, clean_rows))
    chosen_terms = choose_terms(toxic, clean, n_toxic, n_clean)

    # Some harmless words are one edit away from a term; the documents show which.
    first = Lexicon({k: (p, _MISSPELLED * p) for k, p in chosen_terms.items()})

    def misspelled(t: str | None) -> set[str]:
        finds = ((w, *first.find(w)) for w in {term(w) for w in (t or "").lower().split()})
        return {f"{key} {w}" for w, _, key, edits in finds if edits}

    toxic, clean = count(toxic_rows, misspelled, 1), count(clean_rows, misspelled, 1)
    share = n_toxic / max(1, n_toxic + n_clean)

    def misspelling(pair: str, expected: float) -> float:
        """Probability that the pair's word is its term misspelled and no word of its own."""
        p = chosen_terms[pair.partition(" ")[0]]
        odds = (math.log(expected / (1 - expected)) + toxic.get(pair, 0) * math.log(p / share)
                + clean.get(pair, 0) * math.log((1 - p) / (1 - share)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))

    near = (toxic.keys() | clean.keys()) - {""}
    # Words that came up once tell best what a word means that has not come up yet.
    unseen = {k: [_MISSPELLED] for k in chosen_terms}
    for pair in sorted(near):
        if toxic.get(pair, 0) + clean.get(pair, 0) == 1:
            unseen[pair.partition(" ")[0]].append(misspelling(pair, _MISSPELLED))
    expected = {k: sum(found) / len(found) for k, found in unseen.items()}
    own = {word: chosen_terms[key] * misspelling(f"{key} {word}", expected[key])
           for key, _, word in (pair.partition(" ") for pair in near)}
    return Lexicon({k: (p, p * expected[k]) for k, p in chosen_terms.items()}, known=own)


def with_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Every row is scored on its whole text; NULL and empty texts score 0. Columns of
    ``docs`` named ``score`` or ``predicted`` are replaced.
    """
    learned = docs.sparkSession.sparkContext.broadcast((lexicon.terms, lexicon.base, lexicon.known))
    loaded: list[Lexicon] = []

    def score(batch: dict[str, list]) -> dict[str, list]:
        if not loaded:
            loaded.append(Lexicon(*learned.value))
        return {"score": [loaded[0].score(t) for t in batch["_text"]]}

    return with_columns(docs.drop("score", "predicted").withColumn("_text", F.col(text)), ["_text"],
                        "score double", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
