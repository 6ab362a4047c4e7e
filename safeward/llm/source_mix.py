"""Mixing sources to target weights, with documents repeated where a source is short.

Documents are first added up by membership pattern, the set of sources they belong
to. A min-cost flow then routes the patterns' words to the sources' quotas: the
first use of a text costs nothing and each further use costs more than the one
before, so text is repeated only where a quota cannot be filled otherwise, and
shared documents go to the sources that need them. Last, the flow out of each
pattern is turned into documents, in a seeded order.

Only the patterns reach the driver: one number for each set of sources that occurs.
"""

from __future__ import annotations

from collections import Counter, deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored_rows

#: Parts that a pattern's documents are dealt into, so that no task sorts them all.
SLICES = 4_096


def quotas(sizes: dict, weights: dict, total: float, most: float = 2.0) -> dict:
    """Divide ``total`` by weight, no source above ``most`` times its size.

    What a source cannot take is shared out again by weight among the others.
    """
    given, open_ = {}, {s for s in sizes if sizes[s] > 0}
    given.update({s: 0.0 for s in sizes if s not in open_})
    while open_:
        left = total - sum(given.values())
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / weight > most * sizes[s]}
        if not full:
            given.update({s: left * weights[s] / weight for s in open_})
            break
        given.update({s: most * sizes[s] for s in full})
        open_ -= full
    return given


def route(patterns: dict[tuple, int], wanted: dict, uses: int = 2) -> dict[tuple, dict]:
    """Min-cost flow from patterns to sources: ``{pattern: {source: words}}``.

    ``patterns`` maps a set of sources to its words and ``wanted`` a source to its
    quota. Use number ``u`` of a text costs ``u - 1`` a word. Paths of least cost are
    filled one after another, which for costs that only rise gives the least total.
    A source that shares no text with another has one path only, so it is settled at once.
    """
    member = Counter(s for p in patterns for s in p)
    settled = {p: {p[0]: min(uses * size, int(round(wanted[p[0]])))}
               for p, size in patterns.items() if len(p) == 1 and member[p[0]] == 1}
    patterns = {p: size for p, size in patterns.items() if p not in settled}
    wanted = {s: quota for s, quota in wanted.items() if (s,) not in settled}
    start, end = ("start",), ("end",)
    room: dict = {start: {}, end: {}}
    cost: dict = {}

    def arc(a, b, size, price=0):
        for x, y, s, p in ((a, b, size, price), (b, a, 0, -price)):
            room.setdefault(x, {})[y] = s
            cost[x, y] = p

    for pattern, size in patterns.items():
        for use in range(uses):
            arc(start, ("use", pattern, use), size, use)
            arc(("use", pattern, use), ("pattern", pattern), size)
        for source in pattern:
            arc(("pattern", pattern), ("source", source), uses * size)
    for source, quota in wanted.items():
        arc(("source", source), end, int(round(quota)))
    while True:
        best, came, queue = {start: 0}, {}, deque([start])
        while queue:
            node = queue.popleft()
            for other, left in room[node].items():
                if left > 0 and best[node] + cost[node, other] < best.get(other, float("inf")):
                    best[other], came[other] = best[node] + cost[node, other], node
                    queue.append(other)
        if end not in best:
            break
        path, node = [], end
        while node != start:
            path.append((came[node], node))
            node = came[node]
        most = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= most
            room[b][a] += most
    return settled | {p: {s: room["source", s]["pattern", p] for s in p} for p in patterns}


def mix(docs: DataFrame, sources: Column, size: Column, weights, share: float = 1.5,
        uses: int = 2, key: str = "doc_id", seed: int = 42) -> tuple[DataFrame, dict]:
    """How often each document is used: ``(key, text_hash, size, sources, uses)``, and quotas.

    ``sources`` is an array of the names of a document's sources (NULL is a name of
    its own), ``size`` its number of words, and ``weights`` a function that maps the
    ordered list of names to ``{name: weight}``. All quotas together are ``share``
    times all sizes, and no document is used more than ``uses`` times. The quotas
    come back as ``{name: (size, quota)}``. Whole documents are taken, so a source
    misses its quota by less than one document for each pattern it draws on. Empty
    documents count as used once if their pattern is used at all. Reruns agree. The
    text is column ``text``; other columns are ignored, whatever their names. No rows
    give no rows and no quotas.
    """
    rows = stored_rows(
        docs.select(F.col(key).alias("key"), F.xxhash64("text").alias("text_hash"),
                    size.cast("long").alias("size"), F.array_sort(F.array_distinct(sources)).alias("sources"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "key", "text_hash"))
        .withColumn("slice", F.pmod("draw", F.lit(SLICES)).cast("int")), "source-mix")
    sums = rows.groupBy("sources", "slice").agg(F.sum("size").alias("words"))
    patterns = {tuple(r.sources): r.words for r in
                sums.groupBy("sources").agg(F.sum("words").alias("words")).collect()}
    names = sorted({s for p in patterns for s in p}, key=lambda s: (s is None, s or ""))
    sizes = dict.fromkeys(names, 0)
    for pattern, words in patterns.items():
        for name in pattern:
            sizes[name] += words
    wanted = quotas(sizes, weights(names), share * sum(patterns.values()), uses)
    flow = route(patterns, wanted, uses)

    taken = docs.sparkSession.createDataFrame(
        [(list(p), int(sum(f.values()))) for p, f in flow.items()],
        "sources array<string>, taken long")
    before = Window.partitionBy("sources").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = stored_rows(
        sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .withColumn("all", F.sum("words").over(Window.partitionBy("sources")))
        .join(taken, "sources").drop("words"), "source-mix")
    # Every document is used `whole` times, and those up to the rest once more.
    within = (Window.partitionBy("sources", "slice").orderBy("draw", "key", "text_hash")
              .rowsBetween(Window.unboundedPreceding, 0))
    whole = F.when(F.col("all") > 0, F.floor(F.col("taken") / F.col("all"))).otherwise(0)
    chosen = (
        rows.join(slices, ["sources", "slice"])
        .withColumn("upto", F.col("before") + F.sum("size").over(within))
        .withColumn("whole", whole)
        .withColumn("rest", F.col("taken") - F.col("whole") * F.col("all"))
        # A document counts if the rest reaches its middle.
        .withColumn("uses", (F.col("whole") + ((F.col("rest") > 0) & (
            2 * F.col("upto") - F.col("size") <= 2 * F.col("rest"))).cast("int")).cast("int"))
        .select("key", "text_hash", "size", "sources", "uses")
    )
    return chosen.withColumnRenamed("key", key), {s: (sizes[s], wanted[s]) for s in names}
