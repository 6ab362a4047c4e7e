"""Packing documents into training sequences: best fit under conflicts.

Each sequence takes up to ``capacity`` words. A document goes into the fullest
sequence that still has room for it and does not conflict with it. Sequences lie in
order of the room they have left; the search starts at the document's own size and
goes on to the next larger room until a sequence is compatible. Two bitmaps on each
sequence say which duplicate clusters and which sources it holds:

* two documents of one duplicate cluster never share a sequence;
* a source takes at most its fair number of places in a sequence. A source's
  documents are dealt over as many tags as its share of all documents gives it
  places, and a sequence holds each tag once.

Only keys and sizes are shuffled. Documents are dealt to shards by hash, so hot
sources and clusters spread evenly, and each shard is packed for itself; it leaves
at most a few sequences half empty among thousands.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored_rows

#: Pieces that one shard packs, about.
SHARD_ROWS = 16_384


def bits(tags: np.ndarray) -> np.ndarray:
    """A bit for each tag that occurs more than once, the most frequent first; -1 for the others."""
    values, place, counts = np.unique(tags, return_inverse=True, return_counts=True)
    bit = np.empty(len(values), np.int64)
    bit[np.lexsort((values, -counts))] = np.arange(len(values))
    bit[counts == 1] = -1
    return bit[place]


def pack(pieces: list[tuple[int, int, int]], capacity: int) -> list[int]:
    """The sequence number of each ``(size, cluster bit, source bit)``, in order.

    Sizes are 0 to ``capacity``; feed the largest first for the best result. A bit of
    -1 conflicts with nothing.
    """
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0  # bit r is set if some sequence has room r left
    clusters: list[int] = []
    sources: list[int] = []
    placed, last, start = [], None, 0
    for piece in pieces:
        size = piece[0]
        cluster, source = (1 << bit if bit >= 0 else 0 for bit in piece[1:])
        # The next copy of a piece conflicts with its predecessor and all that this passed over.
        room = start if piece == last and (cluster or source) else size
        chosen = None
        while chosen is None and used >> room:
            room += ((used >> room) & -(used >> room)).bit_length() - 1
            for at, number in enumerate(rooms[room]):
                if not (clusters[number] & cluster or sources[number] & source):
                    chosen = rooms[room].pop(at)
                    break
            else:
                room += 1
        last, start = piece, room
        if chosen is None:
            chosen, room = len(clusters), capacity
            clusters.append(0)
            sources.append(0)
        elif not rooms[room]:
            used &= ~(1 << room)
        clusters[chosen] |= cluster
        sources[chosen] |= source
        rooms[room - size].append(chosen)
        used |= 1 << (room - size)
        placed.append(chosen)
    return placed


def pack_documents(docs: DataFrame, size: Column, capacity: int = 2_048, cluster: Column | None = None,
                   key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Where each document lies: ``(key, text_hash, start, words, sequence, offset)``.

    ``size`` is a document's number of words. Longer ones are cut into pieces of
    ``capacity`` words, which begin at word ``start``. ``offset`` is the piece's
    place in its sequence. ``cluster`` names a document's duplicate cluster;
    by default, texts that agree up to letter case and blanks are duplicates. Documents
    without words get one row with NULL ``sequence`` and ``offset``. Repeated rows
    are packed as often as they come, in different sequences. A NULL source is a
    source of its own. Other columns are ignored, whatever their names; no rows give
    no rows.
    """
    if cluster is None:
        cluster = F.xxhash64(F.regexp_replace(F.lower(text), r"[\x20\x09-\x0D]+", " "))
    rows = stored_rows(docs.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(source).alias("source"),
        size.cast("long").alias("size"), cluster.alias("cluster")), "packing")
    totals = rows.agg(F.count("*").alias("rows"), F.sum("size").alias("words")).first()
    in_one = capacity * totals.rows / max(1, totals.words or 0)
    places = stored_rows(rows.groupBy("source").agg(F.greatest(F.lit(1), F.ceil(
        2 * in_one * F.count("*") / max(1, totals.rows))).cast("int").alias("places")), "packing")
    shards = 1 + ((totals.words or 0) // capacity + totals.rows) // SHARD_ROWS
    dealt = F.xxhash64("key", "text_hash", "start")
    pieces = (
        rows.filter("size > 0")
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(capacity))))
        .withColumn("words", F.least(F.lit(capacity), F.col("size") - F.col("start")).cast("int"))
        .join(places.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
        .select(F.pmod(dealt, F.lit(shards)).alias("shard"), "key", "text_hash", "start", "words",
                F.xxhash64("cluster").alias("cluster"),
                F.xxhash64("source", F.pmod(F.shiftright(dealt, 20), "places")).alias("place"))
    )

    def pack_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.assign(cluster=bits(shard["cluster"].to_numpy()), place=bits(shard["place"].to_numpy()))
        shard = shard.sort_values(["words", "cluster", "place", "key", "text_hash", "start"],
                                  ascending=[False] + [True] * 5, ignore_index=True)
        number = pack(list(zip(shard["words"], shard["cluster"], shard["place"], strict=True)), capacity)
        shard["sequence"] = pd.Series(number, dtype="int64") + shard["shard"] * 2 ** 32
        shard["offset"] = shard.groupby("sequence")["words"].cumsum() - shard["words"]
        return shard[["key", "text_hash", "start", "words", "sequence", "offset"]]

    out = "key long, text_hash long, start long, words int, sequence long, offset int"
    empty = rows.filter("size = 0").selectExpr(
        "key", "text_hash", "0L start", "0 words", "cast(null as long) sequence",
        "cast(null as int) offset")
    return (pieces.groupBy("shard").applyInPandas(pack_shard, out).unionByName(empty)
            .withColumnRenamed("key", key))
