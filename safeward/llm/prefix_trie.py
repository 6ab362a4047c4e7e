"""The trie of turns that conversations share from their start.

Conversations that begin alike share a path of the trie, so a training job can
compute what they share once; the trie says how much that saves.

Method. A turn is written as a fixed number of bytes, so a conversation is a byte
string, and those that start alike stand side by side when sorted. A sample gives
splitters that cut the order into shards of about equal work. Only nodes on the
path of a splitter can have members in two shards. These paths, a small trie of
their own, are the skeleton, which every task gets. A shard walks its sorted
conversations once and finishes every node outside the skeleton. For skeleton nodes
it gives partial sums, which are added up over the shards and then from the leaves
to the root. Many copies of one conversation are cut by their ids, so they spread
over shards too.

A conversation is held as ``STEP`` bytes per turn while it is walked.
"""

from __future__ import annotations

import math
import struct
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored_rows

#: Bytes of a turn in a path: the MD5 of role and text, and the text's size.
STEP = 20
#: Turns in one shard, about, once there are more than the session's shuffle partitions can share.
SHARD_TURNS = 1_000_000
#: Conversations looked at for each splitter.
SAMPLE = 32
#: Nodes that a task holds before it hands on those it has finished.
FLUSH = 20_000
#: Ids in one row of the endings.
ENDINGS = 1_000
#: Skeleton nodes up to which they are broadcast for looking up parents.
BROADCAST = 1_000_000

_ROWS = pa.schema([("node", pa.int32()), ("parent", pa.int32()), ("conv_id", pa.int64()),
                   ("parent_conv_id", pa.int64()), ("depth", pa.int64()), ("n_convs", pa.int64()),
                   ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_bytes", pa.int64()),
                   ("conv_ids", pa.list_(pa.int64()))])
_SCHEMA = ("node int, parent int, conv_id long, parent_conv_id long, depth long, n_convs long, "
           "n_children long, n_leaves long, saved_bytes long, conv_ids array<long>")
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
_NONE = 2**63 - 1


def _path(turns: Column) -> Column:
    """All turns as one byte string; NULL for role or text counts as empty."""
    def step(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.concat(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)),
                        F.lpad(F.hex(F.octet_length(text)), 8, "0"))

    return F.coalesce(F.unhex(F.array_join(F.transform(turns, step), "")), F.lit(b""))


def _shared(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common from the start."""
    end = min(len(a), len(b))
    return next((i for i in range(0, end, STEP) if a[i:i + STEP] != b[i:i + STEP]), end) // STEP


def splitters(sample: list[tuple[bytes, int]], shards: int) -> list[tuple[bytes, int]]:
    """Up to ``shards - 1`` cuts of the order by path and id, each no longer than it must be."""
    sample = sorted(sample)
    work, total, cuts = 0, sum(len(p) // STEP + 1 for p, _ in sample), []
    for before, (path, key) in zip(sample, sample[1:], strict=False):
        work += len(before[0]) // STEP + 1
        half = (len(path) // STEP + 1) / 2  # cut here if that is nearer to an even share than after this path
        if (work + half) * shards >= total * (len(cuts) + 1):
            same = before[0] == path
            cuts.append((path, key) if same else (path[:(_shared(before[0], path) + 1) * STEP], -2**63))
    return cuts


class Skeleton:
    """The trie of the splitters' paths; parents are numbered before their children."""

    def __init__(self, cuts: list[tuple[bytes, int]]):
        self.child: dict[tuple[int, bytes], int] = {}
        self.parent, self.depth, self.size = [-1], [0], [0]
        for path, _ in cuts:
            at = 0
            for i in range(0, len(path), STEP):
                step = path[i:i + STEP]
                if (at, step) not in self.child:
                    self.child[at, step] = len(self.parent)
                    self.parent.append(at)
                    self.depth.append(self.depth[at] + 1)
                    self.size.append(struct.unpack(">I", step[16:])[0])
                at = self.child[at, step]

    def totals(self, sums: dict[int, tuple]) -> list[tuple]:
        """``(node, conv_id, parent_conv_id, depth, *_SUMS)`` of each node, from its direct sums."""
        rows = [list(sums.get(i, (_NONE, 0, 0, 0, 0))) for i in range(len(self.parent))]
        for i in range(len(rows) - 1, -1, -1):
            own = rows[i]
            own[3] = own[3] if own[2] else 1
            own[4] += (own[1] - 1) * self.size[i]
            if i:
                up = rows[self.parent[i]]
                up[0] = min(up[0], own[0])
                up[2] += 1
                for k in (1, 3, 4):
                    up[k] += own[k]
        return [(i, r[0], rows[p][0] if i else None, d, *r[1:])
                for i, (r, p, d) in enumerate(zip(rows, self.parent, self.depth, strict=True))]


class _Walk:
    """Nodes of the sorted conversations of one shard, parents before their children."""

    def __init__(self, skeleton: Skeleton, flush: int, endings: int):
        self.skeleton, self.flush, self.endings = skeleton, flush, endings
        self.before = b""
        self.path = [0]  # the open nodes, root first
        self.start([0])

    def start(self, marks: list[int]) -> None:
        """Begin anew with only the given skeleton nodes open."""
        self.mark, self.up = marks, [i - 1 for i in range(len(marks))]
        self.depth, self.size = list(range(len(marks))), [0] * len(marks)
        self.ends: dict[int, list[int]] = {}
        self.path = list(range(len(marks)))

    def add(self, path: bytes, key: int) -> pa.RecordBatch | None:
        """Enter one conversation; returns finished rows now and then."""
        done = None
        if path != self.before:
            same = _shared(self.before, path)
            del self.path[same + 1:]
            if len(self.up) > self.flush and self.mark[self.path[-1]] >= 0:
                marks = [self.mark[i] for i in self.path]
                done = self.finish()
                self.start(marks)
            for i in range(same * STEP, len(path), STEP):
                step, up = path[i:i + STEP], self.path[-1]
                self.mark.append(self.skeleton.child.get((self.mark[up], step), -1) if self.mark[up] >= 0 else -1)
                self.path.append(len(self.up))
                self.up.append(up)
                self.depth.append(i // STEP + 1)
                self.size.append(struct.unpack(">I", step[16:])[0])
            self.before = path
        self.ends.setdefault(self.path[-1], []).append(key)
        return done

    def finish(self) -> pa.RecordBatch:
        """All nodes: whole ones outside the skeleton, direct sums of those in it."""
        many = len(self.up)
        low, convs, kids, leaves, saved = [_NONE] * many, [0] * many, [0] * many, [0] * many, [0] * many
        for i, keys in self.ends.items():
            low[i], convs[i] = keys[0], len(keys)
        for i in range(many - 1, 0, -1):
            if self.mark[i] < 0:
                up = self.up[i]
                saved[i] += (convs[i] - 1) * self.size[i]
                leaves[i] = leaves[i] or 1
                low[up] = min(low[up], low[i])
                convs[up] += convs[i]
                kids[up] += 1
                leaves[up] += leaves[i]
                saved[up] += saved[i]
        rows = []
        for i, (mark, up) in enumerate(zip(self.mark, self.up, strict=True)):
            if mark < 0:
                above = self.mark[up]
                rows.append((None, above if above >= 0 else None, low[i], None if above >= 0 else low[up],
                             self.depth[i], convs[i], kids[i], leaves[i], saved[i], None))
            elif convs[i]:
                rows.append((mark, None, low[i], None, self.depth[i], convs[i], kids[i], leaves[i], saved[i], None))
            keys = self.ends.get(i, ())
            rows += ((mark if mark >= 0 else None, None, low[i], None, self.depth[i], 0, 0, 0, 0, keys[k:k + self.endings])
                     for k in range(0, len(keys), self.endings))
        columns = zip(*rows, strict=True) if rows else [[]] * len(_ROWS)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ROWS, strict=True)],
                                          schema=_ROWS)


def prefix_trie(conversations: DataFrame, turns: str = "turns") -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the conversations that end at each of them.

    ``conversations`` has one row per conversation: ``conv_id`` (long) and its
    ``turns`` in order, an array of structs with ``role`` and ``text``. Members of a
    node are the conversations that start with its turns; all start with the root,
    which has none.

    Nodes: ``conv_id`` (the smallest member) and ``depth`` (number of turns), which
    together name a node; ``parent_conv_id``; ``n_convs`` members; ``n_children``;
    ``n_leaves`` and ``saved_bytes`` of the subtree, the node included. A node saves
    the bytes of its last text for every member but one.

    Endings: ``conv_id`` and ``depth`` of a node, and in ``conv_ids`` up to ``ENDINGS``
    conversations that have no further turn. A node with more of them has several
    rows; ids ascend within and, by their first id, between them.

    Rows without ``conv_id`` are left out. NULL or empty ``turns`` end at the root. NULL
    for a role or text counts as empty; texts are read whole. A row that comes twice
    counts twice. Without rows there is no node. Other columns are ignored, whatever
    their names.
    """
    spark = conversations.sparkSession
    paths = stored_rows(conversations.filter(F.col("conv_id").isNotNull()).select(
        _path(F.col(turns)).alias("path"), F.col("conv_id").cast("long").alias("conv_id")), "prefix-trie")
    rows, steps = paths.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("path") / STEP + 1), F.lit(0))).first()
    shared = min(int(spark.conf.get("spark.sql.shuffle.partitions")), int(steps) // 100)
    shards = max(1, shared, math.ceil(steps / SHARD_TURNS))
    every = max(1, rows // (SAMPLE * shards))
    sample = paths.filter(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0).collect() if shards > 1 else []
    cuts = splitters([(bytes(r.path), r.conv_id) for r in sample], shards)
    skeleton = Skeleton(cuts)
    shared_state = spark.sparkContext.broadcast((cuts, skeleton))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts, _ = shared_state.value
        for batch in batches:
            keys = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([bisect_right(cuts, k) for k in keys], pa.int32()), *batch.columns],
                names=["shard", "path", "conv_id"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Walk(shared_state.value[1], FLUSH, ENDINGS)
        for batch in batches:
            for path, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if done := found.add(path, key):
                    yield done
        yield found.finish()

    shard_rows = (
        paths.mapInArrow(deal, "shard int, path binary, conv_id long")
        .repartitionById(len(cuts) + 1, "shard").select("path", "conv_id")
        .sortWithinPartitions("path", "conv_id"))
    found = stored_rows(shard_rows.mapInArrow(walk, _SCHEMA), "prefix-trie")

    partial = (found.filter(F.col("node").isNotNull() & F.col("conv_ids").isNull()).groupBy("node")
               .agg(F.min("conv_id"), *(F.sum(c) for c in _SUMS)))
    sums = {r[0]: tuple(r[1:]) for r in partial.collect()}  # one row per skeleton node
    tops = spark.createDataFrame(
        skeleton.totals(sums) if rows else [],
        "node int, conv_id long, parent_conv_id long, depth long, " + ", ".join(f"{c} long" for c in _SUMS))
    names = tops.select(F.col("node").alias("top"), F.col("conv_id").alias("top_conv_id"))
    names = F.broadcast(names) if len(skeleton.parent) <= BROADCAST else names
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS]
    whole = found.filter(F.col("node").isNull() & F.col("conv_ids").isNull())
    whole = whole.join(names, F.col("parent") == F.col("top"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id"))
    endings = found.filter(F.col("conv_ids").isNotNull()).join(names, F.col("node") == F.col("top"), "left")
    return (whole.select(*columns).unionByName(tops.select(*columns)),
            endings.select(F.coalesce("top_conv_id", "conv_id").alias("conv_id"), "depth", "conv_ids"))
