"""The tree of shared beginnings of conversations.

A node stands for a beginning that some conversations have in common: the same first turns, by
speaker and text. The root has no turns. The tree tells what a cache of prefixes would save.

Every conversation becomes a path: one record of a digest and a word count for each turn. Paths are
sorted into shards by range, so the conversations of a node lie next to each other. Only a node on
the path where one shard ends and the next begins can reach into several shards. The tree of these
splitting paths, the skeleton, is sent to every task as two numbers per shard: how many turns its
first path shares with the path before it, and with its own last path. A task finishes all other
nodes of its shard in one pass. It sends its part of each skeleton node on, and these parts are added up.

A null speaker or text counts as empty. Turns are ordered by number, null first, then by digest.
Repeated rows are repeated turns. Rows without a conversation are left out, and without any
conversation there is no node. Of each turn a task holds only its record, so the turns of one
conversation need about 40 bytes each in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.session import checkpoint_root, scratch_path

RECORD = 20  # bytes for each turn in a path: 16 of the digest and 4 of the number of words
WORD = r"[^\x20\x09-\x0D]+"
ROWS = 10_000  # in an Arrow batch

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_record(speaker: Column, text: Column) -> Column:
    """Digest and word count of one turn."""
    speaker, text = F.coalesce(speaker, F.lit("")), F.coalesce(text, F.lit(""))
    said = F.concat(F.length(speaker).cast("string"), F.lit(":"), speaker, text)
    return F.unhex(F.concat(F.md5(said.cast("binary")), F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0")))


def conversation_paths(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                       text: str = "text") -> DataFrame:
    """``(key, path)``: the records of a conversation's turns, in order."""
    said = F.struct(F.col(turn).alias("turn"), turn_record(F.col(speaker), F.col(text)).alias("record"))
    ordered = (turns.where(F.col(conversation).isNotNull()).select(F.col(conversation).alias("key"), said.alias("said"))
               .groupBy("key").agg(F.sort_array(F.collect_list("said")).alias("said")))
    return ordered.select("key", F.unhex(F.array_join(F.transform("said", lambda s: F.hex(s["record"])), "")).alias("path"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    low, high = 0, min(len(a), len(b)) // RECORD
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * RECORD:middle * RECORD] == b[low * RECORD:middle * RECORD]:
            low = middle
        else:
            high = middle - 1
    return low


def _shard_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = last = None
    for batch in batches:
        if len(batch):
            last = batch.column(0)[len(batch) - 1].as_py()
            first = batch.column(0)[0].as_py() if first is None else first
    if first is not None:
        yield pa.record_batch([[TaskContext.get().partitionId()], [first], [last]], ["shard", "first", "last"])


def _joints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, last, before = (batch.column(c).to_pylist() for c in ("first", "last", "before"))
        joint = [-1 if b is None else shared_turns(b, a) for a, b in zip(first, before)]
        yield pa.record_batch([batch.column("shard"), pa.array(joint, pa.int64()),
                               pa.array(map(shared_turns, first, last), pa.int64())], ["shard", "joint", "across"])


def splitter_skeleton(sorted_paths: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard that has paths, in order, the turns that its first path shares with the path before
    it (-1 for the first shard) and with its last path. Sorted paths with the turns that neighbours share
    are the tree of these paths."""
    ends = sorted_paths.select("path").mapInArrow(_shard_ends, "shard long, first binary, last binary")
    pairs = ends.withColumn("before", F.lag("last").over(Window.orderBy("shard")))
    rows = pairs.mapInArrow(_joints, "shard long, joint long, across long").collect()
    return {shard: (joint, across) for shard, joint, across in sorted(rows)}


class Node:
    """What one shard knows of one beginning."""

    __slots__ = ("words", "earlier", "smallest", "counts", "ends", "waiting")

    def __init__(self, words: int, earlier: bool):
        self.words = words
        self.earlier = earlier  # an earlier shard has conversations of this node too
        self.smallest = None
        self.counts = [0, 0, 0, 0]
        self.ends: list[str] = []
        self.waiting: list[tuple] = []  # finished children that still need this node's smallest conversation


class ShardScan:
    """One pass over the sorted paths of a shard. Finished nodes, and parts of skeleton nodes, are in ``done``.

    A row is ``(smallest, depth, parent, parent_shard, node_shard, shard, counts.., ends)``. A skeleton node
    is known by the first shard that has it and by its depth; for finished nodes ``node_shard`` is null.
    """

    def __init__(self, shard: int, skeleton: dict[int, tuple[int, int]]):
        self.shard = shard
        order = list(skeleton)
        at = order.index(shard)
        self.before = skeleton[shard][0]
        self.after = skeleton[order[at + 1]][0] if at + 1 < len(order) else -1
        self.owners = []  # the first shard of each node that earlier shards have too
        for depth in range(self.before + 1):
            first = at - 1
            while min(skeleton[order[first]]) >= depth:
                first -= 1
            self.owners.append(order[first])
        self.open: list[Node] = []
        self.path = b""
        self.done: list[tuple] = []

    def owner(self, depth: int) -> int:
        return self.owners[depth] if self.open[depth].earlier else self.shard

    def add(self, key, path: bytes) -> None:
        if self.open:
            keep = shared_turns(self.path, path)
            while len(self.open) > keep + 1:
                self.close(False)
        fresh = not self.open
        for depth in range(len(self.open), len(path) // RECORD + 1):
            words = int.from_bytes(path[depth * RECORD - 4:depth * RECORD], "big") if depth else 0
            self.open.append(Node(words, fresh and depth <= self.before))
        top = self.open[-1]
        top.counts[0] += 1
        top.smallest = key if top.smallest is None else min(top.smallest, key)
        top.ends.append(str(key))
        self.path = path

    def finish(self) -> None:
        while self.open:
            self.close(len(self.open) - 1 <= self.after)

    def close(self, continues: bool) -> None:
        depth = len(self.open) - 1
        node_shard = self.owner(depth) if continues or self.open[depth].earlier else None
        node = self.open.pop()
        size, _, leaves, _ = counts = node.counts
        counts[2] = leaves or int(not continues)
        counts[3] += (size - (not node.earlier)) * node.words
        parent = self.open[-1] if depth else None
        if parent:
            parent.smallest = node.smallest if parent.smallest is None else min(parent.smallest, node.smallest)
            for i, n in enumerate((size, int(not node.earlier), counts[2], counts[3])):
                parent.counts[i] += n
        ends = ",".join(node.ends)
        if node_shard is None:
            self.done += [(*row[:2], node.smallest, *row[3:]) for row in node.waiting]
            ends = hashlib.sha256(ends.encode()).hexdigest()
        else:
            self.done += [(*row[:3], node_shard, *row[4:]) for row in node.waiting]
        row = (node.smallest, depth, None, None, node_shard, self.shard, *counts, ends)
        if node_shard is not None:
            self.done.append((*row[:3], self.owner(depth - 1) if parent else None, *row[4:]))
        elif parent:
            parent.waiting.append(row)
        else:
            self.done.append(row)


def _add_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Skeleton nodes from their parts, which come sorted by node, then by shard."""
    for _, parts in groupby(rows, key=lambda row: (row[4], row[1])):
        total, digest = None, hashlib.sha256()
        for part in parts:
            if total is None:
                total, some = list(part), False
            else:
                total[0] = min(total[0], part[0])
                total[6:10] = [a + b for a, b in zip(total[6:10], part[6:10])]
            if part[10]:
                digest.update(("," * some + part[10]).encode())
                some = True
        yield (*total[:10], digest.hexdigest())


def prefix_tree(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                text: str = "text", conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: its smallest conversation and its depth, which name it together, and

    - ``parent_<conversation>``: the smallest conversation of the node above; null for the root,
    - ``n_convs``, ``n_children``: conversations that begin so, and different next turns among them,
    - ``n_leaves``: nodes without children in the subtree,
    - ``saved_tokens``: words that need no second reading if every node of the subtree is read once,
    - ``ends_sha256``: a digest of the sorted conversations that end here, to compare two versions of a corpus.

    ``conversations`` may list keys in a column named like ``conversation``, also some without any turn.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = conversation_paths(turns, conversation, turn, speaker, text)
    if conversations is not None:
        keys = conversations.select(F.col(conversation).alias("key")).dropna().distinct()
        paths = keys.join(paths, "key", "full").select("key", F.coalesce("path", F.lit(b"")).alias("path"))
    ordered = (paths.select("path", "key").repartitionByRange(shards, "path", "key")
               .sortWithinPartitions("path", "key").checkpoint())
    skeleton = spark.sparkContext.broadcast(splitter_skeleton(ordered))

    key = ordered.schema["key"].dataType.simpleString()
    schema = (f"smallest {key}, depth int, parent {key}, parent_shard int, node_shard int, shard int, "
              + ", ".join(f"{c} long" for c in COUNTS) + ", ends string")
    names = [part.split()[0] for part in schema.split(", ")]

    def batches_of(rows: list[tuple], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        kinds = [kind, pa.int32(), kind, *[pa.int32()] * 3, *[pa.int64()] * 4, pa.string()]
        for at in range(0, len(rows), ROWS):
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows[at:at + ROWS]), kinds)], names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = kind = None
        for batch in batches:
            if len(batch):
                state = state or ShardScan(TaskContext.get().partitionId(), skeleton.value)
                kind = batch.column(1).type
                for path, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    state.add(name, path)
                yield from batches_of(state.done, kind)
                state.done = []
        if state:
            state.finish()
            yield from batches_of(state.done, kind)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                kinds.append(batch.column(0).type)
                yield from zip(*(c.to_pylist() for c in batch.columns))

        for node in _add_parts(rows()):
            yield from batches_of([node], kinds[0])

    def saved(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    found = saved(ordered.mapInArrow(scan, schema), "prefix-tree-shards")
    parts = found.where(F.col("node_shard").isNotNull())
    whole = saved(parts.repartition("node_shard", "depth").sortWithinPartitions("node_shard", "depth", "shard")
                  .mapInArrow(add_up, schema), "prefix-tree-skeleton")
    local = found.where(F.col("node_shard").isNull())
    above = whole.select(F.col("node_shard").alias("parent_shard"), (F.col("depth") + 1).alias("depth"),
                         F.col("smallest").alias("found"))
    below = (local.where(F.col("parent_shard").isNotNull()).unionByName(whole).drop("parent")
             .join(above, ["parent_shard", "depth"], "left").withColumnRenamed("found", "parent"))
    nodes = local.where(F.col("parent_shard").isNull()).unionByName(below)
    return nodes.select(F.col("smallest").alias(conversation), "depth", F.col("parent").alias(f"parent_{conversation}"),
                        *COUNTS, F.col("ends").alias("ends_sha256"))
