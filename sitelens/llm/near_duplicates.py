"""Near duplicates: documents linked by the Jaccard similarity of their five-word shingles.

Documents and shingles form a sparse matrix; its product with its own transpose holds the
overlaps of all pairs. Only the part that can hold a link is computed:

1. Documents with equal sets become one row.
2. Two similar sets must share one of the first few of their shingles in any common order
   (the rarest come first here). Only these entries enter the product, in blocks by shingle.
3. In each block every set is first paired with one set of the block. The pairs' overlaps are
   counted in full and give links and groups. Then the pairs between different groups of a
   block follow, without those whose sizes and places leave too little room for the overlap.

Pairs within a group need no count, as they cannot change the groups. No pair that could is
left out, so the groups are exact.

How often shingles occur is counted over all documents in a table of fixed size, and only
decides their order. Texts without a word have no shingles and no links; with fewer than five
words, the whole text is the one shingle. Rows that repeat or share a key fall into one group
if their texts do. Only the key and the text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.words import FOLDED, WHITE, Texts, mix, repeated, runs, texts, words
from sitelens.operators.components import connected_components
from sitelens.operators.iterative import RoundStore

SHINGLE = 5
PERCENT = 80
COUNTERS = 1 << 24
SLICES = 64  # of the counters, when those of all tasks are added up
PARTS = 128  # by hash, for the bound on overlaps
MARKS = 1 << 26  # bits of the table that tells which sets are in a pair


def shingle_sets(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document and hash of each distinct shingle, by document; the size and the id of each set."""
    w = words(t, ~WHITE[t.data], FOLDED)
    count = np.bincount(w.doc, minlength=len(t))
    doc, key = [], []
    for k in range(1, SHINGLE + 1):
        if k < SHINGLE and not (count == k).any():
            continue
        first, hashes = runs(w, k)
        use = np.ones(len(first), dtype=bool) if k == SHINGLE else count[w.doc[first]] == k
        doc.append(w.doc[first][use])
        key.append(hashes[use])
    doc, key = np.concatenate(doc), np.concatenate(key)
    _, again = repeated(doc, key)
    doc, key = doc[~again], key[~again]
    order = np.argsort(doc, kind="stable")
    doc, key = doc[order], key[order]
    size = np.bincount(doc, minlength=len(t))
    name = np.zeros(len(t), np.uint64)
    if len(doc):
        full = np.flatnonzero(size)
        name[full] = mix(np.add.reduceat(mix(key), np.searchsorted(doc, full)) + size[full].astype(np.uint64))
    return doc, key, size, name.view(np.int64)


def _new(name: np.ndarray, size: np.ndarray, seen: set[int]) -> np.ndarray:
    """Marks the first document of each set in this task."""
    out = np.zeros(len(name), dtype=bool)
    for i in np.flatnonzero(size):
        if (n := int(name[i])) not in seen:
            seen.add(n)
            out[i] = True
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set of every row; at the end, this task's counters in compressed slices."""
    names = ["key", "size", "set_id", "profile", "slice", "hits"]
    counts, seen, kind = np.zeros(COUNTERS, np.uint32), set(), None
    for batch in batches:
        kind = batch.column(0).type
        for t in texts(batch.column(1)):
            doc, key, size, name = shingle_sets(t)
            new = _new(name, size, seen)
            np.add.at(counts, (key[new[doc]] % np.uint64(COUNTERS)).astype(np.int64), np.uint32(1))
            part = np.bincount(doc * PARTS + (key >> np.uint64(57)).astype(np.int64), minlength=len(t) * PARTS)
            profile = [row.tobytes() if use else None for row, use in zip(part.astype("<u4").reshape(-1, PARTS), new)]
            yield pa.record_batch([batch.column(0).slice(t.first, len(t)), pa.array(size), pa.array(name),
                                   pa.array(profile, pa.binary()), pa.nulls(len(t), pa.int64()),
                                   pa.nulls(len(t), pa.binary())], names)
    if seen:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        hits = [squeeze(part.view(np.uint8).reshape(-1, 4).T.tobytes()) for part in np.split(counts, SLICES)]
        none = pa.nulls(SLICES, pa.int64())
        yield pa.record_batch([pa.nulls(SLICES, kind), none, none, pa.nulls(SLICES, pa.binary()),
                               pa.array(range(SLICES)), pa.array(hits, pa.binary())], names)


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of each slice over all tasks, as steps of a quarter of a power of two."""
    totals: dict[int, np.ndarray] = {}
    expand = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for part, hits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            planes = np.frombuffer(expand(hits), np.uint8).reshape(4, -1)
            counts = np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)
            totals[part] = totals[part] + counts if part in totals else counts
    steps = [(4 * np.log2(1 + t)).astype(np.uint8).tobytes() for t in totals.values()]
    yield pa.record_batch([pa.array(totals, pa.int64()), pa.array(steps, pa.binary())], ["slice", "levels"])


def _leading(levels):
    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shingles of each set that a similar set must share one of."""
        seen: set[int] = set()
        for batch in batches:
            for t in texts(batch.column(0)):
                doc, key, size, name = shingle_sets(t)
                use = _new(name, size, seen)[doc]
                doc, key = doc[use], key[use]
                level = levels.value[(key % np.uint64(COUNTERS)).astype(np.int64)]
                order = np.lexsort((key, level, doc))
                doc, key = doc[order], key[order]
                place = np.arange(len(doc)) - np.searchsorted(doc, doc)
                use = place <= size[doc] - (PERCENT * size[doc] + 99) // 100
                doc = doc[use]
                yield pa.record_batch([pa.array(key[use].view(np.int64)), pa.array(name[doc]), pa.array(size[doc]),
                                       pa.array(place[use])], ["shingle", "set_id", "size", "place"])

    return leading


def _members(marks):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The whole sets that are marked."""
        seen: set[int] = set()
        for batch in batches:
            for t in texts(batch.column(0)):
                doc, key, size, name = shingle_sets(t)
                bit = name % MARKS
                use = _new(name, size, seen) & ((marks.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0)
                ends = np.concatenate([[0], np.cumsum(size[use])]).astype(np.int32)
                items = pa.ListArray.from_arrays(pa.array(ends), pa.array(key[use[doc]].view(np.int64)))
                yield pa.record_batch([pa.array(name[use]), items], ["set_id", "items"])

    return members


def _possible(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pairs whose overlap can reach the threshold, going by how many shingles each part of the sets has."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u4").reshape(-1, PARTS) for i in (2, 3))
            overlap, total = np.minimum(x, y).sum(axis=1, dtype=np.int64), (x.sum(axis=1) + y.sum(axis=1)).astype(np.int64)
            yield batch.select([0, 1]).filter(pa.array((100 + PERCENT) * overlap >= PERCENT * total))

    a = profiles.select(F.col("set_id").alias("a"), F.col("profile").alias("profile_a"))
    b = profiles.select(F.col("set_id").alias("b"), F.col("profile").alias("profile_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "profile_a", "profile_b").mapInArrow(bound, "a long, b long")


def _links(documents: DataFrame, text: str, pairs: DataFrame) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose full overlap reaches the threshold."""
    spark = documents.sparkSession
    ends = pairs.select(F.explode(F.array("a", "b")).alias("end")).select(F.pmod("end", F.lit(MARKS)).alias("slot"))
    bits = ends.groupBy(F.expr("bitmap_bucket_number(slot + 1)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(slot + 1))").alias("bits")).toArrow().to_pylist()
    marks = np.zeros(MARKS // 8, np.uint8)
    for row in bits:
        part = np.frombuffer(row["bits"], np.uint8)
        marks[(row["bucket"] - 1) * len(part):row["bucket"] * len(part)] = part
    sets = documents.select(text).mapInArrow(_members(spark.sparkContext.broadcast(marks)),
                                             "set_id long, items array<long>").dropDuplicates(["set_id"])
    left = sets.select(F.col("set_id").alias("a"), F.col("items").alias("items_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("items").alias("items_b"))
    shared = F.size(F.array_intersect("items_a", "items_b"))
    union = F.size("items_a") + F.size("items_b") - F.col("shared")
    return (pairs.join(left, "a").join(right, "b").select("a", "b", shared.alias("shared"), "items_a", "items_b")
            .where(100 * F.col("shared") >= PERCENT * union).select("a", "b"))


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row; the component is its smallest key."""
    spark = documents.sparkSession
    store = RoundStore(spark, "near-duplicates", keep=99)
    kind = documents.schema[key].dataType.simpleString()
    found = store.save(documents.select(key, text).mapInArrow(
        _measure, f"key {kind}, size long, set_id long, profile binary, slice long, hits binary"))
    profiles = found.where("profile is not null").select("set_id", "profile").dropDuplicates(["set_id"])
    levels = np.zeros(COUNTERS, np.uint8)
    counted = found.where("slice is not null").select("slice", "hits").repartition(SLICES, "slice")
    for row in counted.mapInArrow(_levels, "slice long, levels binary").toArrow().to_pylist():
        part = np.frombuffer(row["levels"], np.uint8)
        levels[row["slice"] * len(part):(row["slice"] + 1) * len(part)] = part

    block = Window.partitionBy("shingle")
    entries = documents.select(text).mapInArrow(
        _leading(spark.sparkContext.broadcast(levels)), "shingle long, set_id long, size long, place long")
    # Others are compared with the set in which the fewest shingles come before the shared one: changes
    # put rare shingles in front, so that this is the least changed of several copies.
    shared = store.save(entries.withColumns({
        "center": F.min(F.struct("place", "set_id", "size")).over(block),
        "low": F.min("set_id").over(block), "high": F.max("set_id").over(block)})
        .where("low < high").drop("low", "high"))

    stars = shared.alias("s").where("s.set_id != center.set_id").where(_room("s", "center")).select(
        F.least("center.set_id", "s.set_id").alias("a"), F.greatest("center.set_id", "s.set_id").alias("b")).distinct()
    stars = store.save(_possible(stars, profiles))
    links = store.save(_links(documents, text, stars))
    group = _groups(links)

    # Dealt out by set before repeated entries go, so that the groups join without another shuffle.
    grouped = shared.drop("center").repartition("set_id").distinct().join(group, "set_id", "left").withColumn(
        "group", F.coalesce("group", "set_id"))
    mixed = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    grouped = store.save(grouped.join(mixed.select("shingle"), "shingle", "left_semi"))
    across = store.save(_possible(_across(grouped), profiles))
    more = store.save(_links(documents, text, across))
    if not more.isEmpty():
        group = _groups(links.union(more))

    rows = found.where("slice is null").select("key", "size", F.when(F.col("size") > 0, F.col("set_id")).alias("set_id"))
    sets = rows.where("size > 0").groupBy("set_id").agg(F.min("key").alias("first")).join(group, "set_id", "left")
    sets = sets.withColumn("group", F.coalesce("group", "set_id"))
    smallest = sets.groupBy("group").agg(F.min("first").alias("component"))
    sets = sets.join(smallest, "group").select("set_id", "component")
    return rows.join(sets, "set_id", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "key").alias("component_id"))


def _room(a: str, b: str) -> Column:
    """Whether the sizes, and what follows the shared shingle in both orders, allow the overlap."""
    rest = f"least({a}.size - {a}.place, {b}.size - {b}.place)"
    return F.expr(f"100 * least({a}.size, {b}.size) >= {PERCENT} * greatest({a}.size, {b}.size)"
                  f" and {100 + PERCENT} * {rest} >= {PERCENT} * ({a}.size + {b}.size)")


def _across(grouped: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of sets that share a shingle and have room for a link, but are in different groups.

    All sets of one size and place have the same room, so these are paired first. That skips whole blocks
    of pairs that share a template but leave no room, and blocks that lie within one group. Both sides of
    each join read the same rows, so Spark shuffles them once.
    """
    cells = grouped.repartition("shingle").groupBy("shingle", "size", "place").agg(
        F.min("group").alias("low"), F.max("group").alias("high"))
    x, y = cells.alias("x"), cells.alias("y")
    fitting = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.low") < F.col("y.high")) & _room("x", "y")).select(
        "x.shingle", "x.size", "x.place", F.col("y.size").alias("other_size"), F.col("y.place").alias("other_place"))
    first = grouped.alias("s").join(fitting.alias("f"), [F.col(f"s.{c}") == F.col(f"f.{c}") for c in ("shingle", "size", "place")])
    both = first.join(grouped.alias("o"), (F.col("f.shingle") == F.col("o.shingle")) & (F.col("f.other_size") == F.col("o.size"))
                      & (F.col("f.other_place") == F.col("o.place")) & (F.col("s.group") < F.col("o.group")))
    return both.select(F.least("s.set_id", "o.set_id").alias("a"), F.greatest("s.set_id", "o.set_id").alias("b")).distinct()


def _groups(links: DataFrame) -> DataFrame:
    """``(set_id, group)`` for the sets that have a link."""
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return connected_components(ends, links, src="a", dst="b").select(
        F.col("id").alias("set_id"), F.col("component").alias("group"))


def keep_one_per_group(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows whose key names their group, with all columns; of rows with equal key and text one stays."""
    first = near_duplicate_groups(documents, key, text).where(F.col("component_id").eqNullSafe(F.col(key)))
    first = first.select(F.struct(F.col(key).alias("key")).alias("first_of_group")).distinct()
    rows = documents.join(first, F.struct(F.col(key).alias("key")) == F.col("first_of_group"), "left_semi")
    columns = rows.columns
    return (rows.select(F.struct(*columns).alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"))
            .dropDuplicates(["key", "text_hash"]).select("row.*"))
