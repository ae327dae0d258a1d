"""The best documents for each item of a query set, by weighted terms.

A term is a run of letters and digits, where every character outside ASCII counts as a letter and only
A-Z are lower-cased. Rare terms weigh more, repeats in a document count less and less, and long
documents are marked down. All scores are whole numbers.

Terms are dealt out to owners, from the rarest to the most common. A bundle holds one item and the
scores so far of the documents of one block. It passes through the owners one after another; each meets
it with the postings of its own terms in that block and adds what they contribute. A document leaves
the bundle as soon as all later terms together cannot bring it among the best of its block. Since rare
terms come first, few scores travel on. At the end the best of all blocks are ranked.

Null text has no terms. Rows with the same document key are parts of one document: each is weighed by
itself, and their scores add up. Items with the same key are one text. Rows without a key are left out.
Document keys must be whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.words import FOLDED, LETTER, texts, words
from sitelens.session import scratch_path

TERM = LETTER.copy()
TERM[ord("0"):ord("9") + 1] = TERM[0x80:] = True

OWNERS = (1 / 256, 1 / 16, 1.0)  # the largest share of documents that a term of each owner is in
CELL_BITS = 20  # of a term's hash, to look up whether and by whom it is owned
BLOCK = 4096  # documents
ITEMS = 1000  # that meet a block in one task

TERM_LISTS = "length long, terms array<long>, counts array<int>"


def _cells(terms: np.ndarray) -> np.ndarray:
    return terms.view(np.uint64) >> np.uint64(64 - CELL_BITS)


def _flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, and the row of each."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), lengths), column.flatten().to_numpy(zero_copy_only=False)


def _lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.ListArray:
    """A list column from values that are sorted by row."""
    return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32), pa.array(values))


def term_lists(rows: DataFrame, key: str, text: str, owned: Callable[[], np.ndarray] | None = None) -> DataFrame:
    """``(key, length, terms, counts)``: how often each text holds each term. ``length`` counts all terms;
    those whose cell has no owner are not listed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column(1)):
                w = words(t, TERM[t.data], FOLDED)
                doc, term = w.doc, w.hash.view(np.int64)
                if owned:
                    keep = owned()[_cells(term)] > 0
                    doc, term = doc[keep], term[keep]
                order = np.lexsort((term, doc))
                doc, term = doc[order], term[order]
                new = np.ones(len(doc), dtype=bool)
                new[1:] = (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])
                first = np.flatnonzero(new)
                times = np.diff(first, append=len(doc)).astype(np.int32)
                yield pa.record_batch([batch.column(0).slice(t.first, len(t)),
                                       pa.array(np.bincount(w.doc, minlength=len(t))),
                                       _lists(term[first], doc[first], len(t)), _lists(times, doc[first], len(t))],
                                      ["key", "length", "terms", "counts"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.where(F.col(key).isNotNull()).select(key, text).mapInArrow(count, f"key {kind}, {TERM_LISTS}")


class Impact:
    """What one posting is worth before its term's weight: more repeats help less, length is marked down."""

    def __init__(self, documents: int, terms: int):
        self.documents, self.terms = documents, terms

    def __call__(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        norm = 75 + 25 * length * self.documents // self.terms
        times = times.astype(np.int64)
        return 1_000_000_000 * times // (1000 * times + 12 * norm)


def best_documents(documents: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(item, rank, key, score)``: the ``k`` documents with the highest scores above 0 for each item,
    ranked from 1; equal scores by ascending key."""
    spark = documents.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, f"search-{name}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def owner_table(cells: DataFrame):
        """Who owns the terms of each cell, in a table of fixed size; 0 for nobody."""
        found, table = cells.toArrow(), np.zeros(1 << CELL_BITS, np.uint8)
        table[found.column("cell").to_numpy()] = found.column("owner").to_numpy()
        return spark.sparkContext.broadcast(table)

    cell = F.shiftrightunsigned("term", 64 - CELL_BITS).alias("cell")
    wanted = saved(term_lists(items, item, item_text).select("key", F.inline(F.arrays_zip("terms", "counts")))
                   .groupBy("key", F.col("terms").alias("term")).agg(F.sum("counts").alias("times")), "items")
    asked = owner_table(wanted.select(cell, F.lit(1).alias("owner")).distinct())
    postings = saved(term_lists(documents, key, text, lambda: asked.value), "postings")
    filled, total = postings.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    impact = Impact(filled, max(total, 1))

    def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, term = _flat(batch.column("terms"))
            worth = impact(_flat(batch.column("counts"))[1], batch.column("length").to_numpy()[row])
            order = np.argsort(term, kind="stable")
            term, first, held = np.unique(term[order], return_index=True, return_counts=True)
            most = np.maximum.reduceat(worth[order], first) if len(first) else worth
            yield pa.record_batch([term, held, most], ["term", "held", "most"])

    held = (postings.select("length", "terms", "counts").mapInArrow(term_counts, "term long, held long, most long")
            .groupBy("term").agg(F.sum("held").alias("held"), F.max("most").alias("most")))
    weight = F.floor(1000 * F.log((2 * F.lit(filled) + 2) / (2 * F.col("held") + 1)))
    weighed = saved(wanted.join(held, "term").select("key", "term", "held", "most", (weight * F.col("times")).alias("weight")),
                    "weights")
    by_share = F.lit(len(OWNERS))
    for n, share in reversed(list(enumerate(OWNERS[:-1], 1))):
        by_share = F.when(F.max("held") <= share * filled, n).otherwise(by_share)
    owners = owner_table(weighed.groupBy(cell).agg(by_share.alias("owner")))

    def postings_of(owner: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, term = _flat(batch.column("terms"))
                keep = owners.value[_cells(term)] == owner
                row, term, times = row[keep], term[keep], _flat(batch.column("counts"))[1][keep]
                some = np.unique(row)
                at = np.searchsorted(some, row)
                yield pa.record_batch([*(batch.column(c).take(pa.array(some)) for c in ("key", "length")),
                                       _lists(term, at, len(some)), _lists(times, at, len(some))],
                                      ["key", "length", "terms", "counts"])
        return select

    def add_scores(owner: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def add(bundles: pa.Table, block: pa.Table) -> pa.Table:
            row, term = _flat(block.column("terms"))
            worth = impact(_flat(block.column("counts"))[1], block.column("length").to_numpy()[row])
            names, place = np.unique(block.column("key").to_numpy(), return_inverse=True)
            order = np.argsort(term, kind="stable")
            term, worth, place = term[order], worth[order], place[row][order]
            found = []
            for terms, weights, most, docs, scores in zip(*(
                    [np.array(x, np.int64) for x in bundles.column(c).to_pylist()]
                    for c in ("terms", "weights", "most", "docs", "scores"))):
                belongs = owners.value[_cells(terms)]
                mine = belongs == owner
                sums = np.zeros(len(names), np.int64)
                lows, highs = (np.searchsorted(term, terms[mine], side) for side in ("left", "right"))
                for low, high, by in zip(lows, highs, weights[mine]):
                    np.add.at(sums, place[low:high], by * worth[low:high])
                got = np.flatnonzero(sums)
                docs, where = np.unique(np.concatenate([docs, names[got]]), return_inverse=True)
                total = np.zeros(len(docs), np.int64)
                np.add.at(total, where, np.concatenate([scores, sums[got]]))
                if len(docs) > k:
                    to_come = (weights * most)[belongs > owner].sum()
                    keep = total + to_come >= np.partition(total, -k)[-k]
                    docs, total = docs[keep], total[keep]
                found.append((docs, total))
            lists = [pa.array([f[i] for f in found], pa.list_(pa.int64())) for i in (0, 1)]
            return bundles.select(bundle_columns).append_column("docs", lists[0]).append_column("scores", lists[1])
        return add

    blocks, groups = -(-filled // BLOCK) or 1, -(-items.count() // ITEMS) or 1
    nothing = F.array().cast("array<long>")
    bundles = (weighed.groupBy(F.col("key").alias("item")).agg(F.collect_list(F.struct("term", "weight", "most")).alias("t"))
               .select("item", F.pmod(F.xxhash64("item"), F.lit(groups)).alias("items"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))).alias("block"),
                       F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"), F.col("t.most").alias("most"),
                       nothing.alias("docs"), nothing.alias("scores")))
    bundle_columns = bundles.columns[:-2]
    listed = postings.withColumn("key", F.col("key").cast("long"))
    for owner in range(1, len(OWNERS) + 1):
        own = (listed.mapInArrow(postings_of(owner), f"key long, {TERM_LISTS}")
               .withColumns({"items": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1))),
                             "block": F.pmod(F.xxhash64("key"), F.lit(blocks))}))
        bundles = (bundles.groupBy("items", "block").cogroup(own.groupBy("items", "block"))
                   .applyInArrow(add_scores(owner), bundles.schema))
    scored = bundles.select("item", F.inline(F.arrays_zip("docs", "scores"))).where("scores > 0")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("scores"), "docs"))
    return (scored.withColumn("rank", place).where(F.col("rank") <= k)
            .select(F.col("item").alias(item), "rank", F.col("docs").alias(key), F.col("scores").alias("score")))
