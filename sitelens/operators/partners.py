"""The best partners of each id: those it meets most often through common keys.

The pairs that meet grow with the square of the longest lists. So only the lists travel: each goes once to every
block of ids that needs it, and a block counts its pairs and ranks them where they arise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 64                # of the ids that get partners
LINKS_TOGETHER = 8_000_000  # of the possible partners, in one block
PAIRS_TOGETHER = 2_000_000  # counted at once


def packed_ids(links: DataFrame, key: str, of: Column, size: Column | None = None) -> DataFrame:
    """``(key, a_block, a, a_size)``: for each key of ``links`` the ids ``of`` that get partners, by block."""
    return _packed(links, key, of, size, "a", BLOCKS)


def packed_partners(links: DataFrame, key: str, of: Column, size: Column | None = None) -> DataFrame:
    """``(key, b_block, b, b_size)``: for each key the possible partners ``of``, in as many blocks as their number asks for."""
    return _packed(links, key, of, size, "b", -(-links.count() // LINKS_TOGETHER) or 1)


def _block(of: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(of), F.lit(blocks))


def _packed(links: DataFrame, key: str, of: Column, size: Column | None, name: str, blocks: int) -> DataFrame:
    entry = F.struct(of.alias("id"), (F.lit(0) if size is None else size).cast("long").alias("size"))
    return (links.where(of.isNotNull()).groupBy(key, _block(of, blocks).alias(f"{name}_block"))
            .agg(F.collect_list(entry).alias("ids"))
            .select(key, f"{name}_block", F.col("ids.id").alias(name), F.col("ids.size").alias(f"{name}_size")))


def known_partners(partners: DataFrame, key: str) -> DataFrame:
    """Rows for ``best_partners`` that keep each key from getting the ``partners`` packed under it."""
    return partners.select(_block(F.col(key), BLOCKS).alias("a_block"), F.array(key).alias("a"),
                           F.array(F.lit(0).cast("long")).alias("a_size"), "b_block", "b", "b_size", F.lit(True).alias("known"))


def best_partners(met: DataFrame, k: int, share: bool = False) -> DataFrame:
    """``(a, rank, b, common, score)``: for each id of the ``a`` lists the ``k`` others that stand in ``b`` of most of its rows.

    ``met`` joins packed ids and packed partners. With ``share`` the score is the share of common keys in the keys
    of either, which the sizes give; else it is their number. Equal scores go by ``common``, then by ascending ``b``.
    Pairs of rows with ``known`` set are left out.
    """
    if "known" not in met.columns:
        met = met.withColumn("known", F.lit(False))

    def best(rows: pa.Table) -> pa.Table:
        return _best_of_block(rows, k, share)

    found = (met.select("a_block", "b_block", "a", "a_size", "b", "b_size", "known").groupBy("a_block", "b_block")
             .applyInArrow(best, "a long, b long, common long, score double"))
    order = Window.partitionBy("a").orderBy(F.desc("score"), F.desc("common"), "b")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("a", "rank", "b", "common", "score")


def _ids(rows: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many ids each row lists, the distinct ids with their sizes, and the place of each listed id among them."""
    lists = pa.concat_arrays(rows.column(name).chunks)
    sizes = pa.concat_arrays(rows.column(f"{name}_size").chunks).flatten().to_numpy()
    ids, first, places = np.unique(lists.flatten().to_numpy(), return_index=True, return_inverse=True)
    return pc.list_value_length(lists).to_numpy().astype(np.int64), ids, sizes[first], places


def _counted(pairs: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers below ``most`` in ``pairs``, ascending, and how often each occurs."""
    if most > 4 * len(pairs):
        return np.unique(pairs, return_counts=True)
    counts = np.bincount(pairs, minlength=most)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _best_of_block(rows: pa.Table, k: int, share: bool) -> pa.Table:
    known = rows.column("known").to_numpy()
    rows = rows.take(np.argsort(known, kind="stable")) if known.any() else rows
    counting = len(known) - int(known.sum())  # the known rows come last
    a_lengths, a_ids, a_sizes, a = _ids(rows, "a")
    b_lengths, b_ids, b_sizes, b = _ids(rows, "b")
    starts = np.cumsum(b_lengths) - b_lengths
    order = np.argsort(a, kind="stable")
    a, row = a[order], np.repeat(np.arange(len(a_lengths)), a_lengths)[order]
    begins = np.searchsorted(a, np.arange(len(a_ids) + 1))
    pairs_before = np.concatenate([[0], np.cumsum(b_lengths[row])])[begins]

    def pairs(a: np.ndarray, row: np.ndarray) -> np.ndarray:
        lengths = b_lengths[row]
        at = np.repeat(starts[row] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.repeat(a * len(b_ids), lengths) + b[at]

    found, low = [], 0
    while low < len(a_ids):
        high = max(low + 1, int(np.searchsorted(pairs_before, pairs_before[low] + PAIRS_TOGETHER, "right")) - 1)
        part = slice(begins[low], begins[high])
        some, its_row = a[part] - low, row[part]
        counts = its_row < counting
        pair, common = _counted(pairs(some[counts], its_row[counts]), (high - low) * len(b_ids))
        new = a_ids[low + pair // len(b_ids)] != b_ids[pair % len(b_ids)]
        if not counts.all():
            new &= ~np.isin(pair, pairs(some[~counts], its_row[~counts]))
        pair, common = pair[new], common[new]
        one, other = low + pair // len(b_ids), pair % len(b_ids)
        score = common / (a_sizes[one] + b_sizes[other] - common) if share else common.astype(np.float64)
        ends = np.searchsorted(one, np.arange(low, high + 1))
        best = np.concatenate([begin + _highest(score[begin:end], common[begin:end], k) for begin, end in zip(ends, ends[1:])])
        found.append((a_ids[one[best]], b_ids[other[best]], common[best], score[best]))
        low = high
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b", "common", "score"])


def _highest(score: np.ndarray, common: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores; of equal ones those with the most in common, then the first."""
    if len(score) <= k:
        return np.arange(len(score))
    least = np.partition(score, -k)[-k]
    above, equal = np.flatnonzero(score > least), np.flatnonzero(score == least)
    return np.concatenate([above, equal[np.argsort(-common[equal], kind="stable")[:k - len(above)]]])
