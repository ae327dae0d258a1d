"""Document fingerprints from closed syncmers.

Every run of ``RUN`` words is looked at by itself: it becomes an anchor if, of the shorter
runs inside it, the one with the smallest hash is the first or the last. No neighbour has a
say, so equal passages have equal anchors wherever they stand. Matched by hash and by the distance
between their positions, all anchors together show which passages texts share, and where
(``common_passages``). A fingerprint is a short summary: it keeps the smallest anchor hashes of a
text, and two of them estimate which share of their anchors two texts have in common.

Words end at white space. Characters of scripts without spaces between words, such as Chinese,
Japanese and Thai, are words of their own.

A text with fewer words than a run has one anchor, all of its words. Null, empty and blank
texts have none, and two such fingerprints are alike (1.0). Texts are followed by the next
one in the order of their keys, null keys first; rows that share a key are ordered by their
text, and the last row is followed by the first. Only the key and the text are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.operators.skew import join_in_parts

RUN = 6
INNER = 2
KEPT = 64
MAX_RANGES = 65536
# Thai, Lao, Burmese, Khmer, Japanese syllables, and Chinese characters.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF]"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often lambdas inside read it."""
    return F.transform(F.array(value), use)[0]


def anchors(text: Column) -> Column:
    """Position (of the first word, from 0) and hash of each anchor."""
    def pick(words: Column, inner: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - RUN)
        edges = F.filter(starts, lambda i: F.least(inner[i], inner[i + (RUN - INNER)]) == F.array_min(
            F.slice(inner, i + 1, RUN - INNER + 1)))
        return F.transform(edges, lambda i: F.struct(
            i.alias("position"), F.xxhash64(F.slice(words, i + 1, RUN)).alias("hash")))

    def choose(words: Column) -> Column:
        inner = F.transform(F.sequence(F.lit(0), F.size(words) - INNER),
                            lambda i: F.xxhash64(*[words[i + j] for j in range(INNER)]))
        whole = F.struct(F.lit(0).alias("position"), F.xxhash64(words).alias("hash"))
        return F.when(F.size(words) >= RUN, _once(inner, lambda h: pick(words, h))).when(
            F.size(words) > 0, F.array(whole)).otherwise(F.array().cast("array<struct<position: int, hash: bigint>>"))

    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    return _once(F.filter(F.split(spaced, r"[\x20\x09-\x0D]+"), lambda w: w != ""), choose)


def anchor_rows(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, position, hash)`` of every anchor of every text."""
    return documents.select(F.col(key).alias("key"), F.inline(anchors(F.coalesce(F.col(text), F.lit("")))))


def common_passages(documents: DataFrame, others: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, other_key, start, other_start, n_words)``: the passages that texts of two tables share.

    Anchors with equal hashes whose positions differ by the same number of words belong together. Equal
    texts have an anchor at least every few words, so a wider gap ends a passage. Starts count words from
    0; up to that many words at either end may be missing. Anchors that very many texts hold are
    shared out over several tasks.
    """
    right = anchor_rows(others, key, text).select("hash", F.col("key").alias("other_key"), F.col("position").alias("other"))
    matches = join_in_parts(anchor_rows(documents, key, text), right, "hash").withColumn("shift", F.col("position") - F.col("other"))
    line = Window.partitionBy("key", "other_key", "shift").orderBy("position")
    gap = F.col("position") - F.lag("position").over(line) > RUN - INNER + 1
    parts = matches.withColumn("new", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("passage", F.sum("new").over(line))
    return parts.groupBy("key", "other_key", "shift", "passage").agg(
        F.min("position").alias("start"), F.min("other").alias("other_start"),
        (F.max("position") - F.min("position") + RUN).alias("n_words")).drop("shift", "passage")


def fingerprint(text: Column) -> Column:
    """The smallest distinct anchor hashes of a text, ascending."""
    hashes = F.array_distinct(F.transform(anchors(text), lambda a: a["hash"]))
    return F.slice(F.sort_array(hashes), 1, KEPT)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common anchors, from 0 to 1."""
    def share(smallest: Column) -> Column:
        common = F.size(F.array_intersect(smallest, F.array_intersect(a, b)))
        return F.when(F.size(smallest) == 0, 1.0).otherwise(common / F.size(smallest))

    return _once(F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT), share)


def fingerprint_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def _range_of(key: Column, bounds: list) -> Column:
    """How many of the ascending bounds are not above the key, by binary search."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    table = F.lit(bounds) if bounds else F.array()
    found = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(table, at + step - 1) <= key), at + step).otherwise(at)) if bounds else F.lit(0)
    return F.when(key.isNull(), 0).otherwise(found)


def with_next(rows: DataFrame, key: str, text: str, carried: list[str]) -> DataFrame:
    """Add ``next_<column>`` for each carried column, from the next row in the order of the key.

    Rows are dealt out by ranges of the key. The first row of each range is also sent to the
    range before it, so that no range has to know another.
    """
    spark = rows.sparkSession
    ranges = min(MAX_RANGES, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    at = F.lit([i / ranges for i in range(1, ranges)])
    bounds = sorted(set(rows.agg(F.percentile_approx(key, at, F.lit(10 * ranges))).first()[0] or []))
    dealt = rows.withColumns({"range": _range_of(F.col(key), bounds), "tie": F.xxhash64(text), "guest": F.lit(False)})
    firsts = sorted(dealt.groupBy("range").agg(F.min(F.struct(F.col(key).isNotNull(), key, "tie")).alias("first"))
                    .collect(), key=lambda r: r["range"])
    if not firsts:
        return rows.withColumns({f"next_{c}": F.col(c) for c in carried})
    before = [(firsts[i - 1]["range"], *r["first"][1:]) for i, r in enumerate(firsts)]
    kind = rows.schema[key].dataType.simpleString()
    table = ", ".join(f"({r}, cast({'null' if k is None else k} as {kind}), {tie}L)" for r, k, tie in before)
    visits = spark.sql(f"select * from values {table} as t(host, first_key, first_tie)")
    same = F.col(key).eqNullSafe(F.col("first_key")) & (F.col("tie") == F.col("first_tie"))
    guests = dealt.join(F.broadcast(visits), same).select(
        *rows.columns, F.col("host").alias("range"), "tie", F.lit(True).alias("guest"))
    order = Window.partitionBy("range").orderBy("guest", F.col(key).asc_nulls_first(), "tie")
    return (dealt.unionByName(guests).withColumns({f"next_{c}": F.lead(c).over(order) for c in carried})
            .where(~F.col("guest")).drop("range", "tie", "guest"))


def compare_with_edited(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text, of the next one, and of the text with its second half replaced.

    The edited text ends in as many code points from the beginning of the next text as it has
    lost, or in all of that text if it is shorter.
    """
    rows = documents.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("own", fingerprint(F.col("text"))), key, "text", ["text", "own"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select(key, size.cast("long").alias("n_chars"), edited.alias("edited"), "own", "next_own")
    rows = rows.select(key, "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       "own", "next_own", fingerprint(F.col("edited")).alias("other"))
    return rows.select(
        key, "n_chars", "edited_sha256", fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"))
