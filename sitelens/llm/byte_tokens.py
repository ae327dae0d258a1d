"""Byte-level BPE encoding and decoding, with each distinct word encoded once.

Encoding takes three steps with a shuffle between them:

1. Texts are cut into words with their positions. Blocks of texts are sent on as a list of
   positions and their distinct words, dealt out by the hash of the word.
2. The task that holds a word encodes it once, whatever number of blocks contain it.
3. The ids return to the blocks and are put in the order of the positions.

A word here begins at white space that follows a visible character, or at the end of a run
of letters. The split pattern always starts a new match there, so words can be encoded one
by one, each match of the pattern within them separately.

Null texts count as empty and have no ids. Repeated rows are encoded like any others, and
columns other than the key and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.vocabulary import BYTE_PATTERN, Ragged, WordIds, ragged, read_ranks
from sitelens.llm.words import LETTER, WHITE, Texts, spans_hash, texts, words

BLOCK_BYTES = 6 << 20
NO_BYTE = "\u0100"  # a character that stands for no byte
PARTS = "block long, bucket int, kind int, keys binary, payload binary"


def pack(*arrays: np.ndarray) -> bytes:
    """Whole numbers below 2**32 as compressed bytes; all low bytes come first, then the next."""
    sizes = np.array([len(a) for a in arrays], np.uint32)
    flat = np.concatenate([sizes, *arrays]).astype("<u4")
    planes = flat.view(np.uint8).reshape(-1, 4).T
    return len(arrays).to_bytes(1, "little") + zstandard.ZstdCompressor(level=6).compress(planes.tobytes())


def unpack(data: bytes) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[1:]), np.uint8).reshape(4, -1)
    flat = np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)
    return np.split(flat[data[0]:], np.cumsum(flat[:data[0]])[:-1])


def word_starts(t: Texts) -> np.ndarray:
    """Whether a word begins at each byte, as far as the text before it decides that."""
    d, n = t.data, len(t.data)
    visible = ~WHITE[d] & (d < 0x80)
    visible[1:] |= d[:-1] == 0xC3  # letters such as é; other characters may be white space
    cut = np.zeros(n, dtype=bool)
    cut[1:] = (visible[:-1] & WHITE[d[1:]]) | (LETTER[d[:-1]] & ~LETTER[d[1:]] & (d[1:] < 0x80))
    lone = np.zeros(n, dtype=bool)
    lone[2:] = visible[:-2] & (d[1:-1] == 0x0A) & ~WHITE[d[2:]] & (d[2:] < 0x80)
    return cut | lone


def _split(n_buckets: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        squeeze = zstandard.ZstdCompressor(level=6).compress
        for batch in batches:
            for t in texts(batch.column(1), BLOCK_BYTES):
                w = words(t, np.ones(len(t.data), dtype=bool), cut=word_starts(t))
                hashes, first, which = np.unique(w.hash, return_index=True, return_inverse=True)
                # Words are numbered as they appear, which gives frequent ones small numbers.
                rank = np.empty(len(hashes), np.int64)
                rank[np.argsort(first)] = np.arange(len(hashes))
                places = rank[which] + 1
                places[first] = 0  # the next new word
                keys = batch.column(0).slice(t.first, len(t)).cast(pa.int64())
                rows = [(block, block % n_buckets, 0, _keys(keys),
                         pack(np.bincount(w.doc, minlength=len(t)), places))]
                bucket = (hashes % np.uint64(n_buckets)).astype(np.int64)
                order = np.lexsort((rank, bucket))
                for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    if len(part):
                        start, end = w.start[first[part]], w.end[first[part]]
                        text = Ragged(t.data, end - start)
                        text.start = start
                        rows.append((block, int(bucket[part[0]]), 1, pack(np.diff(rank[part], prepend=0), end - start),
                                     squeeze(text.take(np.arange(len(part))).flat.tobytes())))
                yield _batch(rows)
                block += 1

    return split


def _keys(keys: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("key", pa.int64())])) as out:
        out.write_batch(pa.record_batch([keys], ["key"]))
    return sink.getvalue().to_pybytes()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                           ["block", "bucket", "kind", "keys", "payload"])


@lru_cache(maxsize=1)
def _known_words(ranks: tuple[str, ...]) -> WordIds:
    encode = tiktoken.Encoding("words", pat_str=BYTE_PATTERN, mergeable_ranks=read_ranks(list(ranks)),
                               special_tokens={}).encode_ordinary
    return WordIds(lambda new: ragged([encode(word) for word in new]), capacity=300_000)


def _encode(ranks):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, expand = _known_words(ranks.value), zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["kind"] == 1:
                    steps, length = unpack(row["keys"])
                    data = np.frombuffer(expand(row["payload"]), np.uint8)
                    end = np.cumsum(length)
                    hashes = spans_hash(data, end - length, end)
                    order = np.argsort(hashes)
                    ids = known.find(hashes[order], lambda i: data[(end - length)[order[i]]:end[order[i]]].tobytes())
                    ids = ids.take(np.argsort(order))
                    row |= {"keys": pack(steps, ids.length), "payload": pack(ids.flat)}
                rows.append(tuple(row.values()))
            yield _batch(rows)

    return encode


def _assemble(key: str):
    def assemble(table: pa.Table) -> pa.Table:
        slots, lengths, flat = [], [], []
        for kind, keys, payload in zip(*(table[c].to_pylist() for c in ("kind", "keys", "payload"))):
            if kind == 0:
                doc_keys = pa.ipc.open_stream(keys).read_all()["key"].combine_chunks()
                counts, places = unpack(payload)
                order = np.where(places == 0, np.cumsum(places == 0), places) - 1
            else:
                steps, length = unpack(keys)
                slots.append(np.cumsum(steps))
                lengths.append(length)
                flat.append(unpack(payload)[0])
        at = np.concatenate([[0], np.cumsum(counts)])
        ids = np.zeros(0, np.int32)
        length = np.zeros(0, np.int64)
        if slots:
            place = np.empty(len(slot_all := np.concatenate(slots)), np.int64)
            place[slot_all] = np.arange(len(slot_all))
            found = Ragged(np.concatenate(flat).astype(np.int32), np.concatenate(lengths)).take(place[order])
            ids, length = found.flat, found.length
        ends = np.concatenate([[0], np.cumsum(length)])[at]
        return pa.table({key: doc_keys, "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))})

    return assemble


def encode_texts(documents: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids)`` for every row: the byte-level BPE ids of its whole text, without special tokens.

    ``ranks_path`` names a rank file that Spark can read; the key is a whole number.
    """
    spark = documents.sparkSession
    ranks = spark.sparkContext.broadcast(read_rank_lines(ranks_path))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = documents.select(key, text).mapInArrow(_split(buckets), PARTS)
    encoded = parts.repartition(buckets, "bucket").mapInArrow(_encode(ranks), PARTS)
    return encoded.groupBy("block").applyInArrow(_assemble(key), f"`{key}` long, ids array<int>")


def read_rank_lines(path: str) -> tuple[str, ...]:
    with open(path, encoding="ascii") as lines:
        return tuple(lines)


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """The rows with a column ``decoded``: the bytes that the ids stand for.

    Each id is looked up in the table of token bytes, whose size the vocabulary fixes. Null lists
    and ids that the table lacks stand for nothing.
    """
    by_id = {i: token for token, i in read_ranks(list(read_rank_lines(ranks_path))).items()}
    # One character for each byte, so that tokens can be joined even where they cut a letter in two.
    tokens = [by_id.get(i, b"").decode("latin-1") for i in range(max(by_id) + 1)]
    table = F.split(F.lit(NO_BYTE.join(tokens)), NO_BYTE, -1)
    text = F.array_join(F.transform(ids, lambda i: F.get(table, i)), "")
    return encoded.withColumn("decoded", F.encode(F.coalesce(text, F.lit("")), "ISO-8859-1"))


def token_digests(documents: DataFrame, ranks_path: str, key: str = "doc_id") -> DataFrame:
    """Every text encoded and decoded again: the number of ids and digests of ids and bytes."""
    return decode_ids(encode_texts(documents, ranks_path, key), ranks_path).select(
        key, F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
