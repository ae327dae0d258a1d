"""Packing documents into training sequences with bounded memory.

Each task reads its documents once and keeps a fixed number of open windows. A piece goes
to the window that it fills best. When none has room, the fullest window takes as much of
the piece as it can and is closed. Stretches that fill a whole sequence skip the windows.

Windows still open at the end of a task travel with their ids to one task for every
``MERGE_TASKS`` tasks, which packs them in the same way. What remains there is cut into
sequences whose lengths are powers of two, which need no padding.

A null or empty text still has its closing id. Repeated rows are packed separately. Only the
key and the text are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sitelens.llm.vocabulary import Ragged, WordIds, ragged
from sitelens.llm.words import FOLDED, LETTER, WHITE, Texts, texts, words

CLOSING_ID = 1
SEQUENCE = 2048
OPEN_WINDOWS = 64
MIN_CUT = 16  # a smaller gap at the end of a closed window is padded
MERGE_TASKS = 64
WORD_END = "</w>"

PIECE = {"start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
         "sequence_id": pa.int64(), "offset": pa.int64()}


class Packer:
    """Places pieces ``(key, start, doc_tokens, ids)`` into windows; closed ones are in ``done``."""

    def __init__(self, first_id: int):
        self.next_id = first_id
        self.open: list[list] = []
        self.room: list[int] = []
        self.done: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, total, ids in pieces:
            self.done.append((key, start, len(ids), zlib.crc32(ids.tobytes()), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, key, start: int, total: int, ids: np.ndarray) -> None:
        while len(ids) >= SEQUENCE:
            self.close([(key, start, total, ids[:SEQUENCE])])
            start, ids = start + SEQUENCE, ids[SEQUENCE:]
        while len(ids):
            fits = [r for r in self.room if r >= len(ids)]
            if fits:
                at = self.room.index(min(fits))
            elif len(self.open) < OPEN_WINDOWS:
                at = len(self.open)
                self.open.append([])
                self.room.append(SEQUENCE)
            else:
                at = self.room.index(min(self.room))
            cut = min(len(ids), self.room[at])
            if cut == len(ids) or cut >= MIN_CUT:
                self.open[at].append((key, start, total, ids[:cut]))
                self.room[at] -= cut
                start, ids = start + cut, ids[cut:]
            if self.room[at] == 0 or len(ids):
                self.close(self.open.pop(at))
                self.room.pop(at)

    def finish(self) -> None:
        """Join what is still open, and cut the rest at powers of two."""
        left = [piece for window in self.open for piece in window]
        self.open, self.room = [], []
        total = sum(len(p[3]) for p in left)
        size, window = SEQUENCE, []
        while total:
            while size > total:
                size //= 2
            room = size
            while room:
                key, start, tokens, ids = left.pop()
                window.append((key, start, tokens, ids[:room]))
                if len(ids) > room:
                    left.append((key, start + room, tokens, ids[room:]))
                room -= len(window[-1][3])
            self.close(window)
            window, total = [], total - size


@lru_cache(maxsize=1)
def _known_words(tokenizer_json: str) -> WordIds:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    vocabulary = tokenizer.get_vocab()
    last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    last[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def encode(new: list[str]) -> Ragged:
        """All plain words in one call, parted after the ids that end a word; the others singly."""
        plain = np.array([word.isalpha() for word in new])
        flat = np.array(tokenizer.encode(" ".join(w for w, p in zip(new, plain) if p), add_special_tokens=False).ids,
                        np.int32)
        ends = np.flatnonzero(last[flat]) + 1 if len(flat) else np.zeros(0, np.int64)
        if len(ends) != plain.sum():
            plain[:] = False
            flat, ends = flat[:0], ends[:0]
        single = ragged([tokenizer.encode(w, add_special_tokens=False).ids for w, p in zip(new, plain) if not p])
        place = np.empty(len(new), np.int64)
        place[np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])] = np.arange(len(new))
        return Ragged(np.concatenate([flat, single.flat]),
                      np.concatenate([np.diff(ends, prepend=0).astype(np.int32), single.length])).take(place)

    return WordIds(encode, capacity=1_000_000)


def token_ids(t: Texts, known: WordIds) -> Iterator[np.ndarray]:
    """The ids of each text, and the closing id."""
    d = t.data
    cut = np.zeros(len(d), dtype=bool)
    cut[1:] = LETTER[d[:-1]] & ~LETTER[d[1:]] & (d[1:] < 0x80)
    w = words(t, ~WHITE[d], FOLDED, cut)
    hashes, first, which = np.unique(w.hash, return_index=True, return_inverse=True)
    found = known.find(hashes, lambda i: d[w.start[first[i]]:w.end[first[i]]].tobytes()).take(which)
    at = np.concatenate([[0], np.cumsum(found.length)])[np.searchsorted(w.doc, np.arange(len(t) + 1))]
    for a, b in zip(at, at[1:]):
        yield np.append(found.flat[a:b], CLOSING_ID).astype("<u4")


def pack_documents(documents: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: the key, its place in its document and its place in a sequence.

    ``tokenizer_json`` is the content of a tokenizer file.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    rows = documents.select(key, text)
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kinds = {key: None} | PIECE | {"ids": pa.binary(), "merger": pa.int64()}

    def batch(pieces: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = zip(*pieces) if pieces else [[]] * len(kinds)
        return pa.record_batch([pa.array(c, k or kind) for c, k in zip(columns, kinds.values())], list(kinds))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        packer, known, kind = Packer(task << 32), _known_words(shared.value), None
        for source in batches:
            kind = source.column(0).type
            for t in texts(source.column(1)):
                keys = source.column(0).slice(t.first, len(t)).to_pylist()
                for name, ids in zip(keys, token_ids(t, known)):
                    packer.add(name, 0, len(ids), ids)
                yield batch([(*p, None, -1 - (task + p[5]) % spread) for p in packer.done], kind)
                packer.done = []
        if kind is not None:
            yield batch([(k, start, len(ids), 0, total, 0, 0, ids.tobytes(), task // MERGE_TASKS)
                         for window in packer.open for k, start, total, ids in window], kind)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, kind = Packer((1 << 62) + (TaskContext.get().partitionId() << 32)), None
        for source in batches:
            kind = source.column(0).type
            closed = pc.is_null(source.column("ids"))
            yield source.filter(closed)
            for row in source.filter(pc.invert(closed)).to_pylist():
                packer.add(row[key], row["start"], row["doc_tokens"], np.frombuffer(row["ids"], "<u4"))
        if kind is not None:
            packer.finish()
            yield batch([(*p, None, 0) for p in packer.done], kind)

    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in PIECE)
    schema += ", ids binary, merger long"
    pieces = rows.mapInArrow(place, schema).repartition(spread, "merger").mapInArrow(merge, schema)
    return pieces.drop("ids", "merger")


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as source:
        return source.read()
