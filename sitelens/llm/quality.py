"""Quality rules from compression bands.

Repetitive text compresses far better than prose, and random characters hardly compress.
Each document is compressed with Zstandard, once as a whole and once in chunks of a fixed
size. A ratio (compressed to plain bytes) outside the band for its length rejects the
document; the chunks find a damaged part that the rest of a long document would hide. Prose
goes on compressing better with length, so a text beyond the last band is judged by the ratio
of equal pieces within it, and as a whole only against these pieces.

UTF-8 writes the letters of many alphabets, such as Cyrillic, Greek, Arabic or Thai, with bytes
in front that hardly differ. These are left out before compression, so that a text gets the
ratio of the same text in Latin letters. Chinese, Japanese and Korean characters keep all bytes.

Plain word counts go along with the verdict. Null and empty texts have no words and are
rejected. Every row is judged on its own text alone, so repeated rows and ties all get the
same verdict, and no other column is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from sitelens.llm.words import WHITE, Texts, repeated, runs, spans_hash, texts, words

CHUNK_BYTES = 4096
LEVEL = 3
# Plain length in bytes, with the lowest and the highest ratio that prose of that length has.
# Between two lengths the limits are interpolated over the logarithm of the length.
BANDS = (
    (256, 0.515, 0.85),
    (512, 0.510, 0.78),
    (1024, 0.482, 0.70),
    (2048, 0.452, 0.64),
    (4096, 0.434, 0.60),
    (8192, 0.415, 0.56),
    (16384, 0.402, 0.54),
    (32768, 0.390, 0.54),
    (65536, 0.378, 0.54),
)
# The least ratio of a long text as a share of that of its pieces. Clean texts of up to 4 MB have
# 0.85 or more; what is missing is text that repeats an earlier piece.
MIN_OF_PIECES = 0.75
MAX_BAD_CHUNKS = 0.25
MIN_WORDS = 50
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"[#*$%&|<>]", np.uint8)[1:-1])

# First bytes of letters from U+0340 to U+07FF, and from U+0800 to U+1FFF, which have a second such byte.
SHORT_PREFIX = np.isin(np.arange(256), np.arange(0xCD, 0xE0))
LONG_PREFIX = np.isin(np.arange(256), (0xE0, 0xE1))

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "ratio double, bad_chunks double, base_failed boolean, kept boolean")


def limits(n_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at, low, high = np.array(BANDS).T
    x = np.log(np.maximum(n_bytes, 1))
    return np.interp(x, np.log(at), low), np.interp(x, np.log(at), high)


def letter_bytes(t: Texts) -> Texts:
    """The texts with one byte for each letter of an alphabet outside Latin."""
    long = LONG_PREFIX[t.data]
    drop = SHORT_PREFIX[t.data] | long
    drop[1:] |= long[:-1]
    if not drop.any():
        return t
    return Texts(t.data[~drop], np.concatenate([[0], np.cumsum(~drop)])[t.offsets], t.first)


def _ratios(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ratio of each whole text, whether it is in its band, and the share of it in chunks outside theirs."""
    squeeze = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False).compress
    ratio, bad = np.ones(len(t)), np.zeros(len(t))
    pieces = np.maximum(1, -(-np.diff(t.offsets) // BANDS[-1][0]))
    inside = np.ones(len(t))
    for i in range(len(t)):
        text = t.text(i)
        if text:
            inside[i] = ratio[i] = len(squeeze(text)) / len(text)
        if pieces[i] > 1:
            cuts = np.linspace(0, len(text), pieces[i] + 1).astype(int)
            inside[i] = sum(len(squeeze(text[a:b])) for a, b in zip(cuts, cuts[1:])) / len(text)
        if text:
            starts = np.arange(0, len(text), CHUNK_BYTES)
            sizes = np.minimum(CHUNK_BYTES, len(text) - starts)
            low, high = limits(sizes)
            packed = np.array([len(squeeze(text[k:k + CHUNK_BYTES])) for k in starts]) if len(starts) > 1 else (
                ratio[i] * sizes)
            bad[i] = sizes[(packed < low * sizes) | (packed > high * sizes)].sum() / len(text)
    lowest, highest = limits(np.diff(t.offsets) / pieces)
    fits = (inside >= lowest) & (inside <= highest) & (ratio >= MIN_OF_PIECES * inside)
    return ratio, fits, bad


def measure(t: Texts) -> dict[str, np.ndarray]:
    """The measures of ``MEASURES`` for consecutive texts."""
    n, white = len(t), WHITE[t.data]
    w = words(t, ~white)
    count = np.bincount(w.doc, minlength=n)
    first, key = runs(w, 3)
    often, _ = repeated(w.doc[first], key)
    covered = np.zeros(len(w.doc), dtype=bool)
    for i in range(3):
        covered[first[often] + i] = True

    new = np.zeros(len(t.data) + 1, dtype=bool)
    new[t.offsets] = True
    new[1:][t.data == 0x0A] = True
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(t.data))
    end = end - ((end > start) & (t.data[end - 1] == 0x0A)) if len(t.data) else end
    seen = np.concatenate([[0], np.cumsum(~white)])
    full = seen[end] > seen[start]
    start, end = start[full], end[full]
    doc = np.searchsorted(t.offsets, start, "right") - 1
    _, again = repeated(doc, spans_hash(t.data, start, end))

    ratio, fits, bad = _ratios(letter_bytes(t))
    repeats = np.bincount(w.doc[covered], minlength=n)
    failed = (count < MIN_WORDS) | (100 * repeats > 50 * count)
    return {
        "n_words": count,
        "word_chars": t.totals(~white & ((t.data & 0xC0) != 0x80)),
        "n_symbols": t.totals(SYMBOLS[t.data]),
        "n_dup_lines": np.bincount(doc[again], minlength=n),
        "n_repeat_words": repeats,
        "ratio": ratio,
        "bad_chunks": bad,
        "base_failed": failed,
        "kept": ~failed & fits & (bad <= MAX_BAD_CHUNKS),
    }


def quality_measures(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every row with the measures and the verdict on its whole text."""
    rows = documents.select(key, text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column(1)):
                found = measure(t)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(t.first, len(t)), *map(pa.array, found.values())], [key, *found])

    return rows.mapInArrow(judge, f"`{key}` {rows.schema[key].dataType.simpleString()}, {MEASURES}")


def keep_quality(documents: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes, with all their columns."""
    at = documents.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column(at)):
                yield batch.slice(t.first, len(t)).filter(pa.array(measure(t)["kept"]))

    return documents.mapInArrow(keep, documents.schema)
