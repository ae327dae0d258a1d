"""Language identification by the nearest of several centroids per language.

A text is a vector of its three-byte sequences, folded into a fixed number of places, with
TF-IDF weights and length one. Spherical k-means on a bounded sample gives each language a
few centroids, so that its different kinds of text need not share one. A text gets the
language of the centroid with the largest cosine. It is rejected when that cosine is below
nearly all those of sampled texts of the same language and about the same length, each held
against centroids that were made without it.

A null text, or one without any letter, has the language ``und``, the score 0 and is
rejected. Ties go to the language that sorts first. Repeated rows get equal answers. Only
the text is read for a prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitelens.llm.sampling import labelled_sample
from sitelens.llm.words import LETTER, Texts, texts

UNKNOWN = "und"
PLACES = 4096
SAMPLE_PER_LANGUAGE = 400
CENTROIDS = 3
ROUNDS = 12
# Text lengths in bytes at which a new rejection limit begins.
LENGTH_BANDS = np.array([0, 40, 120, 400, 1500])
# A text is rejected below this share of the cosine that all but a few sampled texts reach.
REJECT_BELOW = 0.8
FEW = 0.005
MIN_OWN = 20  # texts of a language in a length band; with fewer, those of all languages count
MIN_ALL = 5  # with fewer of these, the limit comes from the next band
SHORTER = 0.5  # of the limit of a band for the one before it: shorter texts have lower cosines

FOLD = np.where(LETTER | (np.arange(256) >= 0x80), np.arange(256), 0x20).astype(np.uint32)
FOLD[ord("A"):ord("Z") + 1] += 0x20


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # of each place, from document frequencies
    centroids: np.ndarray
    owner: np.ndarray  # the language of each centroid
    lowest: np.ndarray  # cosine below which a text is rejected, by language and length band


def frequencies(t: Texts) -> np.ndarray:
    """Damped counts of three-byte sequences, one row per text."""
    n = len(t)
    out = np.zeros((n, PLACES), np.float32)
    code = FOLD[t.data]
    if len(code) > 2:
        mixed = (code[:-2] * np.uint32(0x9E3779B1) ^ code[1:-1] * np.uint32(0x85EBCA77)
                 ^ code[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
        place = mixed >> np.uint32(32 - 12)
        for i in range(n):
            grams = place[t.offsets[i]:max(t.offsets[i], t.offsets[i + 1] - 2)]
            out[i] = np.log1p(np.bincount(grams, minlength=PLACES))
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _cluster(x: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means; each start is the row least like the starts before it."""
    centres = _unit(x.mean(axis=0, keepdims=True))
    for _ in range(min(k, len(x)) - 1):
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(ROUNDS):
        nearest = (x @ centres.T).argmax(axis=1)
        centres = _unit(np.vstack([x[nearest == i].mean(axis=0) if (nearest == i).any() else c
                                   for i, c in enumerate(centres)]))
    return centres


def _limits(x: np.ndarray, labels: np.ndarray, band: np.ndarray, languages: int) -> np.ndarray:
    """The lowest accepted cosine for each language and length band."""
    near = np.zeros(len(x))
    for name in range(languages):
        own = np.flatnonzero(labels == name)
        for half in (0, 1):
            judged, others = own[half::2], own[1 - half::2]
            if len(judged):
                near[judged] = (x[judged] @ _cluster(x[others if len(others) else own], CENTROIDS).T).max(axis=1)
    limit = np.full((languages, len(LENGTH_BANDS)), np.nan)
    for name, b in np.ndindex(*limit.shape):
        own, every = near[(labels == name) & (band == b)], near[band == b]
        if len(own) >= MIN_OWN or len(every) >= MIN_ALL:
            limit[name, b] = REJECT_BELOW * np.quantile(own if len(own) >= MIN_OWN else every, FEW, method="higher")
    if np.isnan(limit).all():
        limit[:, band.max()] = REJECT_BELOW * near.min()
    for b in range(1, len(LENGTH_BANDS)):
        limit[:, b] = np.where(np.isnan(limit[:, b]), limit[:, b - 1], limit[:, b])
    for b in reversed(range(len(LENGTH_BANDS) - 1)):
        limit[:, b] = np.where(np.isnan(limit[:, b]), SHORTER * limit[:, b + 1], limit[:, b])
    return limit


def fit_languages(documents: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Centroids from at most ``per_language`` documents for each language that ``documents`` names."""
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column(1), 1 << 20):
                rows = frequencies(t).astype(np.float16)
                yield pa.record_batch([batch.column(0).slice(t.first, len(t)), pa.array(np.diff(t.offsets)),
                                       pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "size", "row"])

    sample = labelled_sample(documents, documents, per_language, key, language, text).select("label", "text")
    rows = sample.mapInArrow(vectors, "lang string, size long, row binary").toArrow().sort_by(
        [("lang", "ascending"), ("size", "ascending"), ("row", "ascending")])
    if not len(rows):
        return LanguageModel([], np.ones(PLACES), np.zeros((0, PLACES)), np.zeros(0, int),
                             np.zeros((1, len(LENGTH_BANDS))))
    raw = np.frombuffer(b"".join(rows["row"].to_pylist()), np.float16).reshape(-1, PLACES).astype(np.float32)
    weights = (np.log((1 + len(raw)) / (1 + (raw > 0).sum(axis=0))) + 1).astype(np.float32)
    x = _unit(raw * weights)
    labels = np.array(rows["lang"].to_pylist())
    names = sorted(set(labels))
    parts = [_cluster(x[labels == name], CENTROIDS) for name in names]
    owner = np.repeat(np.arange(len(names)), [len(p) for p in parts])
    centroids = np.vstack(parts).astype(np.float32)
    band = np.searchsorted(LENGTH_BANDS, rows["size"].to_numpy(), "right") - 1
    return LanguageModel(names, weights, centroids, owner, _limits(x, np.searchsorted(names, labels), band, len(names)))


def _has_letter(t: Texts) -> np.ndarray:
    sure = t.totals(LETTER[t.data]) > 0
    for i in np.flatnonzero(~sure):
        sure[i] = any(c.isalpha() for c in t.text(i).decode())
    return sure


def classify(t: Texts, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of the language of each text (-1: none), its cosine, and whether it is accepted."""
    language, score = np.full(len(t), -1), np.zeros(len(t))
    if len(model.languages):
        for a in range(0, len(t), 256):
            b = min(len(t), a + 256)
            part = Texts(t.data[t.offsets[a]:t.offsets[b]], t.offsets[a:b + 1] - t.offsets[a], 0)
            near = _unit(frequencies(part) * model.weights) @ model.centroids.T
            best = near.argmax(axis=1)
            language[a:b], score[a:b] = model.owner[best], near[np.arange(b - a), best]
    letters = _has_letter(t)
    language[~letters], score[~letters] = -1, 0
    limit = model.lowest[language, np.searchsorted(LENGTH_BANDS, np.diff(t.offsets), "right") - 1]
    return language, np.clip(score, 0, 1), (language >= 0) & (score >= limit)


def predict_languages(documents: DataFrame, model: LanguageModel, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``(key, lang_pred, score, accepted)`` for every row."""
    shared, rows = documents.sparkSession.sparkContext.broadcast(model), documents.select(key, text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for t in texts(batch.column(1)):
                language, score, accepted = classify(t, shared.value)
                yield pa.record_batch(
                    [batch.column(0).slice(t.first, len(t)), pa.array(names[language], pa.string()),
                     pa.array(score), pa.array(accepted)], [key, "lang_pred", "score", "accepted"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double, accepted boolean")


def keep_known_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The accepted rows, with all their columns."""
    shared, at = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column(at)):
                yield batch.slice(t.first, len(t)).filter(pa.array(classify(t, shared.value)[2]))

    return documents.mapInArrow(keep, documents.schema)
