"""Toxicity from the nearest labelled examples.

A bounded sample of labelled documents supplies the examples. Every word of theirs, and the beginnings
of longer words, are indexed. Examples and documents are TF-IDF vectors of length one; a term weighs
more the rarer it is and the more unevenly the labels hold it, with no cut anywhere. So a word that
marks few toxic texts counts as much as a common one, and plain prose counts little.

Examples lie in an inverted index whose blocks hold the largest weight of each term. These weights
bound the cosine with any example of a block. The blocks of the highest bounds are opened first, then
all that could still hold a nearer example: the nearest are exact, though the other blocks stay closed.

The examples found vote with weights that fall with their distance. Votes are calibrated on
the examples themselves, each judged by the others. A document without any known term, a null or an
empty text has the share of toxic examples among those like it. Ties between examples go to the one
that comes first in the index, so repeated rows get equal answers. Only the text is read for a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sitelens.llm.sampling import labelled_sample
from sitelens.llm.words import FOLDED, LETTER, Texts, spans_hash, texts, words

EXAMPLES_PER_LABEL = 1000
STEM = 6  # bytes; inflected forms share a stem
EVEN = 50.0  # documents with an even share of the labels that are added to those of each term
NEIGHBOURS = 15
PRIOR_VOTE = 0.5
BLOCK = 64
FIRST = 2  # blocks that are opened at once
THRESHOLD = 0.3
INSIDE = LETTER | (np.arange(256) >= 0x80)


@dataclass
class ToxicityIndex:
    """Postings by term, then by block. A stretch holds the postings of one term in one block."""

    terms: np.ndarray  # hashes, ascending
    weights: np.ndarray  # of each term
    keys: np.ndarray
    labels: np.ndarray
    prior: float  # for texts without a term
    stretches: np.ndarray  # where those of each term begin, and the end
    block: np.ndarray  # of each stretch
    most: np.ndarray  # the largest weight in it
    postings: np.ndarray  # where those of each stretch begin, and the end
    example: np.ndarray
    weight: np.ndarray
    votes: np.ndarray  # calibration: vote, and the share of toxic documents at it
    shares: np.ndarray


def terms_of(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word, and of the beginnings of longer words."""
    w = words(t, INSIDE[t.data], FOLDED)
    longer = w.end - w.start > STEM
    start = w.start[longer]
    return np.concatenate([w.doc, w.doc[longer]]), np.concatenate([w.hash, spans_hash(t.data, start, start + STEM, FOLDED)])


def term_counts(t: Texts, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count for each term that a text holds."""
    docs, hashes = terms_of(t)
    at = np.minimum(np.searchsorted(terms, hashes), max(0, len(terms) - 1))
    found = terms[at] == hashes if len(terms) else np.zeros(len(hashes), dtype=bool)
    pair, count = np.unique(docs[found] * max(1, len(terms)) + at[found], return_counts=True)
    return pair // max(1, len(terms)), pair % max(1, len(terms)), count


def _vector(index: ToxicityIndex, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    weight = (1 + np.log(counts)) * index.weights[terms]
    return weight / max(np.linalg.norm(weight), 1e-12)


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the ranges ``[start, end)``, and which range each is in."""
    size = end - start
    which = np.repeat(np.arange(len(size)), size)
    return np.arange(len(which)) + (start - np.cumsum(size) + size)[which], which


def nearest(index: ToxicityIndex, terms: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS,
            without: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` examples of the largest cosine above 0, nearest first, and these cosines."""
    stretch, which = _ranges(index.stretches[terms], index.stretches[terms + 1])
    block, own = index.block[stretch], weight[which]
    bound = np.bincount(block, own * index.most[stretch], minlength=-(-len(index.labels) // BLOCK))

    def cosines(opened: np.ndarray) -> np.ndarray:
        use = opened[block]
        at, which = _ranges(index.postings[stretch[use]], index.postings[stretch[use] + 1])
        found = np.bincount(index.example[at], own[use][which] * index.weight[at], minlength=len(index.labels))
        if without >= 0:
            found[without] = 0
        return found

    first = np.zeros(len(bound), dtype=bool)
    first[np.argsort(-bound, kind="stable")[:FIRST]] = True
    near = cosines(first)
    least = np.partition(near, -k)[-k] if len(near) >= k else 0.0
    rest = ~first & (bound > 0) & (bound >= least - 1e-9)
    if rest.any():
        near = near + cosines(rest)
    rows = np.flatnonzero((near > 0) & (near >= least - 1e-9))
    best = rows[np.lexsort((rows, -np.round(near[rows], 9)))[:k]]
    return best, near[best]


def vote(index: ToxicityIndex, rows: np.ndarray, near: np.ndarray) -> float:
    """The weighted share of toxic neighbours. The prior has a vote too, which decides if all are far away."""
    weight = near / (1.05 - near)
    return float((weight @ index.labels[rows] + PRIOR_VOTE * index.prior) / (weight.sum() + PRIOR_VOTE))


def _rising(votes: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share of toxic documents as a function of the vote that never falls (isotonic regression)."""
    steps: list[list[float]] = []  # mean vote, mean label, weight
    for v in np.unique(votes):
        own = weight * (votes == v)
        steps.append([v, own @ labels / own.sum(), own.sum()])
        while len(steps) > 1 and steps[-2][1] >= steps[-1][1]:
            (v1, y1, n1), (v2, y2, n2) = steps.pop(-2), steps.pop()
            n = n1 + n2
            steps.append([(v1 * n1 + v2 * n2) / n, (y1 * n1 + y2 * n2) / n, n])
    return np.array([s[0] for s in steps]), np.array([s[1] for s in steps])


def term_weights(held: np.ndarray, toxic: np.ndarray, examples: int, toxic_examples: int) -> np.ndarray:
    """Rarity of each term times the squared unevenness of its labels. ``held`` examples have the term, ``toxic`` of
    them toxic ones. Few examples say little about the labels, so a term of one example weighs little."""
    share = min(max(toxic_examples / examples, 0.01), 0.99)
    uneven = [np.abs(np.log((part + EVEN * s) / ((held + EVEN) * s))) for part, s in ((toxic, share), (held - toxic, 1 - share))]
    return (np.log((1 + examples) / (1 + held)) + 1) * np.maximum(*uneven)**2


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", per_label: int = EXAMPLES_PER_LABEL) -> ToxicityIndex:
    """An index over at most ``per_label`` labelled documents for each of the labels 0 and 1."""
    labels = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias(label))
    sample = labelled_sample(documents, labels, per_label, key, label, text)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column(2)):
                doc, term = terms_of(t)
                term, which = np.unique(term, return_inverse=True)
                pair, count = np.unique(doc * max(1, len(term)) + which, return_counts=True)
                doc, which = pair // max(1, len(term)), pair % max(1, len(term))
                cuts = pa.array(np.searchsorted(doc, np.arange(len(t) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (term[which].view(np.int64), count)]
                yield pa.record_batch([batch.column(i).slice(t.first, len(t)) for i in (0, 1)] + lists,
                                      ["key", "label", "terms", "counts"])

    kind = sample.schema["key"].dataType.simpleString()
    rows = sample.select("key", "label", "text").mapInArrow(
        counts, f"key {kind}, label int, terms array<long>, counts array<long>").toArrow().sort_by("key").combine_chunks()
    size = pc.list_value_length(rows.column("terms")).to_numpy()
    toxic = rows.column("label").to_numpy()
    none = toxic[size == 0]
    rows, toxic, size = rows.filter(pa.array(size > 0)), toxic[size > 0].astype(float), size[size > 0]
    hashes, count = (pc.list_flatten(rows.column(c)).to_numpy() for c in ("terms", "counts"))
    terms, term = np.unique(hashes.view(np.uint64), return_inverse=True)
    example = np.repeat(np.arange(len(size)), size)
    held, by_toxic = np.bincount(term, minlength=len(terms)), np.bincount(term, toxic[example], minlength=len(terms))
    weights = term_weights(held, by_toxic, max(1, len(size)), toxic.sum())

    weight = (1 + np.log(count)) * weights[term]
    weight /= np.maximum(np.sqrt(np.bincount(example, weight**2, minlength=len(size))), 1e-12)[example]
    order = np.lexsort((example, term))
    term, example, weight = term[order], example[order].astype(np.int32), weight[order]
    new = np.ones(len(term), dtype=bool)
    new[1:] = (term[1:] != term[:-1]) | (example[1:] // BLOCK != example[:-1] // BLOCK)
    start = np.flatnonzero(new)
    index = ToxicityIndex(
        terms, weights, rows.column("key").to_numpy(zero_copy_only=False), toxic, float((none.sum() + 0.1) / (len(none) + 1)),
        np.searchsorted(term[start], np.arange(len(terms) + 1)), example[start] // BLOCK,
        np.maximum.reduceat(weight, start) if len(start) else weight, np.append(start, len(term)), example, weight,
        np.zeros(1), np.zeros(1))
    if len(size):
        total = {r[label]: r["count"] for r in labels.groupBy(label).count().collect()}
        each = np.where(toxic == 1, total.get(1, 0) / max(1, toxic.sum()), total.get(0, 0) / max(1, (1 - toxic).sum()))
        at = np.argsort(example, kind="stable")
        own = []
        for i, part in enumerate(np.split(at, np.cumsum(size)[:-1])):
            own.append(vote(index, *nearest(index, term[part], weight[part], without=i)))
        index.votes, index.shares = _rising(np.array(own), toxic, each)
    return index


def score_toxicity(documents: DataFrame, index: ToxicityIndex, key: str = "doc_id", text: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """``(key, score, predicted, evidence)``: evidence lists the nearest examples and their cosines."""
    shared, rows = documents.sparkSession.sparkContext.broadcast(index), documents.select(key, text)
    kind = rows.schema[key].dataType.simpleString()
    evidence = pa.list_(pa.struct([("example", to_arrow_type(rows.schema[key].dataType)), ("cosine", pa.float64()), ("toxic", pa.int32())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for t in texts(batch.column(1)):
                score, found = np.full(len(t), index.prior), [[] for _ in range(len(t))]
                doc, term, count = term_counts(t, index.terms)
                for i in np.unique(doc):
                    own = slice(*np.searchsorted(doc, [i, i + 1]))
                    near, cosine = nearest(index, term[own], _vector(index, term[own], count[own]))
                    score[i] = min(1.0, np.interp(vote(index, near, cosine), index.votes, index.shares))
                    found[i] = [{"example": index.keys[r], "cosine": float(c), "toxic": int(index.labels[r])}
                                for r, c in zip(near, cosine)]
                yield pa.record_batch(
                    [batch.column(0).slice(t.first, len(t)), pa.array(score),
                     pa.array((score >= threshold).astype(np.int32)), pa.array(found, evidence)],
                    [key, "score", "predicted", "evidence"])

    return rows.mapInArrow(judge, f"`{key}` {kind}, score double, predicted int, "
                                  f"evidence array<struct<example: {kind}, cosine: double, toxic: int>>")
