import math
import random
import re
from collections import Counter

import pytest

from sitelens.llm import ranked_search

ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def terms(text: str | None) -> list[str]:
    return [w.translate(ASCII_LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain_search(documents, items, k):
    """Every document scored for every item."""
    held = {key: Counter(terms(text)) for key, text in documents}
    n, total = sum(1 for h in held.values() if h), sum(sum(h.values()) for h in held.values())
    df = Counter(term for h in held.values() for term in h)
    rows = []
    for item, text in items:
        scores = {}
        for key, h in held.items():
            norm = 75 + 25 * sum(h.values()) * n // max(total, 1)
            scores[key] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                              * (10**9 * h[t] // (1000 * h[t] + 12 * norm)) for t in terms(text) if t in h)
        best = sorted((-s, key) for key, s in scores.items() if s > 0)[:k]
        rows += [(item, rank, key, -s) for rank, (s, key) in enumerate(best, 1)]
    return sorted(rows)


# Made-up words, some common and some rare.
WORDS = [w for i, w in enumerate(["the", "Río", "日本", "x7", "fox", "ELM", "oak", "ash"] + [f"w{i}" for i in range(60)])
         for _ in range(max(1, 40 // (i + 1)))]


@pytest.mark.parametrize("block", [16, 4096])
def test_equals_scoring_everything(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    draw = random.Random(5)
    documents = [(i, " ".join(draw.choices(WORDS, k=draw.randrange(40)))) for i in range(300)]
    documents += [(900, None), (901, ""), (902, "the-fox;the_fox"), (903, "the-fox;the_fox"), (904, "Elm " * 30_000)]
    items = [(i, " ".join(draw.choices(WORDS, k=12))) for i in range(8)] + [(50, None), (51, "unheard"), (52, "fox fox elm")]
    found = ranked_search.best_documents(
        spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, length int").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert sorted(tuple(r) for r in found.collect()) == plain_search(documents, items, 5)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "fox")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert ranked_search.best_documents(documents.limit(0), items).collect() == []
    assert ranked_search.best_documents(documents, items.limit(0)).collect() == []
