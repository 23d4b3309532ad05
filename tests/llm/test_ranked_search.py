"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tunescope.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs: list, queries: list, k: int) -> set:
    counts = [(i, Counter(words(t)), len(words(t))) for i, t in docs]
    filled = [n for _, _, n in counts if n]
    holding = Counter(w for _, c, _ in counts for w in c)
    found = set()
    for query, text in set(queries):
        scores = []
        for i, own, n in counts:
            score = 0
            for w in words(text):
                if own[w]:
                    weight = math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * holding[w] + 1)))
                    norm = 100 - 25 + (25 * n * len(filled)) // sum(filled)
                    score += weight * ((1_000_000_000 * own[w]) // (1000 * own[w] + 12 * norm))
            if score > 0 and i is not None:
                scores.append((-score, i))
        found |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("small", [False, True])
def test_best_documents(spark, monkeypatch, small):
    if small:  # many blocks, short reads and several passes over the queries
        monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 50)
        monkeypatch.setattr(ranked_search, "FIRST", 1)
        monkeypatch.setattr(ranked_search, "DEEPER", 2)
        monkeypatch.setattr(ranked_search, "PASS_BYTES", 900)
    rng = random.Random(6)  # made-up words, the first ones frequent
    known = [f"W{i}" for i in range(30)] + ["É", "é", "ab c", "x-y", "a_b", "日本"]
    text = lambda n: rng.choice([" ", ", "]).join(known[min(rng.randrange(36), rng.randrange(36))] for _ in range(n))
    docs = [(i, text(rng.randrange(40))) for i in range(300)] + [(300 + i, "w1 w2 W2") for i in range(30)]
    docs += [(400, None), (401, ""), (402, "--"), (403, text(20_000)), (None, "w1 w29")]
    queries = [(i, text(rng.randrange(12))) for i in range(12)] + [(20, None), (21, ""), (22, "unheard"), (23, "w1 w2"), (23, "w1 w2")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, id int")
    got = [tuple(r) for r in ranked_search.best_documents(frame, asked, 7).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(docs, queries, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a c")], "item_id long, text string")
    for d, q in ((docs.limit(0), asked), (docs, asked.limit(0)), (docs.where("false"), asked.where("false"))):
        assert ranked_search.best_documents(d, q, 3).collect() == []
