"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import random

import numpy as np

from tunescope.llm import repeats
from tunescope.llm.repeats import remove_repeats, suffix_order


def brute_force(rows, length):
    """Bytes kept per row, by looking up every window in a dictionary."""
    first: dict[bytes, float] = {}
    order = lambda i: float("inf") if i is None else i
    for i, t in rows:
        b = (t or "").encode()
        for p in range(len(b) - length + 1):
            w = b[p : p + length]
            first[w] = min(first.get(w, float("inf")), order(i))
    kept = []
    for i, t in rows:
        b = (t or "").encode()
        gone = [False] * len(b)
        for p in range(len(b) - length + 1):
            if first[b[p : p + length]] < order(i):
                gone[p : p + length] = [True] * length
        kept.append((i, bytes(c for c, g in zip(b, gone) if not g)))
    return sorted(kept, key=lambda x: (order(x[0]), x[1]))


def test_suffix_order_is_alphabetical():
    rng = np.random.default_rng(1)
    for n in range(50):
        text = rng.integers(0, 3, n)
        assert suffix_order(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_removes_exactly_the_repeated_windows(spark):
    rng = random.Random(3)  # all texts are made up for the test
    words = ["alpha", "beta", "gamma", "é", "日本", "x", "\n"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(n))
    passages = [prose(12) for _ in range(6)]
    rows = [(i, prose(rng.randrange(30)) + rng.choice(passages) + prose(rng.randrange(9))) for i in range(80)]
    rows += [(i + 80, rows[7][1]) for i in range(20)]
    rows += [(200, "a" * 900), (201, "a" * 700 + "b"), (202, ""), (203, None), (None, rows[3][1]), (None, None)]
    rows += [(300, passages[0] * 3), (300, passages[0] * 2), (5, rows[5][1]), (301, "0" * 49), (302, "0" * 49)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "'k' as kept", "text", "1 as block")
    got = remove_repeats(docs).select("document.doc_id", "document.kept", "kept", "removed").collect()
    assert {r[1] for r in got} == {"k"}
    key = lambda x: (float("inf") if x[0] is None else x[0], x[1])
    assert sorted(((r[0], bytes(r[2])) for r in got), key=key) == brute_force(rows, 50)


def test_parts_of_long_texts_hold_every_window_once(monkeypatch):
    rng = np.random.default_rng(4)
    texts = [rng.integers(97, 101, n, np.uint8).tobytes() for n in (0, 900, 49, 50, 100, 149, 150, 2000, 3)]

    def windows():
        text, place, count, hashes = repeats._all_runs(texts, 50)
        runs = zip(text.tolist(), place.tolist(), count.tolist(), hashes.tolist())
        return sorted((t, p + i, h) for t, p, n, h in runs for i in range(n))

    whole = windows()
    assert [w[:2] for w in whole] == [(i, p) for i, t in enumerate(texts) for p in range(len(t) - 49)]
    for chunk in (1, 60, 100, 700):
        monkeypatch.setattr(repeats, "CHUNK", chunk)
        assert windows() == whole


def test_passage_across_parts_of_a_long_text(spark):
    rng = random.Random(8)
    passage, rest = (bytes(rng.choices(range(97, 123), k=n)).decode() for n in (300, 3 * repeats.CHUNK))
    at = repeats.CHUNK - 120
    docs = spark.createDataFrame([(1, passage), (2, rest[:at] + passage + rest[at:])], "doc_id long, text string")
    kept = {r[0]: r[1].decode() for r in remove_repeats(docs).select("document.doc_id", "kept").collect()}
    assert kept == {1: passage, 2: rest}


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
