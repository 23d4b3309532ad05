"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from tunescope.llm import simhash


def test_masks_cover_every_pair_within_the_radius():
    rng = random.Random(2)
    masks = simhash.covering_masks((1 << 64) - 1, 3)
    for _ in range(5000):
        changed = sum(1 << b for b in rng.sample(range(64), rng.randrange(4)))
        assert any(m & changed == 0 for m in masks)


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 3)  # so that small data splits buckets too
    rng = random.Random(4)  # made-up fingerprints: centres, and steps of a few bits away from them
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(25):
            prints.add(at)
            at ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5)))
    values = np.array(sorted(prints), np.uint64)
    rows = [(int(v), i) for i, v in enumerate(values.view(np.int64))]
    links = simhash.print_links(spark.createDataFrame(rows, "fingerprint long, id long"), 3)
    label = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
    want = list(range(len(values)))
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3).tolist():
            a, b = want[i], want[j]
            want = [min(a, b) if w in (a, b) else w for w in want]
    assert [label.get(i, i) for i in range(len(values))] == want


def test_odd_rows(spark):
    rows = [(3, None), (2, ""), (5, " \n"), (7, "one two"), (8, "ONE two"), (None, "one  two"), (None, "alone"), (7, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "id").selectExpr("id", "text", "1 as component")
    got = sorted(((r["id"] or 0, r["component"]) for r in simhash.simhash_groups(docs, id_col="id").collect()), key=str)
    assert got == [(0, 7), (0, None), (2, 2), (3, 2), (5, 2), (7, 7), (7, 7), (8, 7)]
    assert simhash.simhash_groups(docs.limit(0), id_col="id").count() == 0
