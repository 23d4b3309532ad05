"""Nearest neighbours on made-up places, against all distances."""

from __future__ import annotations

import math
import random

from tunescope.operators.neighbours import nearest


def km(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2)))


def test_nearest_places_are_exact(spark):
    rng = random.Random(4)
    town = [(48 + rng.gauss(0, 0.01), 11 + rng.gauss(0, 0.01)) for _ in range(150)]
    block = [(48.1, 11.1)] * 30  # one tower, more homes than are asked for
    far = [(89.9, -170.0), (89.8, 20.0), (-12.0, 179.99), (-12.0, -179.99), (0.0, 0.0), (48.3, 11.3)]
    rows = [(p, f"{i:04d}", float(i)) for i, p in enumerate(town + far + block)]
    schema = "place struct<latitude double, longitude double>, id string, value double"
    got = nearest(spark.createDataFrame(rows, schema), spark.createDataFrame(rows, schema), 9).collect()
    assert len(got) == len({p for p, _, _ in rows})
    for row in got:
        want = sorted((round(km(tuple(row["place"]), p), 6), i) for p, i, _ in rows)[:9]
        assert [(round(n["km"], 6), n["id"]) for n in row["near"]] == want


def test_fewer_places_than_asked_for(spark):
    rows = [((1.0, 2.0), "a", 0.5), ((-1.0, 2.0), "b", 0.1)]
    known = spark.createDataFrame(rows, "place struct<latitude double, longitude double>, id string, value double")
    assert {len(r["near"]) for r in nearest(known, known, 5).collect()} == {2}
