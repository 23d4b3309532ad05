"""Token pieces against the tokenizer itself, and packing against the laws of a packing."""

from __future__ import annotations

import bisect
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tunescope.llm import packing


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    gaps: list[int] = []
    opened = 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        if at == len(gaps):
            opened, gap = opened + 1, capacity
        else:
            gap = gaps.pop(at)
        bisect.insort(gaps, gap - length)
    return opened


def check_packing(rows: list, capacity: int) -> int:
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("lengths", [
    [100], [1] * 700, [51] * 40, [60, 40] * 30, list(range(1, 101)) * 3,
    [random.Random(3).randrange(30, 55) for _ in range(500)],
])
def test_packing_is_legal_and_about_as_tight_as_best_fit(spark, lengths):
    rows = spark.createDataFrame([(n, i) for i, n in enumerate(lengths)], "length long, sequence_name long").repartition(5)
    packed = packing.pack(rows, 100).collect()
    assert sorted(r["sequence_name"] for r in packed) == list(range(len(lengths)))
    assert check_packing(packed, 100) <= 1.02 * best_fit_decreasing(lengths, 100) + 1


def test_rounds_stay_few_whatever_the_number_of_documents():
    lengths = np.random.default_rng(4).integers(1, 513, 20_000)
    waiting = np.bincount(lengths, minlength=513)
    small, large = (packing.plan_rounds(waiting * times, 512) for times in (1, 1_000_000))
    assert len(large) < 3 * len(small)
    assert large[:, 3].max() < 1.005 * 1_000_000 * best_fit_decreasing(lengths.tolist(), 512)


def test_no_rows_and_wrong_lengths(spark):
    empty = spark.createDataFrame([], "length long, x string")
    assert packing.pack(empty, 10).columns == ["length", "x", "sequence", "offset"] and packing.pack(empty, 10).count() == 0
    for length in (0, 11, None):
        with pytest.raises(Exception, match="out of range"):
            packing.pack(spark.createDataFrame([(length,)], "length long"), 10)


def test_pieces_hold_the_tokens_of_the_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK", 4000)  # so that long texts are cut on the way
    monkeypatch.setattr(packing, "MEMORY", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reader = Tokenizer.from_file(path)
    reader.encode_special_tokens = True
    rng = random.Random(5)  # made-up texts with odd characters, contractions and marks
    parts = ["don't", "we'LL", "A.b,c", "'s", "x's.", "Éá≮", "İstanbul", "Σας", "12-34_5", " ", " wide", "\n\t",
             "<|endoftext|>", "日本語", "é,", "!?", "…", "\x1f", "ab", "the"]
    texts = [None, "", " ", "same", "same"] + ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(60)) for _ in range(80)]
    texts += [" ".join(rng.choices(parts, k=9000)), "x" * 9000]
    rows = [(i, t, "length") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got: dict[int, list] = {}
    for r in packing.token_pieces(docs, 64, path).orderBy("id", "piece").collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(got.setdefault(r["id"], [])) == 64 * r["piece"] and r["length"] == len(ids)
        got[r["id"]] += ids
    for i, text in enumerate(texts):
        assert got[i] == [*reader.encode(text or "", add_special_tokens=False).ids, 0], text
    assert packing.token_pieces(docs.limit(0), 64, path).count() == 0
