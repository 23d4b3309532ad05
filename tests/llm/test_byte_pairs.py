"""Byte-pair coding against a plain merge loop, and the round trip of odd texts."""

from __future__ import annotations

import base64
import random
from array import array

from tunescope.llm.byte_pairs import BytePairCoder, default_ranks_path, encode_texts, read_ranks


def plain_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    if piece in ranks:
        return [ranks[piece]]
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while True:
        pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not pairs:
            return [ranks[p] for p in parts]
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_tree_merges_like_the_plain_loop():
    coder, rng = BytePairCoder(read_ranks(default_ranks_path())), random.Random(5)
    pieces = ["".join(rng.choices("abet nsäß漢é'1", k=rng.randrange(1, 40))) for _ in range(500)] + ["a" * 700]
    for piece in pieces:
        assert coder.merge(piece.encode()) == plain_merge(piece.encode(), coder.ranks)
    short = [p.encode() for p in pieces if len(p.encode()) <= 64]
    assert [list(array("I", i)) for i in coder.merge_together(short, 64)] == [coder.merge(p) for p in short]


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr("tunescope.llm.byte_pairs.REMEMBERED", 20)
    coder, rng = BytePairCoder(read_ranks(default_ranks_path())), random.Random(7)
    for _ in range(40):
        text = " ".join("".join(rng.choices("abcé", k=rng.randrange(1, 60))) for _ in range(9))
        (ids,) = coder.encode([text])
        assert coder.decode(ids).decode() == text
        assert list(array("I", ids)) == [i for p in coder.cut(text) for i in plain_merge(p.encode(), coder.ranks)]


def test_library_gives_the_same_ids(spark):
    import tiktoken

    from tunescope.llm.byte_pairs import PATTERN

    lines = read_ranks(default_ranks_path()).splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("same", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)  # made-up texts, rich in white space of all kinds
    parts = [" ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "a", "Word", "don't", "'s", "12", "½", "!?", "é", "日本", "🙂", "\0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)] + ["x" * 5000, "", None, "<|endoftext|>"]
    docs = spark.createDataFrame([(t, "kept") for t in texts], "text string, ids string")
    for row in encode_texts(docs).collect():
        text = row["document"]["text"] or ""
        assert list(array("I", bytes(row["ids"]))) == known.encode_ordinary(text), repr(text)
        assert bytes(row["decoded"]).decode() == text and row["document"]["ids"] == "kept"
