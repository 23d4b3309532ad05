"""Byte-level BPE encoding and decoding with a segment tree of pair ranks."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How texts are cut into pieces that are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: A leaf of the tree is a pair's rank and, below it, the pair's place; NEVER stands for no pair.
PLACE = 32
PLACES, NEVER = (1 << PLACE) - 1, 1 << 62
#: Encoded pieces and words that a worker remembers, twice over, and the longest that it does.
REMEMBERED, LONGEST = 150_000, 48
#: Cells of the trees that merge together.
CELLS = 1 << 20
ADJACENT = re.compile(r"\s\s").search


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a line for each token, its bytes in base64 and its rank."""
    with open(path, "rb") as f:
        return f.read()


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class Memo(dict):
    """Encoded strings. Those not used since the memory was last full are forgotten; long ones aren't kept."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.before = encode, {}

    def __missing__(self, key: str) -> bytes:
        value = self.before.get(key)
        if value is None:
            value = self.encode(key)
        if len(key) <= LONGEST:
            self[key] = value
        return value

    def new(self, keys: set[str]) -> list[str]:
        """Which of ``keys`` are short enough to keep and not known yet."""
        return [k for k in keys.difference(self) if k not in self.before and len(k) <= LONGEST]

    def make_room(self) -> None:
        if len(self) > REMEMBERED:
            self.before = dict(self)
            self.clear()


class BytePairCoder:
    """Encodes and decodes texts by the ranks of a vocabulary's tokens."""

    def __init__(self, ranks_file: bytes):
        pairs = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.cut = regex.compile(PATTERN).findall
        self.pieces = Memo(lambda piece: array("I", self.merge(piece.encode())).tobytes())
        self.spaced = Memo(lambda word: b"".join(map(self.pieces.__getitem__, self.cut(" " + word))))
        self.letters = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)])
        halves = [(self.ranks.get(t[:i], -1), self.ranks.get(t[i:], -1), r) for t, r in self.ranks.items() for i in range(1, len(t))]
        left, right, merged = np.array([h for h in halves if min(h) >= 0], np.int64).reshape(-1, 3).T
        order = np.argsort(left << PLACE | right)
        self.pairs, self.merged = np.append((left << PLACE | right)[order], NEVER), np.append(merged[order], -1)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the pair of lowest rank, leftmost first, is merged until none is left.

        Leaf i of the tree holds the rank and place of the pair that starts at byte i, and each
        inner node the smaller of its two children, so the root is the next pair to merge. A merge
        changes three leaves: the pair itself, the pair before it and the part that it swallows.
        """
        ranks, n = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        size, get = 1 << (n - 1).bit_length(), ranks.get
        tree = [NEVER] * (2 * size)
        for i in range(n - 1):
            if (rank := get(piece[i : i + 2])) is not None:
                tree[size + i] = rank << PLACE | i
        for node in range(size - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # starts of the neighbours
        while (least := tree[1]) < NEVER:
            at = least & PLACES
            gone = after[at]
            end = after[at] = after[gone]
            if end < n:
                before[end] = at
                rank = get(piece[at : after[end]])
            else:
                rank = None
            changes = [(gone, NEVER), (at, NEVER if rank is None else rank << PLACE | at)]
            if (previous := before[at]) >= 0:
                rank = get(piece[previous:end])
                changes.append((previous, NEVER if rank is None else rank << PLACE | previous))
            for leaf, value in changes:
                node = size + leaf
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    node >>= 1
                    if other < value:
                        value = other
                    if tree[node] == value:
                        break
                    tree[node] = value
        found, at = [], 0
        while at < n:
            found.append(ranks[piece[at : after[at]]])
            at = after[at]
        return found

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Leaves for pairs of token ids; -1 is no token."""
        pair = left << PLACE | right
        at = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merged[at] << PLACE | place, NEVER)

    def merge_together(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Packed token ids of many pieces of at most ``size`` bytes, a power of two.

        All trees take their next merge at the same time; otherwise this is ``merge``.
        """
        n, places = len(pieces), np.arange(size)
        sizes = np.array([len(p) for p in pieces])
        letters = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(n, size)
        token = np.full((n, size + 1), -1)  # one more place: what follows the last one
        token[:, :-1] = np.where(places < sizes[:, None], self.letters[letters], -1)
        alive = places < sizes[:, None]
        after, before = (np.tile(np.arange(size + 1) + step, (n, 1)) for step in (1, -1))
        tree = np.full((n, 2 * size), NEVER)
        tree[:, size:] = self._leaves(token[:, :-1], token[:, 1:], places)
        width = size
        while width > 1:
            tree[:, width // 2 : width] = np.minimum(tree[:, width : 2 * width : 2], tree[:, width + 1 : 2 * width : 2])
            width //= 2
        rows = np.flatnonzero(tree[:, 1] < NEVER)
        while len(rows):
            least = tree[rows, 1]
            at = least & PLACES
            gone = after[rows, at]
            end = after[rows, gone]
            token[rows, at], after[rows, at], before[rows, end], alive[rows, gone] = least >> PLACE, end, at, False
            previous = np.maximum(before[rows, at], 0)  # the first part has none before it: its own leaf is set twice
            ahead = self._leaves(token[rows, at], token[rows, end], at)
            behind = np.where(previous < at, self._leaves(token[rows, previous], token[rows, at], previous), ahead)
            node = size + np.stack([gone, at, previous])
            tree[rows, node[0]], tree[rows, node[1]], tree[rows, node[2]] = NEVER, ahead, behind
            while node[0, 0] > 1:
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] < NEVER]
        ids, stops = token[:, :-1][alive].astype("<u4").tobytes(), (4 * np.cumsum(alive.sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def _learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are not known yet, those of about the same length together."""
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for piece in self.pieces.new(pieces):
            letters = piece.encode()
            if (rank := self.ranks.get(letters)) is not None:
                self.pieces[piece] = rank.to_bytes(4, "little")
            else:
                by_size.setdefault(1 << (len(letters) - 1).bit_length(), []).append((piece, letters))
        for size, group in by_size.items():
            for start in range(0, len(group), step := max(1, CELLS // size)):
                part = group[start : start + step]
                self.pieces.update(zip([p for p, _ in part], self.merge_together([b for _, b in part], size)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers.

        A piece never reaches over a single space, it can only start with one. So texts without
        neighbouring white space are looked up word by word.
        """
        self.pieces.make_room()
        self.spaced.make_room()
        wide = [bool(ADJACENT(t)) for t in texts]
        parts = [self.cut(t) if w else t.split(" ") for t, w in zip(texts, wide)]
        words = self.spaced.new(set().union(*(p[1:] for p, w in zip(parts, wide) if not w)))
        cuts = [self.cut(" " + word) for word in words]
        self._learn(set().union(*(p for p, w in zip(parts, wide) if w), *cuts))
        piece, spaced = self.pieces.__getitem__, self.spaced.__getitem__
        self.spaced.update((word, b"".join(map(piece, cut))) for word, cut in zip(words, cuts))
        return [
            b"".join(map(piece, p)) if w else b"".join([*map(piece, self.cut(p[0])), *map(spaced, p[1:])])
            for p, w in zip(parts, wide)
        ]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def _coder(ranks_file: bytes) -> BytePairCoder:
    return BytePairCoder(ranks_file)


def encode_texts(docs: DataFrame, ranks_path: str | None = None, text_col: str = "text") -> DataFrame:
    """Encode every whole text; special tokens are ordinary text.

    Returns ``document``, a struct of all columns of ``docs``, ``ids``, the token ids as packed
    little-endian unsigned 32-bit integers, and ``decoded``, the bytes that the ids stand for.
    A null text is empty and has no ids. The rank file is read once, by the driver.
    """
    ranks_file, field = read_ranks(ranks_path or default_ranks_path()), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.column(0).slice(start, 1000)
                ids = coder.encode([t.as_py() or "" for t in part.flatten()[field]])
                decoded = [coder.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part, pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["document", "ids", "decoded"]
                )

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    return rows.mapInArrow(run, T.StructType().add(rows.schema["document"]).add("ids", "binary").add("decoded", "binary"))
