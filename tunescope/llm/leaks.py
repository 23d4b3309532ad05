"""Benchmark passages in documents, by the q-gram lemma and banded alignment."""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Length of a q-gram in characters, and the share of a passage's characters that may be edited.
GRAM, EDITS = 12, 0.06
#: Bytes of benchmark text that one pass over the documents looks for.
PASS_BYTES = 8 << 20
#: Characters of documents that are looked up at a time.
CHUNK = 1 << 20
HIT = "item_id: bigint, start: bigint, stop: bigint, edits: bigint"


def _normal(text: str | None) -> str:
    """Lower case, with a space for each other white space character."""
    text = (text or "").lower()
    for space in "\t\n\r\f\v":
        text = text.replace(space, " ")
    return text


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` characters from each place on; GRAM is 12 = 8 + 4."""
    h = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    by_width = {}
    for width in (1, 2, 4):
        h = h[:-width] * np.uint64(0xBF58476D1CE4E5B9) + (h[width:] ^ (h[width:] >> np.uint64(31)))
        by_width[2 * width] = h
    tail = by_width[4][8:]
    h = by_width[8][: len(tail)] * np.uint64(0x94D049BB133111EB) + tail
    return h ^ (h >> np.uint64(29))


def budget(length: int) -> int:
    """Edits allowed in a passage: a share of its length, as far as the lemma can still filter."""
    return max(0, min(int(EDITS * length), (length - 2 * GRAM) // GRAM))


def band_edits(item: np.ndarray, text: np.ndarray, first: int, most: int) -> tuple[int, int, int] | None:
    """Align ``item`` with the part of ``text`` that takes the fewest edits, within a band.

    A cell on diagonal d has used i characters of the item and i + d of the text; the band has
    the ``2 * most + 2`` diagonals from ``first`` on. Returns edits, start and stop of the part, or
    None if it takes more than ``most`` edits. Each cell holds edits and starting diagonal in one
    number, so the smallest number is the best alignment.
    """
    width = 2 * most + 2
    steps = np.arange(width) * width
    window = np.full(len(item) + width, 0xFFFFFFFF, np.uint32)  # no character, before and after the text
    low, high = max(0, first), min(len(text), first + len(window))
    window[low - first : max(low, high) - first] = text[low:high]
    cell = np.arange(width)
    for i, c in enumerate(item):
        best = cell + width * (window[i : i + width] != c)
        np.minimum(best[:-1], cell[1:] + width, out=best[:-1])  # without this character of the item
        cell = np.minimum.accumulate(best - steps) + steps  # with further characters of the text
        if i % 16 == 0 and cell.min() >= (most + 1) * width:
            return None
    end = int(cell.argmin())
    edits, start = divmod(int(cell[end]), width)
    return (edits, max(0, first + start), min(len(text), first + end + len(item))) if edits <= most else None


class Passages:
    """The q-grams of benchmark passages, sorted by hash, with a bit map in front.

    Passages too short for the lemma are looked up as they are.
    """

    def __init__(self, items: list[tuple[int, str]]):
        self.short = ahocorasick.Automaton()
        by_text: dict[str, list[int]] = {}
        for number, text in items:
            if 0 < len(text) < 2 * GRAM:
                by_text.setdefault(text, []).append(number)
        for text, numbers in by_text.items():
            self.short.add_word(text, (len(text), numbers))
        self.short.make_automaton()
        self.items = [(i, _codes(t)) for i, t in items if len(t) >= 2 * GRAM]
        grams = [_grams(c) for _, c in self.items]
        sizes = np.array([len(g) for g in grams], np.int64)
        every = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.item = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.place = (np.arange(len(every)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[order]
        self.most = np.array([budget(len(c)) for _, c in self.items], np.int64)
        self.least = sizes - GRAM * self.most  # q-grams that survive this many edits
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hashes >> np.uint64(42)] = True

    def search_short(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """As ``search``, for exact copies of short passages that don't begin or end inside a word."""
        if not len(self.short):
            return
        for t, text in enumerate(texts):
            for last, (length, numbers) in self.short.iter(text):
                start, stop = last + 1 - length, last + 1
                inside = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
                if not inside(start) and not inside(stop):
                    yield from ((t, number, start, stop, 0) for number in numbers)

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Text number, item id, start, stop and edits of each passage found in ``texts``."""
        sizes = np.array([len(t) for t in texts])
        codes = _codes("".join(texts))
        if len(codes) < GRAM or not len(self.hashes):
            return
        begins = np.cumsum(sizes) - sizes
        grams = _grams(codes)
        hits = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        first = np.searchsorted(self.hashes, grams[hits])
        many = np.searchsorted(self.hashes, grams[hits], "right") - first
        at = np.repeat(hits, many)
        which = np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)
        text = np.searchsorted(begins, at, "right") - 1
        inside = at + GRAM <= begins[text] + sizes[text]
        text, at, which = text[inside], at[inside], which[inside]
        item = self.item[which]
        diagonal = at - begins[text] - self.place[which] + len(self.place)  # positive
        # bands of 2 (k + 1) diagonals start at every (k + 1)th, so any k + 1 neighbours share one
        step = self.most[item] + 1
        band = np.concatenate([diagonal // step, diagonal // step - 1])
        text, item = np.tile(text, 2), np.tile(item, 2)
        if not len(text):
            return
        order = np.lexsort((band, item, text))
        text, item, band = text[order], item[order], band[order]
        new = np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(band) != 0))
        start = np.flatnonzero(new)
        counts = np.diff(np.append(start, len(text)))
        start = start[counts >= self.least[item[start]]]
        last = (-1, -1, 0)
        for t, i, b in zip(text[start].tolist(), item[start].tolist(), band[start].tolist()):
            most, (number, wanted) = int(self.most[i]), self.items[i]
            own = codes[begins[t] : begins[t] + sizes[t]]
            found = band_edits(wanted, own, b * (most + 1) - len(self.place), most)
            if found and (last[:2] != (t, i) or found[2] > last[2] + most):  # else the band before had it
                last = (t, i, found[2])
                yield t, number, found[1], found[2], found[0]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Search every whole text for benchmark passages, lower-cased and with plain spaces.

    A passage counts as found if at most ``budget(its length)`` characters were inserted,
    deleted or replaced. A document that holds it shares so many q-grams with it in some band of
    diagonals that the count alone rules out nearly all others; banded alignment decides on the
    rest. Passages of under ``2 * GRAM`` characters are found only as exact copies between the edges
    of words. Null and empty ones are not searched.

    Returns ``document``, a struct of all columns of ``docs``, and ``leaks``, an array of
    ``item_id``, ``start``, ``stop`` (in characters) and ``edits``; it is empty for clean, empty
    and null texts. The benchmark is read in parts of ``PASS_BYTES`` at most, and the documents
    are passed through a search for each part.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where(
        "id is not null and text is not null"
    ).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, field = math.ceil(2 * size / PASS_BYTES) or 1, docs.columns.index(text_col)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    rows = rows.withColumn("leaks", F.array().cast(f"array<struct<{HIT}>>"))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).orderBy("id", "text").collect()
        rows = rows.mapInArrow(_search([(r["id"], _normal(r["text"])) for r in chosen], field), rows.schema)
    return rows


def _search(items: list[tuple[int, str]], field: int):
    hit = pa.list_(pa.struct([(c.split(":")[0], pa.int64()) for c in HIT.split(", ")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(items)
        for batch in batches:
            texts = batch.column(0).flatten()[field]
            leaks = batch.column(1).to_pylist()
            start, group, size = 0, [], 0
            for number, text in enumerate(texts):
                group.append(_normal(text.as_py()))
                size += len(group[-1])
                if size >= CHUNK or number + 1 == len(texts):
                    for t, item, low, high, edits in (*passages.search(group), *passages.search_short(group)):
                        leaks[start + t].append({"item_id": item, "start": low, "stop": high, "edits": edits})
                    start, group, size = number + 1, [], 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(leaks, hit)], ["document", "leaks"])

    return run
