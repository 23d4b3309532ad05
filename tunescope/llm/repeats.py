"""Removal of passages that repeat across documents, by suffix sorting with a difference cover.

Every text is a string of bytes. A byte is removed if a window of ``length`` bytes covers it
that also starts in a document with a smaller id. Only text that can repeat is sorted:

1. Each window is represented by its anchor, the ``ANCHOR``-byte string in it with the smallest
   hash. Equal windows have equal anchors, so a window can only repeat if its anchor does.
   Blocks of documents exchange sorted sets of anchor hashes to learn which ones do.
2. Runs of windows under a repeating anchor become pieces of text. Equal pieces are kept once
   per block, with their smallest document. All pieces of an anchor meet in one bucket.
3. A bucket's suffixes are sorted: triples at two of three positions are sorted and named, the
   names are sorted by recursion, and the remaining suffixes are merged in. Neighbours that
   agree in ``length`` bytes are one window, which belongs to its smallest document.
4. The runs to remove return to the blocks, where the documents are cut.

All exchanges are by block or bucket, whose number grows with the input, so no step gathers
more than a bounded share. A passage that very many documents hold is one piece per block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ANCHOR = 16
#: Bytes of text in a block.
BLOCK_BYTES = 4 << 20
#: Bytes of text that are hashed at a time, and those that are sorted.
CHUNK, SORTED = 1 << 19, 1 << 18
NO_ID = (1 << 63) - 1


def _mix(a: np.ndarray, factor: int, shift: int) -> np.ndarray:
    a = a * np.uint64(factor)
    a ^= a >> np.uint64(shift)
    return a


def _anchor_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes, the smallest hash of an ``ANCHOR``-byte string in it."""
    h, width = _mix(text.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 29), 1
    while width < ANCHOR:
        h = _mix(h[:-width] * np.uint64(0xBF58476D1CE4E5B9) + h[width:], 0xD6E8FEB86659FD93, 32)
        width *= 2
    span, width = length - ANCHOR + 1, 1
    while 2 * width <= span:
        h, width = np.minimum(h[:-width], h[width:]), 2 * width
    return np.minimum(h[: len(h) - (span - width)], h[span - width :])


def _runs(texts: list[bytes], length: int):
    """Runs of windows with one anchor: text number, first window, number of windows, hash.

    A run has at most 256 windows, so that a piece of text stays short. A long text is hashed in
    parts that overlap, so each of its windows is in one part.
    """
    parts = [(i, a) for i, t in enumerate(texts) for a in range(0, max(1, len(t) - length + 1), CHUNK)]
    text, offset = np.array(parts, np.int64).reshape(-1, 2).T
    start = 0
    while start < len(parts):
        joined, size, stop = [], 0, start
        while stop < len(parts):
            i, a = parts[stop]
            part = texts[i][a : a + CHUNK + length - 1]
            if joined and size + len(part) > CHUNK:
                break
            joined.append(part)
            size, stop = size + len(part), stop + 1
        sizes = np.array([len(p) for p in joined])
        if size >= length:
            hashes = _anchor_hashes(np.frombuffer(b"".join(joined), np.uint8), length)
            begins = np.cumsum(sizes) - sizes
            owner = np.repeat(np.arange(len(sizes)), sizes)[: len(hashes)]
            place = np.arange(len(hashes)) - begins[owner]
            inside = place + length <= sizes[owner]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
            at = np.flatnonzero(new)
            counts = np.diff(np.append(at, len(hashes)))
            at, counts = at[inside[at]], counts[inside[at]]
            cuts = -(-counts // 256)
            if len(at) and cuts.max() > 1:
                step = 256 * (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts))
                at, counts = np.repeat(at, cuts) + step, np.minimum(np.repeat(counts, cuts) - step, 256)
            # smallest hashes crowd near zero; mixed once more, they spread evenly over the buckets
            of = start + owner[at]
            yield text[of], offset[of] + place[at], counts, _mix(hashes[at], 0xFF51AFD7ED558CCD, 33)
        start = stop


def _all_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    found = list(_runs(texts, length))
    if not found:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    return tuple(np.concatenate(x) for x in zip(*found))


def _documents(block: pa.Table, field: int) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Ids (the largest number for a null), texts and versions of a block's documents.

    Versions tell different texts with the same id apart, whatever the order of the rows; they
    are 0 for all others. ``field`` is the place of the text among the document's columns.
    """
    column = pc.struct_field(block.column("document"), [field]).cast(pa.binary())
    texts = [t or b"" for t in column.to_pylist()]
    ids = block.column("id").fill_null(NO_ID).to_numpy()
    versions = np.zeros(len(ids), np.int64)
    values, counts = np.unique(ids, return_counts=True)
    for value in values[counts > 1].tolist():
        rows = np.flatnonzero(ids == value).tolist()
        number = {d: i for i, d in enumerate(sorted({xxhash.xxh128_digest(texts[r]) for r in rows}))}
        versions[rows] = [number[xxhash.xxh128_digest(texts[r])] for r in rows]
    return ids, texts, versions


def _union(owner: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping and adjacent runs [start, stop) of each owner; owners are counted from 0."""
    if not len(owner):
        return owner, start, stop
    order = np.lexsort((start, owner))
    owner, start, stop = owner[order], start[order], stop[order]
    wide = int(stop.max()) + 2
    reach = np.maximum.accumulate(owner * wide + stop)
    new = np.ones(len(owner), bool)
    new[1:] = owner[1:] * wide + start[1:] > reach[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner)) - 1
    return owner[first], start[first], reach[last] - owner[first] * wide


# --- suffix sorting ---------------------------------------------------------------------------


def _pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Numbers that order pairs of non-negative numbers, small enough for 64 bits."""
    most = int(low.max(initial=0)) + 1
    if (int(high.max(initial=0)) + 1) * most >= 1 << 62:
        high = np.unique(high, return_inverse=True)[1]
    return high * most + low


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (non-negative numbers) in alphabetical order.

    Positions that leave a remainder of 1 or 2 by 3 are the difference cover: for any two
    suffixes there is a shift below 3 that brings both onto it, where names decide.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.zeros(n + 4, np.int64)
    s[:n] = text + 1
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)  # a last triple of ends, if n leaves 1
    sample = np.concatenate([ones, twos])
    pairs = _pairs(s[:-1], s[1:])
    triples = _pairs(pairs[sample], s[sample + 2])
    order = np.argsort(triples)
    ranked = triples[order]
    names = np.empty(len(sample), np.int64)
    names[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
    if names[order[-1]] + 1 < len(sample):
        order = suffix_order(names)
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    covered = sample[order]
    covered = covered[covered < n]
    rest = np.arange(0, n, 3)
    by_one, by_two = _pairs(s[:-1], rank[1:]), _pairs(pairs[:-1], rank[2:])
    rest = rest[np.argsort(by_one[rest])]
    on_one, on_two = covered[covered % 3 == 1], covered[covered % 3 == 2]
    place = (
        np.arange(len(rest))
        + np.searchsorted(by_one[on_one], by_one[rest])
        + np.searchsorted(by_two[on_two], by_two[rest])
    )
    result, free = np.empty(n, np.int64), np.ones(n, bool)
    result[place] = rest
    free[place] = False
    result[free] = covered
    return result


def _earlier_windows(pieces: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``pieces`` that also start in a piece of a smaller owner: piece number, place."""
    sizes = np.array([len(p) + 1 for p in pieces])
    begins = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"\0".join(pieces) + bytes(9), np.uint8)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    order = suffix_order(text[: len(piece)])
    order = order[order - begins[piece[order]] + length < sizes[piece[order]]]
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    same = np.ones(len(order) - 1, bool)
    for shift in [*range(0, length - 8, 8), length - 8]:
        part = words[order + shift]
        same &= part[1:] == part[:-1]
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    owner = owners[piece[order]]
    least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(order))))
    found = order[least < owner]
    return piece[found], found - begins[piece[found]]


# --- steps that Spark runs on blocks and buckets ------------------------------------------------


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each anchor hash, which never falls as the hash grows."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _anchors_of_block(field: int, length: int, buckets: int):
    def run(block: pa.Table) -> pa.Table:
        _, texts, _ = _documents(block, field)
        hashes = np.unique(_all_runs(texts, length)[3])
        full, first = np.unique(_bucket(hashes, buckets), return_index=True)
        return pa.table({
            "bucket": pa.array(full, pa.int64()),
            "block": pa.array([block.column("block")[0].as_py()] * len(full), pa.int64()),
            "hashes": pa.array([part.tobytes() for part in np.split(hashes, first[1:])][: len(full)], pa.binary()),
        })

    return run


def _repeating_anchors(bucket: pa.Table) -> pa.Table:
    """Return to every block those of its hashes that another block has too."""
    sets = [np.frombuffer(h, np.uint64) for h in bucket.column("hashes").to_pylist()]
    hashes = np.sort(np.concatenate(sets))
    shared = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
    kept = [s[np.isin(s, shared, assume_unique=True)].tobytes() if len(shared) else b"" for s in sets]
    return pa.table({"block": bucket.column("block"), "hashes": pa.array(kept, pa.binary())})


PIECES = pa.schema([(n, pa.int64()) for n in ("id", "version", "start", "stop", "anchor")] + [("piece", pa.binary())])


def _packed(rows: pa.Table) -> bytes:
    """Rows as one compressed value, which takes far less room in an exchange than the rows do."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _pieces_of_block(field: int, length: int, buckets: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts, versions = _documents(block, field)
        text, place, count, hashes = _all_runs(texts, length)
        order = np.argsort(hashes)
        first = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0)[: len(order)])
        owner = ids[text[order]]
        least, most = (f.reduceat(owner, first) if len(first) else owner for f in (np.minimum, np.maximum))
        shared = np.frombuffer(b"".join(answers.column("hashes").to_pylist()), np.uint64)
        at = np.flatnonzero(np.isin(hashes, np.union1d(shared, hashes[order][first[least < most]])))
        text, place, count, hashes = text[at], place[at], count[at], hashes[at]
        stop = place + count + length - 1
        pieces = [texts[t][a:b] for t, a, b in zip(text.tolist(), place.tolist(), stop.tolist())]
        earliest: dict[bytes, int] = {}
        owners = ids[text].tolist()
        for piece, owner in zip(pieces, owners):
            if owner < earliest.get(piece, NO_ID + 1):
                earliest[piece] = owner
        later = np.array([earliest[p] < o for p, o in zip(pieces, owners)], bool)
        gone = _union(text[later], place[later], stop[later])  # a smaller document here has the piece
        own, number = np.flatnonzero(~later), block.column("block")[0].as_py()
        text_ = np.concatenate([gone[0], text[own]])
        anchor = np.concatenate([np.zeros(len(gone[0]), np.uint64), hashes[own]])
        bucket = _bucket(anchor, buckets)
        bucket[: len(gone[0])] = number % buckets
        rows = pa.table([
            ids[text_], versions[text_], np.concatenate([gone[1], place[own]]), np.concatenate([gone[2], stop[own]]),
            anchor.view(np.int64), pa.array([None] * len(gone[0]) + [pieces[i] for i in own], pa.binary()),
        ], schema=PIECES)
        order = np.lexsort((anchor, bucket))
        rows, full = rows.take(pa.array(order)), np.unique(bucket)
        cuts = np.append(np.searchsorted(bucket[order], full), len(order)).tolist()
        packed = [_packed(rows.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])]
        return pa.table({
            "bucket": pa.array(full, pa.int64()), "block": pa.array([number] * len(full), pa.int64()),
            "pieces": pa.array(packed, pa.binary()),
        })

    return run


def _runs_of_bucket(length: int):
    def run(bucket: pa.Table) -> pa.Table:
        parts = [pa.ipc.open_stream(p).read_all() for p in bucket.column("pieces").to_pylist()]
        blocks = np.repeat(bucket.column("block").to_numpy(), [p.num_rows for p in parts])
        rows = pa.concat_tables(parts).add_column(0, "block", pa.array(blocks, pa.int64()))
        known, rows = (rows.filter(f(rows.column("piece"))) for f in (pc.is_null, pc.is_valid))
        names = ["block", "id", "version", "start", "stop"]
        if not rows.num_rows:
            return known.select(names)
        rows = rows.sort_by("anchor")
        ids, starts, stops, anchors = (rows.column(c).to_numpy() for c in ("id", "start", "stop", "anchor"))
        # equal pieces have one anchor, so numbers in order of appearance keep those of an anchor together
        pieces = rows.column("piece").combine_chunks().dictionary_encode()
        number = pieces.indices.to_numpy()
        owners = np.full(len(pieces.dictionary), NO_ID)
        np.minimum.at(owners, number, ids)
        later = owners[number] < ids  # a smaller document has the whole piece
        row, begin, end = [np.flatnonzero(later)], [starts[later]], [stops[later]]
        own = np.flatnonzero(~later)
        own = own[np.argsort(number[own], kind="stable")]
        # a window repeats elsewhere only if its anchor has several pieces; only those are sorted
        appears = np.flatnonzero(np.diff(np.maximum.accumulate(number), prepend=-1) > 0)
        _, group, many = np.unique(anchors[appears], return_inverse=True, return_counts=True)
        several = np.flatnonzero(many[group] > 1)
        sizes = (stops - starts)[appears[several]]
        before = np.cumsum(sizes) - sizes
        first_of_group = np.flatnonzero(np.diff(group[several], prepend=-1) != 0)
        batch = np.repeat(before[first_of_group], np.diff(np.append(first_of_group, len(several)))) // SORTED
        for some in np.split(several, np.flatnonzero(np.diff(batch)) + 1) if len(several) else []:
            piece, place = _earlier_windows(pieces.dictionary.take(pa.array(some)).to_pylist(), owners[some], length)
            piece = some[piece]
            order = np.argsort(piece, kind="stable")
            piece, place = piece[order], place[order]
            here = own[np.searchsorted(number[own], some[0]) : np.searchsorted(number[own], some[-1], "right")]
            first = np.searchsorted(piece, number[here])
            found = np.searchsorted(piece, number[here], "right") - first
            rows_ = np.repeat(here, found)
            which = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(first, found)
            row.append(rows_)
            begin.append(starts[rows_] + place[which])
            end.append(starts[rows_] + place[which] + length)
        found, begin_, end_ = _union(np.concatenate(row), np.concatenate(begin), np.concatenate(end))
        mine = rows.select(names[:3]).take(pa.array(found))
        mine = mine.append_column("start", pa.array(begin_, pa.int64())).append_column("stop", pa.array(end_, pa.int64()))
        return pa.concat_tables([known.select(names), mine])

    return run


def _whole(text: bytes, at: int, step: int) -> int:
    """Move a cut to the edge of the UTF-8 character that it divides."""
    while 0 < at < len(text) and text[at] >> 6 == 2:
        at += step
    return at


def _cut_block(field: int, whole_characters: bool):
    def run(block: pa.Table, runs: pa.Table) -> pa.Table:
        ids, texts, versions = _documents(block, field)
        rows: dict[tuple[int, int], int] = {}
        same = [rows.setdefault(k, len(rows)) for k in zip(ids.tolist(), versions.tolist())]
        owner = np.array([rows[k] for k in zip(*(runs.column(c).to_pylist() for c in ("id", "version")))], np.int64)
        owner, start, stop = _union(owner, *(runs.column(c).to_numpy() for c in ("start", "stop")))
        first, last = np.searchsorted(owner, same), np.searchsorted(owner, same, "right")
        kept, removed = [], []
        for text, a, b in zip(texts, first.tolist(), last.tolist()):
            cuts = list(zip(start[a:b].tolist(), stop[a:b].tolist()))
            if whole_characters:
                cuts = [(_whole(text, x, -1), _whole(text, y, 1)) for x, y in cuts]
            edges = [0, *(e for c in cuts for e in c), len(text)]
            kept.append(b"".join([text[x:y] for x, y in zip(edges[::2], edges[1::2])]) if cuts else text)
            removed.append([{"start": x, "stop": y} for x, y in cuts])
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
        return pa.table({"document": block.column("document"), "kept": pa.array(kept, pa.binary()), "removed": spans})

    return run


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """Remove passages of at least ``length`` bytes that a document with a smaller id has too.

    Returns one row per row of ``docs``: ``document``, a struct of all its columns, ``kept``,
    the bytes that remain, joined, and ``removed``, the runs taken out as byte offsets
    [start, stop) in order. Passages are compared in the input, so a passage is removed even
    where its earlier copy is removed itself. Matches never span two documents, and a passage
    that one document repeats stays. A null text is empty; a null id counts as larger than any
    other; of rows with equal ids none is earlier. With ``whole_characters``, characters that a
    passage's edge divides are removed too. ``length`` is 17 at least.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR}")
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text_col}`").cast("binary")))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES) + 1
    number, field = F.col(f"`{id_col}`").cast("long"), docs.columns.index(text_col)
    placed = docs.select(
        F.pmod(F.xxhash64(number), F.lit(blocks)).cast("long").alias("block"), number.alias("id"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
    )
    by_block = placed.groupBy("block")
    anchors = by_block.applyInArrow(_anchors_of_block(field, length, blocks), "bucket long, block long, hashes binary")
    answers = anchors.groupBy("bucket").applyInArrow(_repeating_anchors, "block long, hashes binary")
    pieces = by_block.cogroup(answers.groupBy("block")).applyInArrow(
        _pieces_of_block(field, length, blocks), "bucket long, block long, pieces binary"
    )
    runs = pieces.groupBy("bucket").applyInArrow(
        _runs_of_bucket(length), "block long, id long, version long, start long, stop long"
    )
    spans = T.ArrayType(T.StructType().add("start", "long").add("stop", "long"))
    result = T.StructType().add(placed.schema["document"]).add("kept", "binary").add("removed", spans)
    return by_block.cogroup(runs.groupBy("block")).applyInArrow(_cut_block(field, whole_characters), result)
