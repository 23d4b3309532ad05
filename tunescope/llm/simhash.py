"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunescope.operators.components import connected_components
from tunescope.workspace import new_run_dir

BITS = 64
SEED = 42
#: Fingerprints of one bucket that are compared with each other in memory.
BUCKET = 512
#: How often buckets are divided by covering masks; the last leave about eight open bits.
DEPTH = 3


def fingerprint(text: bytes | None, shingle: int) -> bytes:
    """The 64-bit SimHash of a text, as eight big-endian bytes.

    A-Z are lower-cased and words are runs of anything but ASCII white space. Every shingle of
    ``shingle`` words votes with the bits of its XXH64, repeats included; a bit is set if more
    than half of the votes set it. A text without words has the fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return bytes(8)
    digest, join = xxhash.xxh64_digest, b" ".join
    if len(words) <= shingle:
        return digest(join(words), SEED)
    shingles = zip(*(words[i:] for i in range(shingle)))
    votes = np.frombuffer(b"".join([digest(join(s), SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    total = np.zeros(BITS, np.int64)
    for i in range(0, len(votes), 1 << 16):
        total += np.unpackbits(votes[i : i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * total > len(votes)).tobytes()


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (a signed long with the same bits) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = b"".join([fingerprint(t.as_py(), shingle) for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.frombuffer(prints, ">i8").astype(np.int64))], ["id", "fingerprint"]
            )

    picked = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    return picked.mapInArrow(run, "id long, fingerprint long")


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks over the bits of ``free`` of which every pair within ``radius`` agrees on one.

    Bit i gets a nonzero code of radius + 1 bits; mask v takes the bits whose code has an odd
    number of ones in common with v. The codes of at most ``radius`` differing bits span less
    than the whole space, so some v is orthogonal to all of them, and its mask avoids them.
    """
    codes = (1 << (radius + 1)) - 1
    places = [b for b in range(BITS) if free >> b & 1]
    return [
        sum(1 << b for i, b in enumerate(places) if ((i % codes + 1) & v).bit_count() % 2)
        for v in range(1, codes + 1)
    ]


def _mask_splits(radius: int) -> list[tuple[int, list[int]]]:
    """For no mask and for each mask of every depth but the last: the masks of the next depth."""
    full, level, rows = (1 << BITS) - 1, [0], []
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    for _ in range(DEPTH):
        finer = [[m | s for s in covering_masks(full & ~m, radius)] for m in level]
        rows += [(signed(m), [signed(f) for f in some]) for m, some in zip(level, finer)]
        level = [f for some in finer for f in some]
    return rows


def _tree_links(prints: np.ndarray, ids: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links of a spanning forest of one bucket's fingerprints within ``radius``."""
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
            for other in left[near]:
                yield int(ids[at]), int(ids[other])
            reached.extend(left[near])
            left = left[~near]


def _bucket_links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            members = batch.column(0)
            flat, offsets = members.flatten(), np.asarray(members.offsets) - members.offsets[0].as_py()
            prints, ids = np.asarray(flat.field(0)).view(np.uint64), np.asarray(flat.field(1))
            for start, stop in zip(offsets[:-1], offsets[1:]):
                found.extend(_tree_links(prints[start:stop], ids[start:stop], radius))
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def print_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links that connect all fingerprints within ``radius`` bits, without listing every pair.

    ``prints`` has one row per distinct ``fingerprint`` with its ``id``. Each is stored in one
    bucket per covering mask, keyed by the bits that the mask keeps. A bucket of more than
    ``BUCKET`` fingerprints is split by covering masks over the bits that it leaves open, which
    again miss no pair. After two splits so few bits are open that a bucket is small for good.
    """
    splits = prints.sparkSession.createDataFrame(_mask_splits(radius), "mask long, finer array<long>")
    rows, links = prints.select("fingerprint", "id", F.lit(0).cast("long").alias("mask")), None
    for depth in range(DEPTH):
        rows = rows.join(F.broadcast(splits), "mask").select("fingerprint", "id", F.explode("finer").alias("mask"))
        rows = rows.withColumn("kept", F.col("fingerprint").bitwiseAND(F.col("mask")))
        rows = rows.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("mask", "kept")))
        small = rows.where("size > 1" if depth == DEPTH - 1 else f"size > 1 and size <= {BUCKET}")
        members = small.groupBy("mask", "kept").agg(F.collect_list(F.struct("fingerprint", "id")).alias("members"))
        found = members.select("members").mapInArrow(_bucket_links(radius), "a long, b long")
        links = found if links is None else links.unionAll(found)
        rows = rows.where(f"size > {BUCKET}").select("fingerprint", "id", "mask")
    return links.distinct()


def simhash_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``radius`` bits.

    Returns for every row of ``docs``: ``id``, ``fingerprint`` (long) and ``component``, the
    smallest id of its group. Null and empty texts share the fingerprint zero. A null id never
    names a group, so a group of null ids only has a null name. Other columns are not read.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "simhash")
    fingerprints(docs, shingle, id_col, text_col).write.parquet(path)
    marked = spark.read.schema("id long, fingerprint long").parquet(path)
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("id"))
    named = prints.where("id is not null")
    labels = connected_components(print_links(named, radius))
    names = prints.join(labels, prints["id"] == labels["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component")
    )
    return marked.join(names, "fingerprint", "left").select("id", "fingerprint", "component")
