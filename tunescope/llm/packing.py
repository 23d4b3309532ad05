"""Packing of token sequences into as few training sequences of fixed length as possible, by best fit."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunescope.workspace import new_run_dir

#: Characters that are tokenized at a time.
CHUNK = 4 << 20
#: Words whose tokens a worker remembers, twice over.
MEMORY = 250_000
#: A space may be put here without any effect on the tokens, and makes more words alike.
WORD_END = r"([a-z0-9])([^a-z0-9'\s\x80-\x{10FFFF}])"


class WordTokens:
    """Tokens of texts by a tokenizer that lower-cases and never joins text across white space.

    Each distinct word goes to the tokenizer once, as long as it is remembered: words that were
    not seen lately are forgotten.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # the names of special tokens are plain text here
        self.lately: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, packed as 32-bit integers."""
        found = [self.lately.get(w) for w in words]
        missing = [i for i, f in enumerate(found) if f is None]
        new = []
        for i in missing:
            found[i] = self.before.get(words[i])
            if found[i] is None:
                new.append(i)
        for i, e in zip(new, self.tokenizer.encode_batch_fast([words[i] for i in new], add_special_tokens=False)):
            found[i] = np.array(e.ids, "<u4").tobytes()
        if len(self.lately) > MEMORY:
            self.lately, self.before = {}, self.lately
        self.lately.update((words[i], found[i]) for i in missing)
        return found

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        spaced = pc.replace_substring_regex(pc.ascii_lower(pa.array(texts, pa.large_string())), WORD_END, r"\1 \2")
        split = pc.ascii_split_whitespace(spaced)
        words = split.flatten().dictionary_encode()
        ids = self._words(words.dictionary.to_pylist())
        sizes = np.array([len(i) // 4 for i in ids], np.int64)
        begins, which = np.cumsum(sizes) - sizes, words.indices.to_numpy()
        stops = np.concatenate([[0], np.cumsum(sizes[which])])
        place = np.arange(stops[-1]) + np.repeat(begins[which] - stops[:-1], sizes[which])
        flat = np.frombuffer(b"".join(ids), "<u4")[place]
        return np.split(flat, stops[split.offsets.to_numpy()[1:-1]])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text. Long texts are cut at spaces on the way."""
        group, size = [], 0
        for text in texts:
            if group and size + len(text) > CHUNK:
                yield from self._encode(group)
                group, size = [], 0
            if len(text) <= CHUNK:
                group.append(text)
                size += len(text)
                continue
            parts, start = [], 0
            while start < len(text):
                stop = text.find(" ", start + CHUNK)
                stop = len(text) if stop < 0 else stop
                parts += self._encode([text[start:stop]])
                start = stop
            yield np.concatenate(parts)
        if group:
            yield from self._encode(group)


_tokenizers: dict[str, WordTokens] = {}


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str | None = None, end: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of every whole text, and ``end`` after them, in pieces of ``capacity`` tokens.

    Returns ``id``, ``piece`` (from 0), ``start`` (the text's tokens before it), ``length`` and
    ``ids`` (packed little-endian unsigned 32-bit integers). Only the last piece of a text is
    shorter. A null or empty text is the end alone. ``tokenizer`` is the path of a tokenizer that
    drops white space and lower-cases; unless given, it is ``word_bpe_49k.json`` in the folder
    that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _tokenizers:  # a worker keeps what it remembers for its next task
            _tokenizers[path] = WordTokens(path)
        for batch in batches:
            rows, size = [], 0
            texts = (t.as_py() or "" for t in batch.column(1))
            for number, ids in zip(batch.column(0).to_pylist(), _tokenizers[path].encode(texts)):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((number, piece, start, len(part), part.tobytes()))
                size += len(ids)
                if size > CHUNK:
                    yield _table(rows)
                    rows, size = [], 0
            if rows:
                yield _table(rows)

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return texts.mapInArrow(run, "id long, piece int, start long, length long, ids binary")


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds.values())], list(kinds))


# --- best fit in rounds ----------------------------------------------------------------------------


def _successors(waiting: np.ndarray, gaps: dict[int, list[list[int]]]) -> Iterator[tuple[int, int, int, int]]:
    """One sweep over documents and gaps in ascending order of size.

    Each gap gets the largest document that fits and that no smaller gap took. Yields size of gap,
    length of document, number of gaps, and documents for each: if many are equally long, a gap
    takes several at once.
    """
    passed: list[list[int]] = []
    sizes = sorted({*np.flatnonzero(waiting).tolist(), *gaps})
    for size in sizes:
        if waiting[size]:
            passed.append([size, int(waiting[size])])
        free = sum(n for _, n in gaps.get(size, ()))
        while free and passed:
            length, count = passed[-1]
            each = max(1, min(size // length, count // free))
            some = min(free, count)
            yield size, length, some, each
            free -= some
            passed[-1][1] -= some * each
            if not passed[-1][1]:
                passed.pop()


def plan_rounds(waiting: np.ndarray, capacity: int) -> np.ndarray:
    """Where documents go, given how many there are of each length (``waiting[length]``).

    In each round a sweep matches gaps with documents, which shrinks the gaps; the next round
    matches what is left. Once nothing fits, new sequences are opened: one for every document over
    half the capacity, or half as many as the rest needs at least, so that later ones still find
    gaps. Equal documents differ only in their rank, and so do equal gaps, so a round is a short
    list of ranges of ranks, whatever the number of documents.

    Returns rows of length, first rank, documents for each sequence, first sequence, and offset.
    """
    waiting, ranks = waiting.copy(), np.zeros(len(waiting), np.int64)
    lengths, gaps, opened = np.arange(len(waiting)), {}, 0
    places: list[tuple[int, int, int, int, int]] = []
    while waiting.any():
        matches = list(_successors(waiting, gaps))
        if not matches:
            new = max(1, int(waiting[capacity // 2 + 1 :].sum()), int(waiting @ lengths) // capacity // 2)
            gaps.setdefault(capacity, []).append([opened, new])
            opened += new
        shrunk: list[tuple[int, list[int]]] = []
        for size, length, some, each in matches:
            waiting[length] -= some * each
            while some:
                first, count = gaps[size][-1]
                taken = min(some, count)
                places.append((length, ranks[length], each, first, capacity - size))
                ranks[length] += taken * each
                gaps[size][-1] = [first + taken, count - taken]
                if taken == count:
                    gaps[size].pop()
                shrunk.append((size - length * each, [first, taken]))
                some -= taken
        for size, sequences in shrunk:
            if size:
                gaps.setdefault(size, []).append(sequences)
        gaps = {size: free for size, free in gaps.items() if free}
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def _placed(places: np.ndarray):
    keys = (places[:, 0] << 48) + places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("_length", "_rank"))
            _, first, each, sequence, offset = places[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            at = rank - first
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(sequence + at // each), pa.array(offset + at % each * length)],
                ["_row", "sequence", "offset"],
            )

    return run


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows with a column ``length`` (1 to ``capacity``) into as few sequences as best fit can.

    Returns all columns of ``pieces``, and ``sequence`` (from 0) and ``offset``, the place in it;
    the rows of a sequence follow each other without gaps from 0 on. Other columns may have any
    names but these. A length that is null or out of range is an error.

    The rows are written first, so that a lost executor can't change their order. They are ranked
    among all of the same length: within the part that wrote them, and then by the counts of
    earlier parts. No length is gathered in one task, even if most rows share it.
    """
    spark, path = pieces.sparkSession, new_run_dir(pieces.sparkSession, "packing")
    length = F.col("length").cast("long")
    valid = F.when(length.between(1, capacity), length).otherwise(F.raise_error(F.lit("length out of range")).cast("long"))
    pieces.select(
        F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("_row"), valid.alias("_length"),
        F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    keys = ["_part", "_length"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*keys, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    waiting = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("_length").agg(F.sum("n").alias("n")).collect():  # a row for each length
        waiting[row["_length"]] = row["n"]
    ranked = rows.withColumn("_nth", F.row_number().over(Window.partitionBy(*keys).orderBy("_place"))).join(before, keys)
    ranked = ranked.select("_row", "_length", (F.col("_nth") - 1 + F.col("_before")).alias("_rank"))
    kinds = ranked.select("_row", F.lit(0).cast("long").alias("sequence"), F.lit(0).cast("long").alias("offset")).schema
    placed = ranked.mapInArrow(_placed(plan_rounds(waiting, capacity)), kinds)
    return placed.select("_row.*", "sequence", "offset")
