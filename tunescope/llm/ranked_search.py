"""Ranked lexical search: the best documents for each query, by sequential reads of impact-sorted lists."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunescope.workspace import new_run_dir

#: Postings of a block of documents, and bytes of query text that are searched for in one pass.
BLOCK_POSTINGS, PASS_BYTES = 1 << 22, 4 << 20
#: Postings of each list that the first read takes; each further one goes this many times as deep.
FIRST, DEEPER = 256, 4
#: A-Z become small letters, digits and all bytes of other characters stay, anything else is a space.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters and digits and of characters beyond ASCII."""
    return (text or b"").translate(LETTERS).split()


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def saturation(count: np.ndarray, length: np.ndarray, documents: int, tokens: int) -> np.ndarray:
    """A term's ``count`` in a document of ``length`` terms, damped, in millionths."""
    norm = 75 + (25 * length * documents) // tokens
    return (1_000_000_000 * count) // (1000 * count + 12 * norm)


def index_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each row of ``id`` and ``text`` (binary): its length and counts of terms in ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.get
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1):
                own = terms(text.as_py())
                lengths.append(len(own))
                counts = Counter(map(number, own))
                counts.pop(None, None)
                found.append(counts)
            lists = pa.list_(pa.int32()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array([list(c) for c in found], lists[0]),
                 pa.array([list(c.values()) for c in found], lists[1])], ["id", "length", "terms", "counts"]
            )

    return docs.mapInArrow(run, "id long, length long, terms array<int>, counts array<long>")


class Block:
    """Postings of some documents: for each term a list of documents, largest value first."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, value: np.ndarray, vocabulary: int):
        order = np.lexsort((doc, -value, term))
        self.ids, self.doc, self.value = ids, doc[order], value[order]
        self.edges = np.searchsorted(term[order], np.arange(vocabulary + 1))

    def best(self, query: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents with a score above 0; ties go to smaller ids.

        What the lists have shown so far is a document's lower bound. Its upper bound adds the next
        value of each list that has not shown it. Reading goes deeper until every document whose
        upper bound reaches the k-th lower bound has a final score.
        """
        begins, ends, depth = self.edges[query], self.edges[query + 1], FIRST
        while True:
            stops = np.minimum(begins + depth, ends)
            more = stops < ends
            ahead = np.zeros(len(query), np.int64)
            ahead[more] = weights[more] * self.value[stops[more]]
            sizes = stops - begins
            which = np.repeat(np.arange(len(query)), sizes)
            at = np.arange(len(which)) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
            docs, count = self.doc[at], len(self.ids)
            # sums stay far below 2^53, so doubles hold them exactly
            lower = np.bincount(docs, weights[which] * self.value[at], count)
            upper = lower + ahead.sum() - np.bincount(docs, ahead[which], count)
            least = max(1, np.partition(lower, -k)[-k]) if count > k else 1
            if not more.any() or not ((upper >= least) & (upper > lower)).any():
                found = np.flatnonzero(lower >= least)
                found = found[np.lexsort((self.ids[found], -lower[found]))][:k]
                return self.ids[found], lower[found].astype(np.int64)
            depth *= DEEPER


#: What each block of documents answers; ``number`` tells queries with the same id apart.
ANSWERS = "number long, query long, id long, score long"


def _search(names: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]], vocabulary: int, documents: int,
            tokens: int, k: int):

    def answers(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        part = pa.Table.from_batches(rows).combine_chunks()
        lists = part.column("terms").combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        doc, lengths = np.repeat(np.arange(len(sizes)), sizes), part.column("length").to_numpy()
        value = saturation(part.column("counts").combine_chunks().flatten().to_numpy(), lengths[doc], documents, tokens)
        block = Block(part.column("id").to_numpy(), doc, lists.flatten().to_numpy(), value, vocabulary)
        found = [block.best(*q, k) for q in queries]
        number = np.repeat(np.arange(len(found)), [len(i) for i, _ in found])
        columns = number, names[number], *(np.concatenate(x) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["number", "query", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            if batch.num_rows:
                rows.append(batch)
                size += len(batch.column(2).flatten())
            if size > BLOCK_POSTINGS:
                yield answers(rows)
                rows, size = [], 0
        if rows:
            yield answers(rows)

    return run


def best_documents(docs: DataFrame, queries: DataFrame, k: int, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each row of ``queries``.

    A score adds up, over the terms of the query and their repeats, the term's weight times its
    damped count in the document (see ``term_weight`` and ``saturation``). All whole texts count.
    Returns ``query``, ``rank`` from 1, ``id`` and ``score``; ties go to smaller ids. Null and empty
    texts have no terms, and so they find nothing and are not found; the same holds for null ids.
    Rows of ``queries`` with the same id and other texts are answered separately, and equal rows once.

    Documents are counted and indexed in one pass, which keeps only the terms of the queries, and the
    index is written. Each task then searches the documents that it reads, in blocks, and Spark ranks
    what the blocks found. Queries are read in parts of ``PASS_BYTES`` at most, with a pass for each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    asked = queries.select(
        F.col(f"`{query_col}`").cast("long").alias("id"), F.col(f"`{query_text_col}`").cast("binary").alias("text")
    ).where("id is not null and text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, found = math.ceil(2 * size / PASS_BYTES) or 1, None
    for part in range(parts):
        chosen = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).orderBy("id", "text").collect()
        answers = _answer_part(texts, [(r["id"], terms(bytes(r["text"]))) for r in chosen], k)
        found = answers if found is None else found.unionAll(answers)
    return found


def _answer_part(texts: DataFrame, queries: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """The best documents for some queries, given by id and terms."""
    spark, path = texts.sparkSession, new_run_dir(texts.sparkSession, "term_index")
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, own in queries for t in own}))}
    index_terms(texts, vocabulary).write.parquet(path)
    index = spark.read.schema("id long, length long, terms array<int>, counts array<long>").parquet(path)
    documents, tokens = index.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one for each query term
        holding[row["term"]] = row["count"]
    weights = np.array([term_weight(documents, int(n)) for n in holding], np.int64)
    wanted = []
    for _, own in queries:
        counts = Counter(vocabulary[t] for t in own)
        numbers = np.array(list(counts), np.int64)
        wanted.append((numbers, weights[numbers] * np.array(list(counts.values()), np.int64)))
    rows = index.where("id is not null and size(terms) > 0")
    names = np.array([q for q, _ in queries], np.int64)
    answers = rows.mapInArrow(_search(names, wanted, len(vocabulary), documents, tokens, k), ANSWERS)
    best = Window.partitionBy("number", "query").orderBy(F.desc("score"), "id")
    ranked = answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query", "rank", "id", "score")
