"""The operators of this package on the stored tables, with production parameters.

Each job takes (spark, data_dir), where data_dir holds ``<table>.parquet``.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunescope.llm.byte_pairs import encode_texts
from tunescope.llm.centroids import cluster_vectors
from tunescope.llm.chat import format_chats
from tunescope.llm.language_model import PARTS, score_texts
from tunescope.llm.leaks import find_leaks
from tunescope.llm.main_text import extract_main_text
from tunescope.llm.metric_search import top_products
from tunescope.llm.packing import pack, token_pieces
from tunescope.llm.quality import fit_quality, labelled_sample, score_quality
from tunescope.llm.ranked_search import best_documents
from tunescope.llm.repeats import remove_repeats
from tunescope.llm.sharding import shard_records
from tunescope.llm.simhash import simhash_groups
from tunescope.sources.tables import read_table

SHARDS = 8
#: Documents with a lower quality score are predicted to be bad.
GOOD = 0.3
#: Tokens of a training sequence.
SEQUENCE = 2048


def fold(column: str, folds: int):
    """A fixed fold of a row, by the CRC-32 of its id as text; null ids are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"), shingle=3, radius=3)
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without 50-byte passages of earlier documents."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), length=50)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return cut.select(
        "document.doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with repaired roles, rendered for training."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    dealt = shard_records(read_table(spark, data_dir, "documents"), SHARDS)
    return dealt.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labels outside a held-out fifth."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = fit_quality(*labelled_sample(docs, labels.where(fold("doc_id", 5) != 0)))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("document.doc_id", "score").select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector, in 64ths."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = read_table(spark, data_dir, "embeddings").where(finite).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")
    )
    return top_products(points, points.where("id % 20 = 0"), k=20).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learnt from the documents outside a held-out seventh."""
    docs = read_table(spark, data_dir, "documents")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    scores = score_texts(docs, fold("doc_id", 7) == 2, part)
    return scores.withColumnRenamed("id", "doc_id").withColumn("held_out", fold("doc_id", 7) == 2)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and the text that they decode to."""
    coded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return coded.select(
        "document.doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and the edits it took."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    found = find_leaks(docs.select("doc_id", "text"), benchmark)
    return found.select("document.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), SEQUENCE)
    keys = pieces.select("id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(keys, SEQUENCE).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", F.col("sequence").alias("sequence_id"), "offset"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return best_documents(docs, benchmark, k=20).select(
        F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score"
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the 64-dimensional embeddings, in 1024ths, after ten rounds."""
    whole = (F.size("embedding") == 64) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    points = read_table(spark, data_dir, "embeddings").where(whole).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")
    )
    draw = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")).cast("binary"), 256)
    first = points.where("id is not null").orderBy(draw, "vector").limit(8).collect()
    found, centroids = cluster_vectors(points, np.array([r["vector"] for r in first], np.int64), rounds=10)
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = totals.join(F.broadcast(spark.createDataFrame(names, "cluster int, centroid_sha256 string")), "cluster")
    everything = totals.agg(F.sum("cluster_inertia").alias("inertia"))
    of_cluster = F.broadcast(totals.crossJoin(everything))  # a row for each centroid
    return found.join(of_cluster, "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
