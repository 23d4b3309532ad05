"""From raw documents to token ids: filter, de-duplicate, cut, decontaminate, encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes what a stage
returns as Parquet and gives it to the next one. All stages but the last return the columns of
``docs``. Extra columns pass through, null texts count as empty, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunescope.llm.byte_pairs import encode_texts
from tunescope.llm.leaks import find_leaks
from tunescope.llm.quality import fit_quality, labelled_sample, score_quality
from tunescope.llm.queries import GOOD
from tunescope.llm.repeats import remove_repeats
from tunescope.llm.simhash import simhash_groups
from tunescope.sources.tables import read_table
from tunescope.workspace import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score says that they are bad."""
    model = fit_quality(*labelled_sample(docs, read_table(spark, data_dir, "labels")))
    return score_quality(docs, model).where(F.col("score") >= GOOD).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows with equal id and text are one document. Documents without an id name no group, so of
    those only exact repeats are dropped.
    """
    groups = simhash_groups(docs, shingle=3, radius=3)
    later = groups.where("id <> component").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has.

    Documents of which nothing but white space remains are dropped.
    """
    cut = remove_repeats(docs, length=50, whole_characters=True)
    changed = F.size("removed") > 0
    text = F.when(changed, F.col("kept").cast("string")).otherwise(F.col("document.text"))
    left = cut.where(~changed | F.col("kept").cast("string").rlike(r"\S")).withColumn("text", text)
    new = {"text": F.col("text"), "n_chars": F.when(changed, F.length("text")).otherwise(F.col("document.n_chars"))
           if "n_chars" in docs.columns else None}
    return left.select(*(new[c].alias(c) if c in new else F.col(f"document.`{c}`") for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).where("size(leaks) = 0").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens``.

    ``text`` is what the ids decode to.
    """
    new = ("token_ids", "n_tokens")
    kept = [F.col("decoded").cast("string").alias(c) if c == "text" else F.col(f"document.`{c}`")
            for c in docs.columns if c not in new]
    return encode_texts(docs).select(*kept, F.col("ids").alias("token_ids"), F.floor(F.octet_length("ids") / 4).alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each one returns is written and read again."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
