"""Erasing what is held about customers whose accounts are closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunescope.sources.versions import finished_versions
from tunescope.workspace import new_run_dir

CLOSED = "CLOSED"
#: Fields that an attribute line must have to tell an account's status.
ATTRIBUTE_FIELDS = 16
#: Whole tables are written here up to three times, so they are packed tighter than by default.
PACKED = {"compression": "zstd"}


def plain_id(value: Column) -> Column:
    """An id as it is compared: in upper case and without outer spaces; null if nothing is left."""
    text = F.upper(F.trim(value))
    return F.when(text != "", text)


def erased_ids(attributes: DataFrame, links: DataFrame) -> DataFrame:
    """Ids of closed accounts, and of receivers all of whose accounts are closed, in column ``id``.

    ``attributes`` has the ``fields`` of attribute lines: an account is closed if each of its lines says so.
    ``links`` has pairs of ``account`` and ``receiver``.
    """
    lines = attributes.where(F.size("fields") >= ATTRIBUTE_FIELDS)
    accounts = lines.groupBy(plain_id(F.get("fields", F.lit(0))).alias("id")).agg(
        F.bool_and(F.array_contains("fields", CLOSED)).alias("closed")
    ).where("id is not null and closed").select("id")
    pairs = links.select(plain_id(F.col("account")).alias("id"), plain_id(F.col("receiver")).alias("receiver")).dropna().distinct()
    held = pairs.join(accounts.withColumn("closed", F.lit(True)), "id", "left")
    receivers = held.groupBy("receiver").agg(F.bool_and(F.col("closed").isNotNull()).alias("gone")).where("gone")
    return accounts.unionByName(receivers.select(F.col("receiver").alias("id"))).distinct()


def mark_lines(lines: DataFrame, fields: Column, ids: DataFrame) -> DataFrame:
    """Add ``erased``: whether any of a line's ``fields`` is one of ``ids``. Lines are told apart by ``part`` and ``line_no``.

    Only ids meet the list of erased ones, which Spark sends to every task if it is small.
    """
    found = lines.select("part", "line_no", F.explode(F.array_distinct(F.transform(fields, plain_id))).alias("id"))
    hits = found.join(ids, "id", "left_semi").select("part", "line_no").distinct()
    marked = lines.join(hits.withColumn("hit", F.lit(True)), ["part", "line_no"], "left")
    return marked.withColumn("erased", F.col("hit").isNotNull()).drop("hit")


def mark_events(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``erased``: whether an event's receiver is one of ``ids``."""
    marked = events.withColumn("id", plain_id(F.col("device.receiverId"))).join(ids.withColumn("hit", F.lit(True)), "id", "left")
    return marked.withColumn("erased", F.col("hit").isNotNull()).drop("id", "hit")


def lay_out(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Table ``name`` in ``folder``, with a folder for each ``part``; if it isn't there yet, it is written from ``rows``."""
    spark, path = rows.sparkSession, f"{folder}/{name}"
    if name not in finished_versions(spark, folder)[0]:
        rows.hint("rebalance", "part").write.options(**PACKED).partitionBy("part").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def erase_marked(marked: DataFrame, path: str) -> DataFrame:
    """Rewrite the parts of the table at ``path`` that have ``erased`` rows without these; return counts of all parts.

    ``marked`` is the table with ``erased``. Other parts keep their files. What is kept is written
    aside first, so no row is lost if the work is interrupted.
    """
    spark, aside = marked.sparkSession, new_run_dir(marked.sparkSession, "erasure")
    marked.groupBy("part").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("erased").alias("n_erased")
    ).write.parquet(f"{aside}/counts")
    counts = spark.read.parquet(f"{aside}/counts")
    changed = counts.where("n_erased > 0").collect()
    if changed:
        kept = marked.where(F.col("part").isin([r["part"] for r in changed]) & ~F.col("erased")).drop("erased")
        kept.write.options(**PACKED).parquet(f"{aside}/kept")
        kept = spark.read.schema(kept.schema).parquet(f"{aside}/kept")
        kept.hint("rebalance", "part").write.mode("overwrite").options(
            **PACKED, partitionOverwriteMode="dynamic").partitionBy("part").parquet(path)
        escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        for row in changed:
            if row["n_rows"] == row["n_erased"]:  # no row is left to replace this part
                kept.drop("part").limit(0).write.mode("overwrite").parquet(f"{path}/part={escape(row['part'])}")
    return counts
