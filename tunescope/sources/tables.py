"""Access to the stored input tables, one Parquet data set per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_TABLES = (
    "account_lines",
    "device_account_lines",
    "profile_lines",
    "attribute_lines",
    "exclusion_lines",
    "telemetry_lines",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw line table: ``file_name``, ``line_no``, ``line``."""
    return read_table(spark, data_dir, name).select("file_name", "line_no", "line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files (a file, folder or glob) into the raw line-table shape.

    ``line_no`` is the 1-based position of a line in its file.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("line_no"),
        F.col("value").alias("line"),
    )
    return number_lines(raw)


def number_lines(lines: DataFrame) -> DataFrame:
    """Turn ``line_no`` from the start of the split that a line was read in into its position in the file.

    ``lines`` are as Spark read them. Large files are split across tasks as usual; each
    split's first line number comes from the line counts of the earlier splits of the same
    file, a table with one row per split. Lines are never shuffled.
    """
    raw = lines.withColumnRenamed("line_no", "_block").withColumn("_pos", F.monotonically_increasing_id())
    splits = raw.groupBy("file_name", "_block").agg(
        F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    number = (F.col("_offset") + F.col("_pos") - F.col("_first_pos") + 1).cast("long").alias("line_no")
    return raw.join(F.broadcast(splits), ["file_name", "_block"]).select(
        *[number if c == "line_no" else c for c in lines.columns]
    )
