"""Line-level reports on the raw extracts: inventory, headers, fields, guards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.functions.fields import folder_day, split_fields
from tunescope.sources.extracts import (
    GUARDED, HEADER, LOADED, QUARANTINED, ExtractSpec, mark_headers,
)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def line_inventory(lines: DataFrame, extract: str) -> DataFrame:
    """Per file: lines, empty lines, characters and copies of the file's first line.

    First lines come from a map with an entry for each file, so a large file is counted by
    many tasks.
    """
    return mark_headers(lines, ["file_name"]).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.length("line") == 0).alias("n_empty"),
        F.sum(F.length("line")).cast("long").alias("n_chars"),
        F.count_if("is_header").alias("n_header_copies"),
    ).select(F.lit(extract).alias("extract"), "*")


def header_free_lines(lines: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Lines other than copies of the header, the first line of the smallest file.

    Where ``spec`` has a header for each day, it is chosen among the files of one dated folder;
    files outside such folders share one.
    """
    by = ["day"] if spec.header_per_day else None
    marked = mark_headers(lines.withColumn("day", folder_day("file_name")), by)
    return marked.where(~F.col("is_header")).select(F.lit(spec.table).alias("extract"), "file_name", "line_no", "line")


def delimited_fields(lines: DataFrame, extract: str, sep: str) -> DataFrame:
    """Every line split into fields with the split-and-unquote rule."""
    return lines.select(
        F.lit(extract).alias("extract"), "file_name", "line_no",
        split_fields("line", sep).alias("fields"),
    ).select("extract", "file_name", "line_no", F.size("fields").alias("n_fields"), "fields")


def guard_rejected_lines(lines: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Header-free lines with fewer fields than the extract's guard."""
    free = header_free_lines(lines, spec)
    n = F.size(split_fields("line", spec.sep))
    return free.select("extract", "file_name", "line_no", n.cast("int").alias("n_fields")).where(
        F.col("n_fields") < spec.guard
    )


def ingest_counts(classified: DataFrame, extract: str) -> DataFrame:
    """Line accounting of one classified extract; the four parts add up to ``n_lines``."""
    def n(status):
        return F.count(F.when(F.col("status") == status, F.lit(1)))

    return classified.agg(
        F.count(F.lit(1)).alias("n_lines"),
        n(HEADER).alias("n_header"),
        n(GUARDED).alias("n_guarded"),
        n(QUARANTINED).alias("n_quarantined"),
        n(LOADED).alias("n_loaded"),
    ).select(F.lit(extract).alias("extract"), "*")
