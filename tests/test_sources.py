"""Dated folder reads (Avro and Parquet), hourly layout and text line numbering."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tunescope.sources.events import AVRO_FORMAT, read_dated_folders, read_tune_events, tune_events_for_day
from tunescope.sources.tables import read_text_lines


@pytest.mark.parametrize("fmt", ["avro", "parquet"])
def test_read_dated_folders_returns_the_day(spark, sf0001, fmt):
    events = read_tune_events(spark, sf0001)
    day = tune_events_for_day(events, "2026-12-01")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    writer_fmt = AVRO_FORMAT if fmt == "avro" else "parquet"
    hours = day.select((F.pmod(F.unix_micros("received_at"), F.lit(86_400_000_000)) / F.lit(3_600_000_000))
                       .cast("int").alias("h")).distinct().collect()
    for r in hours:
        part = day.where((F.pmod(F.unix_micros("received_at"), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int") == r.h)
        part.write.format(writer_fmt).save(f"{root}/2026/12/01/{r.h:02d}")
    got = read_dated_folders(spark, root, "2026-12-01", fmt=fmt, schema=events.schema)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, day.collect()))


def test_text_lines_are_numbered_per_file(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up text files with an empty line and a repeated line.
    with open(f"{root}/a.csv", "w") as fh:
        fh.write("h\nx\n\nx\n")
    with open(f"{root}/b.csv", "w") as fh:
        fh.write("h\ny\n")
    rows = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.line) for r in read_text_lines(spark, root).collect())
    assert rows == [("a.csv", 1, "h"), ("a.csv", 2, "x"), ("a.csv", 3, ""), ("a.csv", 4, "x"),
                    ("b.csv", 1, "h"), ("b.csv", 2, "y")]
