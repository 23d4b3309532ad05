"""Nested channel-tune events: reading, day selection and dated folder layouts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunescope.functions.fields import day_folder, utc_date
from tunescope.sources.tables import read_table

# Spark's built-in Avro file format, named by class; the short name ``avro`` needs the
# separate spark-avro package on the class path.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_tune_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tune-event table."""
    return read_table(spark, data_dir, "tune_events")


def day_bounds(day) -> tuple[Column, Column]:
    """Literal UTC instants of the start of ``day`` and of the next day."""
    d = _dt.date.fromisoformat(str(day)[:10])
    nxt = d + _dt.timedelta(days=1)
    start = F.lit(f"{d.isoformat()} 00:00:00+00:00").cast("timestamp")
    end = F.lit(f"{nxt.isoformat()} 00:00:00+00:00").cast("timestamp")
    return start, end


def arrived_on(day, column: str = "received_at") -> Column:
    """Predicate: the timestamp column falls on UTC date ``day``.

    Stated as a range of literal instants, so it reaches the Parquet scan as pushed
    filters and skips row groups and files of other days.
    """
    start, end = day_bounds(day)
    return (F.col(column) >= start) & (F.col(column) < end)


def tune_events_for_day(events: DataFrame, day) -> DataFrame:
    """Rows that arrived on ``day`` (UTC date of ``received_at``), nesting unchanged.

    Event time plays no part: a late record belongs to the day it arrived.
    """
    return events.where(arrived_on(day))


def read_dated_folders(spark: SparkSession, root: str, day, fmt: str = "parquet",
                       schema=None) -> DataFrame:
    """Read one day from a ``yyyy/MM/dd/HH/`` folder tree, as delivered by collectors.

    The date is turned into a glob (``root/yyyy/MM/dd/*/*``), so only that day's
    folders are listed. ``fmt`` may be ``avro`` (Spark's built-in Avro format is used by
    class name) or any file format Spark reads.
    """
    if fmt == "avro":
        fmt = AVRO_FORMAT
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{root.rstrip('/')}/{day_folder(day)}/*/*")


def write_hourly_layout(events: DataFrame, path: str, fmt: str = "parquet",
                        mode: str = "overwrite") -> None:
    """Write events partitioned by UTC arrival date and hour (``day=…/hour=…``).

    ``events`` is the whole table, so an overwrite replaces all of it and leaves no
    partition of an earlier run. Rows are clustered by partition, so that each task writes
    few files, and adaptive execution splits hours that are too large for one task.
    """
    if fmt == "avro":
        fmt = AVRO_FORMAT
    micros = F.unix_micros("received_at")
    laid_out = events.withColumn("day", utc_date("received_at")).withColumn(
        "hour", (F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    )
    (
        laid_out.hint("rebalance", "day", "hour")
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy("day", "hour")
        .format(fmt)
        .save(path)
    )
