"""Dated periods of receivers' attributes, kept up to date as records arrive late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunescope.functions.fields import utc_date
from tunescope.operators.registry import DEVICE_ATTRIBUTES
from tunescope.operators.restatement import write_days
from tunescope.sources.versions import stored_table
from tunescope.workspace import new_run_dir

#: Seconds of a receiver's records that one task puts in order, so that a busy receiver is the work of many.
SLOT = 3600
ROWS = "receiverId string, at timestamp, " + ", ".join(f"{c} string" for c in DEVICE_ATTRIBUTES) + ", event_day date"


def _slot(seconds: int) -> Column:
    return F.floor(F.unix_micros("at") / (seconds * 1_000_000)).alias("slot")


def reports(events: DataFrame) -> DataFrame:
    """What each receiver reported at each time; of different values, the smallest counts."""
    rows = events.select(
        F.col("device.receiverId").alias("receiverId"), F.col("header.timestamp").alias("at"),
        *[F.col(f"device.{c}").alias(c) for c in DEVICE_ATTRIBUTES], utc_date("header.timestamp").alias("event_day"),
    ).where("receiverId is not null and at is not null")
    return _one_per_time(rows)


def _one_per_time(rows: DataFrame) -> DataFrame:
    return rows.groupBy("receiverId", "at", "event_day").agg(*[F.min(c).alias(c) for c in DEVICE_ATTRIBUTES])


def period_starts(rows: DataFrame, seconds: int) -> DataFrame:
    """The rows at which an attribute changes, with the values that hold from then on.

    ``rows`` has one row for each ``receiverId`` and time ``at``. An attribute keeps its last value
    where a row has none. Each slot of a receiver is put in order by itself; what held at its
    beginning comes from a short list of the receiver's slots.
    """
    slots = rows.withColumn("slot", _slot(seconds))
    ends = slots.groupBy("receiverId", "slot").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("at"))).alias(c) for c in DEVICE_ATTRIBUTES]
    )
    earlier = Window.partitionBy("receiverId").orderBy("slot")
    until = earlier.rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        "receiverId", "slot",
        F.when(F.lag("slot").over(earlier).isNotNull(), F.struct(
            *[F.last(c, ignorenulls=True).over(until).alias(c) for c in DEVICE_ATTRIBUTES]
        )).alias("carried"),
    )
    inside = Window.partitionBy("receiverId", "slot").orderBy("at")
    values = [F.coalesce(F.last(c, ignorenulls=True).over(inside), F.col(f"carried.{c}")).alias(c) for c in DEVICE_ATTRIBUTES]
    held = slots.join(carried, ["receiverId", "slot"]).select(
        "receiverId", "slot", "at", "event_day", "carried", F.struct(*values).alias("now")
    )
    before = F.coalesce(F.lag("now").over(inside), F.col("carried"))
    changed = held.withColumn("changed", ~F.col("now").eqNullSafe(before)).where("changed")
    return changed.select("receiverId", "at", "now.*", "event_day")


def merge_history_day(spark: SparkSession, folder: str, arrived: DataFrame, seconds: int = SLOT) -> list:
    """Merge the events of one arrival day into the history in ``folder``; return the event days it brought news of.

    ``folder`` holds two tables with a folder for each event day: ``reports``, what receivers reported, and
    ``periods``, the times at which their values changed. A late record can move all later periods, so
    the event days from the earliest news on are worked out again, starting with the values that held
    before; earlier days keep their files. A day that was merged before brings no news and writes nothing.
    Periods are written before reports, so a merge that was interrupted in between can be repeated.
    """
    found = reports(arrived)
    stored = stored_table(spark, f"{folder}/reports", ROWS)
    same = [F.col(f"found.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in ("receiverId", "at", "event_day", *DEVICE_ATTRIBUTES)]
    path = new_run_dir(spark, "new_reports")
    found.alias("found").join(stored.alias("stored"), same, "left_anti").write.parquet(path)
    new = spark.read.schema(ROWS).parquet(path)
    news = sorted(r["event_day"] for r in new.select("event_day").distinct().collect())
    if not news:
        return []
    since = F.lit(news[0])
    periods = stored_table(spark, f"{folder}/periods", ROWS)
    latest = periods.where((F.col("event_day") < since) & F.col("receiverId").isNotNull()).groupBy("receiverId").agg(
        F.max_by(F.struct("at", *DEVICE_ATTRIBUTES, "event_day"), "at").alias("row")
    ).select("receiverId", "row.*")
    rows = _one_per_time(stored.where(F.col("event_day") >= since).unionByName(new))
    starts = period_starts(rows.unionByName(latest), seconds).where(F.col("event_day") >= since)
    # a row without a receiver stands in every day, so that a day that lost all its periods is replaced too
    days = rows.select("event_day").distinct()
    path = new_run_dir(spark, "period_starts")
    starts.unionByName(days, allowMissingColumns=True).write.parquet(path)
    write_days(spark.read.schema(ROWS).parquet(path), f"{folder}/periods", "overwrite")
    write_days(new, f"{folder}/reports", "append")
    return news


def dated_periods(spark: SparkSession, folder: str, seconds: int = SLOT) -> DataFrame:
    """All stored periods, each up to the receiver's next one; the last one is open."""
    starts = stored_table(spark, f"{folder}/periods", ROWS).where("receiverId is not null").withColumn("slot", _slot(seconds))
    later = Window.partitionBy("receiverId").orderBy("slot")
    following = starts.groupBy("receiverId", "slot").agg(F.min("at").alias("first")).select(
        "receiverId", "slot", F.lead("first").over(later).alias("following")
    )
    inside = Window.partitionBy("receiverId", "slot").orderBy("at")
    return starts.join(following, ["receiverId", "slot"]).select(
        "receiverId", F.col("at").alias("valid_from"), F.coalesce(F.lead("at").over(inside), "following").alias("valid_to"),
        *DEVICE_ATTRIBUTES,
    )
