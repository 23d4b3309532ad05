"""Published totals of viewing days, kept up to date as records arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunescope.functions.fields import utc_date
from tunescope.operators.tunes import live_ip_tunes
from tunescope.sources.versions import stored_table
from tunescope.workspace import new_run_dir

COUNTED = "companyName string, uuid string, as_of date, event_day date"
TOTALS = "companyName string, as_of date, n_new long, n_total long, event_day date"


def write_days(rows: DataFrame, path: str, mode: str) -> None:
    """Write ``rows`` by viewing day; an overwrite replaces only the days that ``rows`` has."""
    rows.hint("rebalance", "event_day").write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("event_day").parquet(path)


def _days(rows: DataFrame) -> list:
    return [r["event_day"] for r in rows.select("event_day").distinct().collect()]


def restate_day(spark: SparkSession, folder: str, arrived: DataFrame, as_of) -> list:
    """Count the events that arrived on day ``as_of``, and return the viewing days that they changed.

    ``folder`` holds two tables, both with a folder for each viewing day. ``counted`` has every event
    once, with the day on which it first arrived; ``totals`` is what is published. Only changed
    viewing days are recounted and rewritten; all others keep their files.

    Arrival days are given in order. A repeated one finds nothing new and writes nothing, unless more
    of it has arrived. Totals are written before events are marked as counted, so a run that was
    interrupted in between can be repeated.
    """
    events = live_ip_tunes(arrived).select(
        F.col("asset.companyName").alias("companyName"), F.col("header.uuid").alias("uuid"),
        F.lit(as_of).cast("date").alias("as_of"), utc_date("header.timestamp").alias("event_day"),
    ).where("uuid is not null and event_day is not null").distinct()
    counted = stored_table(spark, f"{folder}/counted", COUNTED)
    before = counted.where(F.col("event_day").isin(_days(events))).alias("before")
    same = [F.col(f"events.{c}").eqNullSafe(F.col(f"before.{c}")) for c in ("event_day", "companyName", "uuid")]
    path = new_run_dir(spark, "arrived_events")
    events.alias("events").join(before, same, "left_anti").write.parquet(path)
    new = spark.read.schema(COUNTED).parquet(path)
    changed = _days(new)
    if changed:
        every = counted.where(F.col("event_day").isin(changed)).unionByName(new)
        counts = every.groupBy("event_day", "companyName", "as_of").agg(F.count(F.lit(1)).alias("n_new"))
        up_to_now = Window.partitionBy("event_day", "companyName").orderBy("as_of")
        write_days(counts.withColumn("n_total", F.sum("n_new").over(up_to_now)), f"{folder}/totals", "overwrite")
        write_days(new, f"{folder}/counted", "append")
    return sorted(changed)


def published_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Events of each viewing day and network that were new on each arrival day, and the total so far."""
    return stored_table(spark, f"{folder}/totals", TOTALS).select("event_day", "companyName", "as_of", "n_new", "n_total")
