"""Jobs that maintain keyed or partitioned tables."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunescope.functions.fields import split_fields, utc_date
from tunescope.operators import erasure, neighbours
from tunescope.operators import registry as reg
from tunescope.operators.history import dated_periods, merge_history_day
from tunescope.operators.restatement import published_totals, restate_day
from tunescope.plans.common import events
from tunescope.sources import extracts
from tunescope.sources.tables import read_lines
from tunescope.sources.events import tune_events_for_day, write_hourly_layout
from tunescope.sources.versions import finished_versions
from tunescope.workspace import new_run_dir, stable_dir


def arrival_days(ev: DataFrame) -> list:
    """The UTC days on which ``ev`` arrived, in order: a handful of dates that drive daily merges."""
    days = ev.where("received_at is not null").select(utc_date("received_at").alias("day")).distinct()
    return [r["day"] for r in days.orderBy("day").collect()]


def merge_day(spark: SparkSession, folder: str, day_events: DataFrame, day) -> DataFrame:
    """Merge one day of events into the receiver registry stored in ``folder``; return the registry.

    A merge appends the event ids that no earlier one counted, and then writes the registry,
    one row per receiver, as the next version. One that was interrupted can be repeated.
    """
    done, number = finished_versions(spark, folder, "registry")
    registry, seen = reg.empty_registry(spark)
    if done:
        seen = spark.read.schema(seen.schema).parquet(*[f"{folder}/{v}/new_ids" for v in done])
        registry = spark.read.schema(registry.schema).parquet(f"{folder}/{done[-1]}/registry")
    path = f"{folder}/{number}_{day}"
    reg.new_event_ids(seen, day_events).write.parquet(f"{path}/new_ids")
    new_ids = spark.read.schema(seen.schema).parquet(f"{path}/new_ids")
    reg.merge_registry(registry, new_ids, day_events).write.parquet(f"{path}/registry")
    return spark.read.schema(registry.schema).parquet(f"{path}/registry")


def receiver_registry_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the receiver registry up to date by merging each new arrival day in order.

    With ``folder`` the registry stored there is maintained: days before the last one that it has
    are not merged again. The last one is, since it may not have been over at the time. Without
    ``folder`` a new registry is built.
    """
    folder = folder or new_run_dir(spark, "receiver_registry")
    ev = events(spark, data_dir)
    done, _ = finished_versions(spark, folder, "registry")
    last = max((version.split("_")[1] for version in done), default="")
    for day in arrival_days(ev):
        if str(day) >= last:
            merge_day(spark, folder, tune_events_for_day(ev, day), day)
    done, _ = finished_versions(spark, folder, "registry")
    registry, _ = reg.empty_registry(spark)
    if done:
        registry = spark.read.schema(registry.schema).parquet(f"{folder}/{done[-1]}/registry")
    return reg.registry_view(registry)


def profile_latest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Profiles resolved to one row per receiver, the last line in file order winning.

    The typed profile rows are upserted into the table stored in ``folder``, keyed by
    ``RECEIVER_ID``, or into a new one. Rows keep the file and line that they come from, so
    an older file that is loaded late, or again, never overwrites a newer row.
    """
    folder = folder or new_run_dir(spark, "profile_latest")
    order = ["file_name", "line_no"]
    classified = extracts.classify_extract(spark, data_dir, extracts.PROFILES)
    rows = extracts.loaded_rows(classified, extracts.PROFILES, extra=tuple(order))
    done, number = finished_versions(spark, folder)
    if done:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{folder}/{done[-1]}"))
    latest = reg.latest_by_key(rows, "RECEIVER_ID", order, [*extracts.PROFILES.columns, *order])
    latest.write.parquet(f"{folder}/{number}")
    return spark.read.schema(latest.schema).parquet(f"{folder}/{number}").select(*extracts.PROFILES.columns)


def tune_events_hourly_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tune events partitioned by arrival date and hour; count rows per partition.

    The table lives at a fixed place per input folder, and a rerun replaces it.
    """
    key = hashlib.sha1(str(data_dir).encode()).hexdigest()[:12]
    path = stable_dir(spark, f"tune_events_hourly/{key}")
    write_hourly_layout(events(spark, data_dir), path)
    return spark.read.parquet(path).groupBy("day", "hour").agg(F.count(F.lit(1)).alias("n"))


def viewing_day_restatement(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Totals of each viewing day and network, restated by every arrival day that changed them.

    Arrival days are counted one at a time, in order. With ``folder`` the totals stored there go on
    from the last arrival day that they have; without it new ones are built.
    """
    folder = folder or new_run_dir(spark, "viewing_days")
    ev = events(spark, data_dir)
    last = published_totals(spark, folder).agg(F.max("as_of")).first()[0]
    for day in arrival_days(ev):
        if last is None or day >= last:
            restate_day(spark, folder, tune_events_for_day(ev, day), day)
    return published_totals(spark, folder)


def receiver_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each receiver's address, partner and software as dated periods, without gaps or overlaps.

    Arrival days are merged one at a time. With ``folder`` the history stored there is brought up to
    date: days that it has already change nothing. Without it a new one is built.
    """
    folder = folder or new_run_dir(spark, "receiver_history")
    ev = events(spark, data_dir)
    for day in arrival_days(ev):
        merge_history_day(spark, folder, tune_events_for_day(ev, day))
    return dated_periods(spark, folder)


def closed_account_erasure(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Erase all rows of customers whose accounts are closed from every table, and report how much went from where.

    The tables lie in ``folder``, each with a folder for every file or arrival day; those that aren't
    there yet are first copied from ``data_dir``, which stays as it is. Only parts that lose rows are
    rewritten. Lines that tell which accounts are closed go last, so an interrupted run can be repeated.
    """
    folder = folder or new_run_dir(spark, "closed_account_erasure")
    day = F.coalesce(utc_date("received_at").cast("string"), F.lit("unknown"))
    sent = erasure.lay_out(events(spark, data_dir).withColumn("part", day), folder, "tune_events")
    lines = {
        table: erasure.lay_out(read_lines(spark, data_dir, table).select("line_no", "line", F.col("file_name").alias("part")), folder, table)
        for table in ("telemetry_lines", "exclusion_lines", "account_lines", "device_account_lines", "profile_lines", "attribute_lines")
    }
    fields = {table: split_fields("line", extracts.SPECS[table].sep) for table in lines}

    def links(table: str, receiver: int) -> DataFrame:
        return lines[table].select(fields[table].alias("fields")).select(
            F.get("fields", F.lit(0)).alias("account"), F.get("fields", F.lit(receiver)).alias("receiver")
        )

    path = new_run_dir(spark, "erased_ids")
    erasure.erased_ids(
        lines["attribute_lines"].select(fields["attribute_lines"].alias("fields")),
        links("device_account_lines", 3).unionByName(links("profile_lines", 1)),
    ).write.parquet(path)
    ids = spark.read.schema("id string").parquet(path)
    marked = {"tune_events": erasure.mark_events(sent, ids)}
    marked |= {table: erasure.mark_lines(rows, fields[table], ids) for table, rows in lines.items()}
    report = [
        erasure.erase_marked(rows, f"{folder}/{table}").select(F.lit(table).alias("source"), "part", "n_rows", "n_erased")
        for table, rows in marked.items()
    ]
    return reduce(DataFrame.unionByName, report)


def home_or_area_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed tunes of each account beside those of its nearest neighbours, to send technicians to the right place."""
    return neighbours.home_or_area_faults(profile_latest(spark, data_dir), events(spark, data_dir))
