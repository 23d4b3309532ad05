"""Viewing-activity reports over tune events.

Counts of distinct receivers or events are pre-aggregated on their full key first
(for example ``(day, receiverId)``), so one busy receiver never lands in a single task:
map-side partial aggregation collapses its rows before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunescope.functions.fields import utc_date, utc_hour
from tunescope.operators.tunes import is_live_ip

FAILED_STATUSES = ("FAILURE", "TIMEOUT")
SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def _failed() -> F.Column:
    return F.col("tuneStatus").isin(*FAILED_STATUSES)


def daily_active_receivers(events: DataFrame) -> DataFrame:
    """Distinct receivers per UTC arrival day, overall and for live IP tunes.

    One scan: rows are first reduced to (day, receiver) with a live flag, so each
    receiver costs one row per day however many events it sent; rows without a
    receiver keep their day in the output with zero counts.
    """
    per_receiver = (
        events.select(
            utc_date("received_at").alias("day"),
            F.col("device.receiverId").alias("receiverId"),
            F.coalesce(is_live_ip(), F.lit(False)).cast("int").alias("live"),
        )
        .groupBy("day", "receiverId")
        .agg(F.max("live").alias("live"))
    )
    return per_receiver.groupBy("day").agg(
        F.count("receiverId").alias("n_receivers"),
        F.coalesce(F.sum(F.when(F.col("receiverId").isNotNull(), F.col("live"))), F.lit(0))
        .cast("long").alias("n_live_receivers"),
    )


def approx_daily_active_receivers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`daily_active_receivers`, with HyperLogLog++ estimates of each count.

    One aggregation pass with fixed-size sketches per day: no exact de-duplication and
    no shuffle of receiver ids. ``rsd`` is the target relative standard deviation.
    """
    rid = F.col("device.receiverId")
    return events.groupBy(utc_date("received_at").alias("day")).agg(
        F.approx_count_distinct(rid, rsd).cast("long").alias("n_receivers"),
        F.approx_count_distinct(F.when(is_live_ip(), rid), rsd).cast("long").alias("n_live_receivers"),
    )


def top_receivers_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` receivers sending the most records on each arrival day.

    Ranked by count descending, then receiver id ascending. The rank filter lets Spark
    keep only each map task's top ``k`` per day before the window's shuffle.
    """
    counts = (
        events.where(F.col("device.receiverId").isNotNull())
        .groupBy(utc_date("received_at").alias("day"), F.col("device.receiverId").alias("receiverId"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    w = Window.partitionBy("day").orderBy(F.col("n_records").desc(), F.col("receiverId").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "receiverId", "n_records")
    )


def channel_viewing_share(events: DataFrame) -> DataFrame:
    """Per arrival day and network: distinct live IP events and their share of the day."""
    base = (
        events.where(is_live_ip() & F.col("header.uuid").isNotNull())
        .select(
            utc_date("received_at").alias("day"),
            F.col("asset.companyName").alias("companyName"),
            F.col("header.uuid").alias("uuid"),
        )
    )
    per_network = base.groupBy("day", "companyName").agg(F.countDistinct("uuid").alias("n_events"))
    per_day = base.groupBy("day").agg(F.countDistinct("uuid").alias("_day_events"))
    return per_network.join(per_day, "day").select(
        "day", "companyName", "n_events",
        (F.col("n_events") / F.col("_day_events")).alias("share"),
    )


def hourly_live_tunes(events: DataFrame) -> DataFrame:
    """Distinct live IP events and receivers per event-time UTC hour."""
    base = events.where(
        is_live_ip() & F.col("header.uuid").isNotNull() & F.col("header.timestamp").isNotNull()
    ).select(
        utc_hour("header.timestamp").alias("hour"),
        F.col("header.uuid").alias("uuid"),
        F.col("device.receiverId").alias("receiverId"),
    )
    return base.groupBy("hour").agg(
        F.countDistinct("uuid").alias("n_events"),
        F.countDistinct("receiverId").alias("n_receivers"),
    )


def receiver_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Viewing sessions: a new session starts after more than ``gap_minutes`` of silence.

    Two levels, so that no receiver's whole history is sorted in one task:

    1. Events are bucketed into ``gap``-long slices of time per receiver. Within a
       slice no two events are further apart than the gap, so each slice belongs to
       one session; it is reduced to its first and last event time.
    2. Slices are ordered per receiver and chained into sessions. A receiver has at
       most one slice per ``gap`` of elapsed time, so this step is bounded by time
       span, not by how many events the receiver sends.

    Distinct event ids per session are then counted on the bucketed events.
    """
    gap = gap_minutes * 60 * 1_000_000
    ev = (
        events.select(
            F.col("device.receiverId").alias("receiverId"),
            F.col("header.uuid").alias("uuid"),
            F.col("header.timestamp").alias("ts"),
        )
        .where(F.col("receiverId").isNotNull() & F.col("uuid").isNotNull() & F.col("ts").isNotNull())
        .withColumn("_slice", F.floor(F.unix_micros("ts") / F.lit(gap)))
    )
    slices = ev.groupBy("receiverId", "_slice").agg(
        F.min("ts").alias("_start"), F.max("ts").alias("_end")
    )
    w = Window.partitionBy("receiverId").orderBy("_slice")
    prev_end = F.lag("_end").over(w)
    new_session = F.when(
        prev_end.isNull() | ((F.unix_micros("_start") - F.unix_micros(prev_end)) > F.lit(gap)), 1
    ).otherwise(0)
    numbered = slices.withColumn("_new", new_session).withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    bounds = numbered.groupBy("receiverId", "_session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end")
    )
    counts = (
        ev.join(numbered.select("receiverId", "_slice", "_session"), ["receiverId", "_slice"])
        .groupBy("receiverId", "_session")
        .agg(F.countDistinct("uuid").alias("n_events"))
    )
    return bounds.join(counts, ["receiverId", "_session"]).select(
        "receiverId", "session_start", "session_end", "n_events"
    )


def firmware_upgrades(events: DataFrame) -> DataFrame:
    """Firmware changes per receiver, from the versions its events report over time.

    Rows are ordered per receiver by event time, then version. Ordering runs in two
    levels like :func:`receiver_sessions`: changes inside each hour slice come from a
    window over that slice, and changes at slice boundaries from comparing each
    slice's first version with the previous slice's last one.
    """
    hour = 3_600_000_000
    rows = (
        events.select(
            F.col("device.receiverId").alias("receiverId"),
            F.col("header.timestamp").alias("ts"),
            F.col("device.firmwareVersion").alias("version"),
        )
        .where(F.col("receiverId").isNotNull() & F.col("ts").isNotNull() & F.col("version").isNotNull())
        .distinct()
        .withColumn("_slice", F.floor(F.unix_micros("ts") / F.lit(hour)))
    )
    inner = Window.partitionBy("receiverId", "_slice").orderBy("ts", "version")
    with_prev = rows.withColumn("_prev", F.lag("version").over(inner)).withColumn(
        "_pos", F.row_number().over(inner)
    )
    inside = with_prev.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("version")))
    ends = rows.groupBy("receiverId", "_slice").agg(
        F.min_by("version", F.struct("ts", "version")).alias("_first"),
        F.min(F.struct("ts", "version")).getField("ts").alias("_first_ts"),
        F.max_by("version", F.struct("ts", "version")).alias("_last"),
    )
    outer = Window.partitionBy("receiverId").orderBy("_slice")
    boundary = (
        ends.withColumn("_prev_last", F.lag("_last").over(outer))
        .where(F.col("_prev_last").isNotNull() & (F.col("_prev_last") != F.col("_first")))
        .select(
            "receiverId",
            F.col("_first_ts").alias("changed_at"),
            F.col("_prev_last").alias("from_version"),
            F.col("_first").alias("to_version"),
        )
    )
    return inside.select(
        "receiverId",
        F.col("ts").alias("changed_at"),
        F.col("_prev").alias("from_version"),
        F.col("version").alias("to_version"),
    ).unionByName(boundary)


def receiver_ip_churn(events: DataFrame) -> DataFrame:
    """Receivers reporting two or more distinct IP addresses on an arrival day."""
    return (
        events.where(F.col("device.receiverId").isNotNull())
        .groupBy(utc_date("received_at").alias("day"), F.col("device.receiverId").alias("receiverId"))
        .agg(F.countDistinct("device.ipAddress").alias("n_ips"))
        .where(F.col("n_ips") >= 2)
    )


def late_event_report(events: DataFrame) -> DataFrame:
    """Rows per arrival day by how late they arrived relative to their event time."""
    lag = F.unix_micros("received_at") - F.unix_micros("header.timestamp")
    minute = 60 * 1_000_000
    bucket = (
        F.when(F.col("header.timestamp").isNull(), "unknown")
        .when(lag < 0, "future")
        .when(lag < minute, "on_time")
        .when(lag < 60 * minute, "minutes")
        .when(lag < 24 * 60 * minute, "hours")
        .otherwise("days")
    )
    return events.groupBy(utc_date("received_at").alias("day"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )


def duplicate_deliveries(events: DataFrame) -> DataFrame:
    """Redelivery measures per arrival day.

    ``n_exact_repeats`` is rows minus distinct rows; ``n_late_redeliveries`` counts
    rows whose event id also occurs with an earlier arrival time, on any day. The
    earliest arrival per event id is a window over that id's copies, which are few; rows
    without an id are spread by their values, as they have no copies to compare.
    """
    day = utc_date("received_at").alias("day")
    spread = F.when(F.col("header.uuid").isNull(), F.xxhash64(*events.columns))
    first_arrival = F.min("received_at").over(Window.partitionBy("header.uuid", spread))
    per_row = events.select(
        day,
        F.col("header.uuid").alias("uuid"),
        (F.col("header.uuid").isNotNull() & (F.col("received_at") > first_arrival)).cast("int").alias("late"),
    )
    totals = per_row.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("uuid").alias("n_events"),
        F.sum("late").cast("long").alias("n_late_redeliveries"),
    )
    distinct_rows = (
        events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(utc_date("received_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("_distinct"))
    )
    return totals.join(distinct_rows, "day").select(
        "day", "n_rows", "n_events",
        (F.col("n_rows") - F.col("_distinct")).alias("n_exact_repeats"),
        "n_late_redeliveries",
    )


def tune_failure_rates(events: DataFrame) -> DataFrame:
    """Failure rate per device type and firmware version, each event id counted once."""
    per_event = (
        events.where(F.col("header.uuid").isNotNull())
        .groupBy(
            F.col("device.deviceType").alias("deviceType"),
            F.col("device.firmwareVersion").alias("firmwareVersion"),
            F.col("header.uuid").alias("uuid"),
        )
        .agg(F.max(F.coalesce(_failed(), F.lit(False)).cast("int")).alias("failed"))
    )
    return per_event.groupBy("deviceType", "firmwareVersion").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("failed").cast("long").alias("n_failed"),
    ).withColumn("failure_rate", F.col("n_failed") / F.col("n_events"))


def test_vs_customer_tune_stats(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Tune behaviour of test and customer devices, by the profile test flag.

    Live events are first reduced to one row per (receiver, event id) with failure
    flag and latency sums, then joined to the distinct (receiver, flag) pairs.
    """
    per_event = (
        events.where(is_live_ip() & F.col("header.uuid").isNotNull())
        .groupBy(F.col("device.receiverId").alias("receiverId"), F.col("header.uuid").alias("uuid"))
        .agg(
            F.max(F.coalesce(_failed(), F.lit(False)).cast("int")).alias("failed"),
            F.sum(F.when(F.col("latency") >= 0, F.col("latency"))).alias("lat_sum"),
            F.count(F.when(F.col("latency") >= 0, F.lit(1))).alias("lat_n"),
        )
    )
    flags = profiles.select("RECEIVER_ID", "test_flag").distinct()
    joined = per_event.join(flags, per_event["receiverId"] == flags["RECEIVER_ID"])
    return joined.groupBy("test_flag").agg(
        F.countDistinct("receiverId").alias("n_receivers"),
        F.countDistinct("uuid").alias("n_events"),
        F.countDistinct(F.when(F.col("failed") == 1, F.col("uuid"))).alias("n_failed"),
        (F.sum("lat_sum") / F.sum("lat_n")).alias("avg_latency"),
    )


def top_channels_by_state(events: DataFrame, profiles: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` networks by distinct live IP events within each profile state."""
    ev = (
        events.where(
            is_live_ip() & F.col("header.uuid").isNotNull() & F.col("asset.companyName").isNotNull()
        )
        .select(
            F.col("device.receiverId").alias("receiverId"),
            F.col("asset.companyName").alias("companyName"),
            F.col("header.uuid").alias("uuid"),
        )
        .distinct()
    )
    states = profiles.select("RECEIVER_ID", "STATE").distinct()
    per_pair = (
        ev.join(states, ev["receiverId"] == states["RECEIVER_ID"])
        .groupBy("STATE", "companyName")
        .agg(F.countDistinct("uuid").alias("n_events"))
    )
    w = Window.partitionBy("STATE").orderBy(F.col("n_events").desc(), F.col("companyName").asc())
    return (
        per_pair.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("STATE", F.col("rank").cast("int").alias("rank"), "companyName", "n_events")
    )


def tunes_by_state_city_rollup(enriched: DataFrame) -> DataFrame:
    """Enriched rows and distinct receivers by (state, city), by state and in total."""
    rolled = enriched.rollup("STATE", "City").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("receiverId").alias("n_receivers"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state").otherwise("total")
    return rolled.select(level.alias("level"), "STATE", "City", "n_rows", "n_receivers")
