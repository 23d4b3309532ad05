"""Features of receivers, one row for each, from tunes, player telemetry and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.operators.registry import latest_by_key
from tunescope.operators.tunes import live_ip_tunes

PROFILE_FEATURES = [
    "STATE", "City", "Courtesy_ind", "ethnic_roll_up", "Total_Payment", "Dwell_type", "Number_of_adults_unit",
    "demo_fiber", "test_flag",
]


def receiver_features(events: DataFrame, telemetry: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Features of every receiver that has live tunes and a profile.

    ``profile_lines`` are typed profile rows with ``file_name`` and ``line_no``; a receiver's last line
    counts. Each source is reduced to one row for each receiver before the joins, so no join
    multiplies rows. Counts of nothing are 0, and averages of nothing are null.
    """
    receiver, uuid = F.col("device.receiverId").alias("receiverId"), F.col("header.uuid")
    tunes = live_ip_tunes(events).groupBy(receiver).agg(
        F.mode("device.deviceType", True).alias("deviceType"),  # ties go to the smallest
        F.count_distinct(uuid).alias("n_tunes"),
        F.count_distinct(F.when(F.col("tuneStatus").isin("FAILURE", "TIMEOUT"), uuid)).alias("n_failed"),
        F.count_distinct("asset.companyName").alias("n_networks"),
        F.avg(F.when(F.col("latency") >= 0, F.col("latency"))).alias("avg_latency"),
    )
    startup = F.col("TotalStartupTime")
    starts = telemetry.groupBy("receiverId").agg(
        F.count(F.lit(1)).alias("n_starts"), F.count_if(F.col("tuneSuccess") == 1).alias("n_starts_ok"),
        F.avg(F.when(~F.isnan(startup), startup)).alias("avg_startup"),
    )
    profiles = latest_by_key(profile_lines, "RECEIVER_ID", ["file_name", "line_no"], ["RECEIVER_ID", *PROFILE_FEATURES])
    profiles = profiles.withColumnRenamed("RECEIVER_ID", "receiverId")
    joined = tunes.join(profiles, "receiverId").join(starts, "receiverId", "left")
    none = F.lit(0).cast("long")
    return joined.select(
        *tunes.columns, *[F.coalesce(c, none).alias(c) for c in ("n_starts", "n_starts_ok")], "avg_startup", *PROFILE_FEATURES
    )
