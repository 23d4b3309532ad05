"""What viewers did after a live tune that failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.operators.playback import join_latest
from tunescope.operators.tunes import live_ip_tunes

#: Longest pause within an episode of failures, and before what the viewer did next.
PATIENCE = 30 * 60 * 1_000_000


def failed_tune_outcomes(events: DataFrame) -> DataFrame:
    """Episodes of failed tunes of a receiver on one network, and how each of them ended.

    Failures belong together if at most half an hour lies between them and the receiver got no picture
    in the meantime. The viewer ``recovered`` if the next tune that works, at most half an hour after the
    last failure, is on the same network, ``switched`` if it is on another one, and ``left`` otherwise.

    Each step looks up the latest of some moments before another one. These are as-of joins that split a
    receiver by time, so one that sends a large share of all events is spread over many tasks.
    """
    good = F.when(F.col("tuneStatus") == "SUCCESS", True).when(F.col("tuneStatus").isin("FAILURE", "TIMEOUT"), False)
    tunes = live_ip_tunes(events).select(
        F.col("device.receiverId").alias("receiverId"), F.col("asset.companyName").alias("companyName"),
        F.unix_micros("header.timestamp").alias("time"), good.alias("good"),
    ).dropna().distinct()
    worked = tunes.where("good").groupBy("receiverId", "time").agg(F.collect_set("companyName").alias("networks"))
    box = F.struct("receiverId", "companyName").alias("box")
    failed = tunes.where("not good").select(box, F.col("receiverId"), "time", F.timestamp_micros("time").alias("at"))

    # a microsecond later, a failure is what comes strictly before the next one
    earlier = failed.select("box", F.timestamp_micros(F.col("time") + 1).alias("at"), F.col("time").alias("previous"))
    picture = worked.select("receiverId", F.timestamp_micros("time").alias("at"), F.col("time").alias("picture"))
    known = join_latest(join_latest(failed, earlier, "box", "at", "previous"), picture, "receiverId", "at", "picture")
    goes_on = (F.col("time") - F.col("previous") <= PATIENCE) & (F.col("picture").isNull() | (F.col("picture") <= F.col("previous")))
    first = known.where(~F.coalesce(goes_on, F.lit(False))).select("box", "at", F.col("time").alias("first"))
    episodes = join_latest(failed, first, "box", "at", "first").groupBy("box", "receiverId", "first").agg(
        F.count(F.lit(1)).alias("n_failed"), F.max("time").alias("last")
    )
    # with time running backwards, the latest moment is the next one
    backwards = worked.select("receiverId", F.timestamp_micros(-F.col("time")).alias("at"), F.struct("time", "networks").alias("next"))
    ended = join_latest(episodes.withColumn("at", F.timestamp_micros(-F.col("last") - 1)), backwards, "receiverId", "at", "next")
    stayed = F.col("next.time") - F.col("last") <= PATIENCE
    outcome = F.when(stayed & F.array_contains("next.networks", F.col("box.companyName")), "recovered").when(stayed, "switched")
    return ended.select(
        "receiverId", "box.companyName", F.timestamp_micros("first").alias("first_failed"), "n_failed",
        F.coalesce(outcome, F.lit("left")).alias("outcome"),
        F.when(stayed, (F.col("next.time") - F.col("first")) / 1_000_000).alias("wait_seconds"),
    )
