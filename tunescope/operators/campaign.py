"""Slots of a campaign that together reach as many receivers as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.functions.fields import MICROS_PER_DAY, MICROS_PER_HOUR
from tunescope.operators.tunes import live_ip_tunes
from tunescope.workspace import new_run_dir

PLAN = "step int, hour int, companyName string, n_receivers long, n_new long, n_total long"


def campaign_reach_plan(events: DataFrame, exclusions: DataFrame, slots: int = 10) -> DataFrame:
    """Choose slots one after another, each time the one that reaches the most receivers not reached yet.

    A slot is an hour of the day and a network, and reaches all who watched it on any day. Ties go to the
    earliest hour, then to the smallest name. Receivers in ``exclusions`` don't count.

    Each receiver's slots are written once, as one short list. A step reads them and skips receivers that
    have a slot of the plan, so nothing is joined or written again.
    """
    hour = (F.pmod(F.unix_micros("header.timestamp"), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")
    watched = live_ip_tunes(events).where("tuneStatus = 'SUCCESS'").select(
        F.col("device.receiverId").alias("receiverId"), hour.alias("hour"), F.col("asset.companyName").alias("companyName")
    ).dropna()
    excluded = exclusions.select(F.col("RECEIVER_ID").alias("receiverId")).distinct()
    path = new_run_dir(events.sparkSession, "campaign")
    watched.join(excluded, "receiverId", "left_anti").groupBy("receiverId").agg(
        F.collect_set(F.struct("hour", "companyName")).alias("slots")
    ).write.parquet(path)
    receivers = events.sparkSession.read.schema("receiverId string, slots array<struct<hour: int, companyName: string>>").parquet(path)
    plan: list[tuple] = []
    while len(plan) < slots:
        reached = F.lit(False)
        for _, hour_, name, *_ in plan:
            reached = reached | F.array_contains("slots", F.struct(F.lit(hour_).alias("hour"), F.lit(name).alias("companyName")))
        counts = receivers.select(F.explode("slots").alias("slot"), reached.alias("reached")).groupBy("slot").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(~F.col("reached")).alias("new")
        )
        best = counts.where("new > 0").orderBy(F.desc("new"), "slot").first()
        if best is None:
            break
        total = best["new"] + (plan[-1][-1] if plan else 0)
        plan.append((len(plan) + 1, best["slot"]["hour"], best["slot"]["companyName"], best["n"], best["new"], total))
    return events.sparkSession.createDataFrame(plan, PLAN)
