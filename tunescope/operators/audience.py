"""Viewing spells of receivers, and the audience that they make for networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunescope.functions.fields import MICROS_PER_DAY, MICROS_PER_HOUR
from tunescope.operators.tunes import is_live_ip

#: A spell ends after this long if the receiver sends nothing more.
LONGEST_SPELL = 4 * MICROS_PER_HOUR
#: Length of the time slots whose audience one task sweeps.
SLOT = 5 * 60 * 1_000_000


def viewing_spells(events: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Spells of live viewing: ``receiverId``, ``companyName``, ``start`` and ``stop`` (microseconds).

    A successful live tune starts a spell, and the receiver's next later event of any kind ends it.
    Receivers in ``exclusions`` are left out. Redeliveries change nothing.

    A receiver's events are put in order within slots as long as the longest spell, so the next
    event after a slot's last one is only needed from the following slot.
    """
    watched = is_live_ip() & (F.col("tuneStatus") == "SUCCESS")
    rows = events.select(
        F.col("device.receiverId").alias("receiverId"), F.unix_micros("header.timestamp").alias("start"),
        F.when(watched, F.col("asset.companyName")).alias("companyName"),
    ).where(F.col("receiverId").isNotNull() & F.col("start").isNotNull())
    excluded = exclusions.select(F.col("RECEIVER_ID").alias("receiverId")).distinct()
    moments = rows.join(excluded, "receiverId", "left_anti").groupBy("receiverId", "start").agg(
        F.collect_set("companyName").alias("networks")
    ).withColumn("slot", F.floor(F.col("start") / LONGEST_SPELL))
    following = moments.groupBy("receiverId", "slot").agg(F.min("start").alias("after")).withColumn("slot", F.col("slot") - 1)
    in_slot = Window.partitionBy("receiverId", "slot").orderBy("start")
    ended = moments.withColumn("next", F.lead("start").over(in_slot)).where(F.size("networks") > 0).join(
        following, ["receiverId", "slot"], "left"
    )
    stop = F.least(F.coalesce("next", "after"), F.col("start") + LONGEST_SPELL)  # least() passes over nulls
    return ended.select("receiverId", F.explode("networks").alias("companyName"), "start", stop.alias("stop"))


def peak_overlap(spells: DataFrame, keys: list[str]) -> DataFrame:
    """The most spells open at one instant for each of ``keys``, start included and stop not, as ``peak``.

    Starts and stops at the same instant are added up first. Tasks sweep short slots of time, and a
    table with a row for each slot says how many spells were open before it.
    """
    steps = spells.select(*keys, F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change"))
    )).alias("step"))
    steps = steps.groupBy(*keys, F.col("step.at").alias("at")).agg(F.sum("step.change").alias("change"))
    steps = steps.withColumn("slot", F.floor(F.col("at") / SLOT))
    so_far = Window.partitionBy(*keys, "slot").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    slots = steps.withColumn("open", F.sum("change").over(so_far)).groupBy(*keys, "slot").agg(
        F.max("open").alias("most"), F.sum("change").alias("change")
    )
    before = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(before), F.lit(0))
    return slots.withColumn("most", F.col("most") + carried).groupBy(*keys).agg(F.max("most").alias("peak"))


def network_audience(events: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Viewing time, reach and peak simultaneous audience of each network and day.

    A spell counts for the UTC day on which it starts, also beyond midnight.
    """
    day = F.date_from_unix_date(F.floor(F.col("start") / MICROS_PER_DAY).cast("int"))
    spells, keys = viewing_spells(events, exclusions).withColumn("day", day), ["day", "companyName"]
    viewed = spells.groupBy(*keys, "receiverId").agg(F.sum(F.col("stop") - F.col("start")).alias("micros"))
    totals = viewed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_receivers"), (F.sum("micros") / 1_000_000).alias("view_seconds"))
    return totals.join(peak_overlap(spells, keys), keys).select(*keys, "n_receivers", "view_seconds", F.col("peak").alias("peak_receivers"))
