"""Player starts matched to the tune that led to each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunescope.functions.fields import parse_instant
from tunescope.operators.tunes import live_ip_tunes

#: Length of the time slots that split a busy key.
SLOT_SECONDS = 3600


def join_latest(left: DataFrame, right: DataFrame, key: str, at: str, found: str,
                slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """As-of join: add ``found`` of the latest row of ``right`` up to the time of each row of ``left``.

    Both have ``key`` (equal as exact text) and the timestamp ``at``; ``right`` has one row for each
    of these pairs. Rows of ``left`` without a match, a key or a time get null.

    Each key's time is cut into slots. A slot is searched by one sorted pass over both sides, and
    what the slots before it found last is carried in from a table with a row for each slot. So rows
    never multiply, and a key that holds a large share of all rows is spread over its slots.
    """
    slot = F.floor(F.unix_micros(at) / (slot_seconds * 1_000_000)).alias("slot")
    whole = F.struct(*[F.col(f"`{c}`") for c in left.columns]).alias("row")
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    value = right.schema[found].dataType
    asked = left.where(usable).select(F.col(key).alias("key"), F.col(at).alias("at"), slot, whole, F.lit(None).cast(value).alias("found"))
    known = right.where(usable).select(
        F.col(key).alias("key"), F.col(at).alias("at"), slot, F.lit(None).cast(asked.schema["row"].dataType).alias("row"),
        F.col(found).alias("found"),
    )
    both = known.unionAll(asked)
    up_to_now = Window.partitionBy("key", "slot").orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    matched = both.withColumn("found", F.last("found", ignorenulls=True).over(up_to_now)).where("row is not null")
    slots = both.groupBy("key", "slot").agg(F.max_by("found", F.when(F.col("found").isNotNull(), F.col("at"))).alias("found"))
    before = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select("key", "slot", F.last("found", ignorenulls=True).over(before).alias("carried"))
    joined = matched.join(carried, ["key", "slot"], "left").select("row.*", F.coalesce("found", "carried").alias(found))
    return joined.unionAll(left.where(~usable).withColumn(found, F.lit(None).cast(value)))


def match_playbacks(telemetry: DataFrame, events: DataFrame) -> DataFrame:
    """Each player start with its receiver's last live tune up to then, however long ago.

    One row per row of ``telemetry``. Of tunes at the same time the one with the smallest event id
    counts, then the one with the smallest network name, nulls last. Redelivered events change
    nothing.
    """
    starts = telemetry.select("receiverId", parse_instant("Time").alias("start_time"), "TotalStartupTime", "tuneSuccess")
    tunes = live_ip_tunes(events).select(
        F.col("device.receiverId").alias("receiverId"), F.col("header.timestamp").alias("start_time"),
        F.col("header.uuid").alias("uuid"), F.col("asset.companyName").alias("companyName"),
    )
    order = [F.col("uuid").isNull().alias("no_uuid"), "uuid", F.col("companyName").isNull().alias("no_company"), "companyName"]
    first = tunes.groupBy("receiverId", "start_time").agg(F.min(F.struct(*order)).alias("tune"))
    first = first.withColumn("tune", F.col("tune").withField("tune_time", F.col("start_time")))
    return join_latest(starts, first, "receiverId", "start_time", "tune").select(
        *starts.columns, "tune.uuid", "tune.tune_time", "tune.companyName"
    )
