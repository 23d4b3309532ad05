"""Keyed tables merged incrementally: the receiver registry and latest profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEVICE_ATTRIBUTES = ["macAddress", "deviceType", "partner", "ipAddress", "firmwareVersion"]
REGISTRY_COLUMNS = ["receiverId", *DEVICE_ATTRIBUTES, "first_seen", "last_seen", "n_events"]


def _recency() -> F.Column:
    """Order of records: latest event time, then latest arrival, then largest id."""
    return F.struct("ts", "received_at", "uuid")


def day_summary(day_events: DataFrame) -> DataFrame:
    """One row per receiver of a day's events: its latest attributes and time span.

    ``max_by`` keeps the whole attribute struct of the most recent record, nulls
    included; the aggregation is partial per task, so a busy receiver is reduced
    before the shuffle.
    """
    rows = day_events.where(F.col("device.receiverId").isNotNull()).select(
        F.col("device.receiverId").alias("receiverId"),
        F.col("header.timestamp").alias("ts"),
        "received_at",
        F.col("header.uuid").alias("uuid"),
        F.struct(*[F.col(f"device.{c}").alias(c) for c in DEVICE_ATTRIBUTES]).alias("attrs"),
    )
    return rows.groupBy("receiverId").agg(
        F.max_by("attrs", _recency()).alias("attrs"),
        F.max(_recency()).alias("recency"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def day_event_ids(day_events: DataFrame) -> DataFrame:
    """Distinct (receiverId, uuid) pairs of a day's events."""
    return (
        day_events.where(F.col("device.receiverId").isNotNull() & F.col("header.uuid").isNotNull())
        .select(F.col("device.receiverId").alias("receiverId"), F.col("header.uuid").alias("uuid"))
        .distinct()
    )


def new_event_ids(seen_ids: DataFrame, day_events: DataFrame) -> DataFrame:
    """The (receiverId, uuid) pairs of a day's events that no earlier merge counted."""
    return day_event_ids(day_events).join(seen_ids, ["receiverId", "uuid"], "left_anti")


def merge_registry(registry: DataFrame, new_ids: DataFrame, day_events: DataFrame) -> DataFrame:
    """Merge one day of events into the registry.

    ``registry`` holds ``receiverId``, ``attrs``, ``recency``, ``first_seen``,
    ``last_seen`` and ``n_events``; ``new_ids`` comes from :func:`new_event_ids`.
    A record older than the stored latest never overwrites it, and merging a day twice
    changes nothing: the attributes are a ``max_by`` over both sides, the time span a
    min and max, and only event ids not seen before add to the count.
    """
    added = new_ids.groupBy("receiverId").agg(F.count(F.lit(1)).alias("added"))
    both = registry.unionByName(day_summary(day_events).withColumn("n_events", F.lit(0).cast("long")))
    merged = both.groupBy("receiverId").agg(
        F.max_by("attrs", "recency").alias("attrs"),
        F.max("recency").alias("recency"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_events").alias("n_events"),
    )
    return merged.join(added, "receiverId", "left").select(
        "receiverId", "attrs", "recency", "first_seen", "last_seen",
        (F.col("n_events") + F.coalesce("added", F.lit(0))).cast("long").alias("n_events"),
    )


def empty_registry(spark) -> tuple[DataFrame, DataFrame]:
    """An empty registry and id table with the types that merging produces."""
    from pyspark.sql import types as T

    attrs = T.StructType([T.StructField(c, T.StringType()) for c in DEVICE_ATTRIBUTES])
    recency = T.StructType([
        T.StructField("ts", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
        T.StructField("uuid", T.StringType()),
    ])
    reg = T.StructType([
        T.StructField("receiverId", T.StringType()), T.StructField("attrs", attrs),
        T.StructField("recency", recency), T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()), T.StructField("n_events", T.LongType()),
    ])
    ids = T.StructType([T.StructField("receiverId", T.StringType()), T.StructField("uuid", T.StringType())])
    return spark.createDataFrame([], reg), spark.createDataFrame([], ids)


def registry_view(registry: DataFrame) -> DataFrame:
    """The registry's public columns."""
    return registry.select(
        "receiverId", *[F.col(f"attrs.{c}").alias(c) for c in DEVICE_ATTRIBUTES],
        "first_seen", "last_seen", "n_events",
    )


def latest_by_key(rows: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Upsert semantics: per ``key`` keep the row that is last by ``order``.

    One grouped ``max_by`` over a struct of the columns; partial aggregation keeps
    it balanced even when one key has many rows.
    """
    latest = rows.groupBy(key).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("_row")
    )
    return latest.select("_row.*")
