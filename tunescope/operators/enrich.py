"""Joins of tune events to profiles, telemetry, the device map and the exclusion list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.schemas import PROFILE_LAYOUT, TUNE_COLUMNS

PROFILE_COLUMNS = [c for c, _ in PROFILE_LAYOUT]
PROFILE_ATTRIBUTES = [c for c in PROFILE_COLUMNS if c != "RECEIVER_ID"]
ENRICHED_COLUMNS = TUNE_COLUMNS + PROFILE_ATTRIBUTES


def enrich_tunes(distinct_tunes: DataFrame, profiles: DataFrame, keep: tuple = ()) -> DataFrame:
    """Join distinct flattened tunes to profiles on the receiver id, one copy per row.

    Output: the 14 tune columns, then the profile columns except ``RECEIVER_ID``. A
    receiver with two different profile rows gets rows for both; receivers without a
    profile drop out.

    Both inputs are made distinct before the join: since the joined key is equal on
    both sides, distinct inputs give a distinct result, so no aggregation follows the
    join. Both sides are shuffled for the join alone, which leaves adaptive execution free
    to split a receiver that holds a large share of the events. ``keep`` names extra columns of
    the tunes that are carried along.
    """
    profiles = profiles.select(*PROFILE_COLUMNS).distinct()
    joined = distinct_tunes.join(
        profiles, distinct_tunes["receiverId"] == profiles["RECEIVER_ID"], "inner"
    )
    return joined.select(*ENRICHED_COLUMNS, *keep)


def join_telemetry(enriched: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Inner join of enriched tunes to telemetry rows of the same receiver.

    Each receiver contributes m × n rows (m enriched, n telemetry); the key
    ``receiverId`` is emitted once, followed by the other enriched columns and the
    telemetry columns. Join skew is left to adaptive execution, which splits oversized
    partitions of either side.
    """
    tele_cols = [c for c in telemetry.columns if c != "receiverId"]
    enr_cols = [c for c in enriched.columns if c != "receiverId"]
    joined = enriched.join(telemetry, "receiverId", "inner")
    return joined.select("receiverId", *enr_cols, *tele_cols)


def link_profiles(attributes: DataFrame, device_accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Tie account attributes to the receivers that tuned, through the device map.

    Attributes join the map on ``ACCOUNT_NUMBER`` (every joined pair is a row, so
    repeats multiply); pairs are kept when the receiver sent any event. The event side
    is reduced to distinct receiver ids before the semi join.
    """
    seen = events.select(F.col("device.receiverId").alias("RECEIVER_ID")).where(
        F.col("RECEIVER_ID").isNotNull()
    ).distinct()
    pairs = attributes.join(
        device_accounts.select("ACCOUNT_NUMBER", "RECEIVER_ID"), "ACCOUNT_NUMBER", "inner"
    )
    linked = pairs.join(seen, "RECEIVER_ID", "left_semi")
    attr_cols = [c for c in attributes.columns if c != "ACCOUNT_NUMBER"]
    return linked.select("ACCOUNT_NUMBER", "RECEIVER_ID", *attr_cols)


def flag_test_receivers(profiles: DataFrame, exclusions: DataFrame,
                        flag: str = "test_flag") -> DataFrame:
    """Set ``flag`` to ``'1'`` for receivers on the exclusion list, else ``'0'``.

    One output row per input row: the exclusion ids are de-duplicated before a left
    join, so listing a receiver several times adds no rows.
    """
    listed = (
        exclusions.select(F.col("RECEIVER_ID").alias("_listed_id"))
        .where(F.col("_listed_id").isNotNull())
        .distinct()
        .withColumn("_listed", F.lit(True))
    )
    cols = [c for c in profiles.columns if c != flag]
    joined = profiles.join(listed, profiles["RECEIVER_ID"] == listed["_listed_id"], "left")
    value = F.when(F.col("_listed"), F.lit("1")).otherwise(F.lit("0")).alias(flag)
    return joined.select(*cols, value)


def assemble_profiles(attributes: DataFrame, device_accounts: DataFrame,
                      exclusions: DataFrame, events: DataFrame) -> DataFrame:
    """Profiles in the receiver-profile layout: linked attributes, flagged by exclusion."""
    linked = link_profiles(attributes, device_accounts, events)
    flagged = flag_test_receivers(linked, exclusions)
    return flagged.select(*PROFILE_COLUMNS)
