"""Cross-checks between extracts and events: gaps, conflicts and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.operators.tunes import is_live_ip
from tunescope.schemas import PROFILE_LAYOUT

PROFILE_COLUMNS = [c for c, _ in PROFILE_LAYOUT]


def receivers_without_profile(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Receivers with live IP tunes but no profile: rows and distinct events each."""
    live = (
        events.where(is_live_ip() & F.col("device.receiverId").isNotNull())
        .groupBy(F.col("device.receiverId").alias("receiverId"))
        .agg(F.count(F.lit(1)).alias("n_records"), F.countDistinct("header.uuid").alias("n_events"))
    )
    ids = profiles.select(F.col("RECEIVER_ID").alias("receiverId"))
    return live.join(ids, "receiverId", "left_anti")


def profiles_without_tunes(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Profiled receivers that never sent a tune event, with their profile row count."""
    counts = profiles.groupBy("RECEIVER_ID").agg(F.count(F.lit(1)).alias("n_profile_rows"))
    seen = events.select(F.col("device.receiverId").alias("RECEIVER_ID")).distinct()
    return counts.join(seen, "RECEIVER_ID", "left_anti")


def orphan_device_links(device_accounts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Device-map rows whose account number is not in the account extract."""
    known = accounts.select("ACCOUNT_NUMBER")
    return device_accounts.join(known, "ACCOUNT_NUMBER", "left_anti").select(*device_accounts.columns)


def receivers_with_many_accounts(device_accounts: DataFrame) -> DataFrame:
    """Receivers mapped to two or more distinct accounts, with the sorted account list.

    Pairs are de-duplicated first, so the list holds each account once.
    """
    pairs = device_accounts.select("RECEIVER_ID", "ACCOUNT_NUMBER").distinct()
    return (
        pairs.groupBy("RECEIVER_ID")
        .agg(F.count(F.lit(1)).alias("n_accounts"), F.collect_list("ACCOUNT_NUMBER").alias("_accounts"))
        .where(F.col("n_accounts") >= 2)
        .select("RECEIVER_ID", "n_accounts", F.array_sort("_accounts").alias("accounts"))
    )


def receivers_per_account(device_accounts: DataFrame) -> DataFrame:
    """How many accounts have exactly k distinct receivers, for every k that occurs."""
    per_account = device_accounts.groupBy("ACCOUNT_NUMBER").agg(
        F.countDistinct("RECEIVER_ID").alias("k")
    )
    return per_account.groupBy("k").agg(F.count(F.lit(1)).alias("n_accounts"))


def profile_conflicts(profiles: DataFrame) -> DataFrame:
    """Receivers whose profile rows differ, and whether their test flags disagree."""
    versions = profiles.groupBy(*PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("RECEIVER_ID")
        .agg(
            F.sum("_copies").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            (F.max((F.col("test_flag") == "0").cast("int")) + F.max((F.col("test_flag") == "1").cast("int"))).alias("_flags"),
        )
        .where(F.col("n_versions") >= 2)
        .select("RECEIVER_ID", "n_rows", "n_versions", F.coalesce(F.col("_flags") == 2, F.lit(False)).alias("flag_conflict"))
    )


def exclusion_duplicates(exclusions: DataFrame) -> DataFrame:
    """Receivers listed two or more times on the exclusion list."""
    return (
        exclusions.groupBy("RECEIVER_ID")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def test_flag_agreement(profiles: DataFrame, exclusions: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Agreement of three test-device signals per profiled receiver.

    ``profile_flag`` is the largest profile flag text, ``excluded`` membership of the
    exclusion list, and ``telemetry_flag`` the majority of telemetry's own flag
    (``'true'`` when more than half the lines say true, ignoring case; null without
    lines). Telemetry is reduced to one row per receiver before the join.
    """
    receivers = profiles.groupBy("RECEIVER_ID").agg(F.max("test_flag").alias("profile_flag"))
    listed = exclusions.select(F.col("RECEIVER_ID").alias("_listed_id")).distinct()
    tele = telemetry.groupBy(F.col("receiverId").alias("_tele_id")).agg(
        F.sum((F.lower("isTestDevice") == "true").cast("int")).alias("_true"),
        F.count(F.lit(1)).alias("_lines"),
    )
    joined = (
        receivers.join(listed, receivers["RECEIVER_ID"] == listed["_listed_id"], "left")
        .join(tele, receivers["RECEIVER_ID"] == tele["_tele_id"], "left")
    )
    telemetry_flag = F.when(F.col("_lines").isNull(), F.lit(None).cast("string")).when(
        F.col("_true") * 2 > F.col("_lines"), "true"
    ).otherwise("false")
    return joined.groupBy(
        "profile_flag",
        F.col("_listed_id").isNotNull().alias("excluded"),
        telemetry_flag.alias("telemetry_flag"),
    ).agg(F.count(F.lit(1)).alias("n_receivers"))


def _normalized_id(c) -> F.Column:
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def telemetry_unmatched_receivers(telemetry: DataFrame, profiles: DataFrame) -> DataFrame:
    """Telemetry receiver ids matching no profile exactly, split into formatting slips
    (equal after trimming and upper-casing) and unknown boxes."""
    ids = telemetry.groupBy("receiverId").agg(F.count(F.lit(1)).alias("n_lines"))
    exact = profiles.select(F.col("RECEIVER_ID").alias("receiverId")).distinct()
    unmatched = ids.join(exact, "receiverId", "left_anti")
    normal = profiles.select(_normalized_id(F.col("RECEIVER_ID")).alias("_norm")).distinct()
    classified = unmatched.join(normal, _normalized_id(unmatched["receiverId"]) == normal["_norm"], "left")
    return classified.select(
        "receiverId",
        F.when(F.col("_norm").isNotNull(), "normalized").otherwise("unknown").alias("match_kind"),
        "n_lines",
    )
