"""Report jobs over tune events, extracts and telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunescope.operators import (
    accounts, activity, approx, audience, campaign, consistency, drivers, households, outcomes, playback, release, segments,
    telemetry,
)
from tunescope.plans.common import enriched, events, profiles
from tunescope.sources import extracts
from tunescope.workspace import new_run_dir


def daily_active_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_receivers(events(spark, data_dir))


def approx_daily_active_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_daily_active_receivers(events(spark, data_dir))


def top_receivers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_receivers_daily(events(spark, data_dir))


def channel_viewing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.channel_viewing_share(events(spark, data_dir))


def hourly_live_tunes(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hourly_live_tunes(events(spark, data_dir))


def receiver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.receiver_sessions(events(spark, data_dir))


def firmware_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.firmware_upgrades(events(spark, data_dir))


def receiver_ip_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.receiver_ip_churn(events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.late_event_report(events(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.duplicate_deliveries(events(spark, data_dir))


def tune_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.tune_failure_rates(events(spark, data_dir))


def test_vs_customer_tune_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.test_vs_customer_tune_stats(events(spark, data_dir), profiles(spark, data_dir))


def top_channels_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_channels_by_state(events(spark, data_dir), profiles(spark, data_dir))


def tunes_by_state_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.tunes_by_state_city_rollup(enriched(spark, data_dir))


def latency_quantiles_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.latency_quantiles_by_device_type(events(spark, data_dir))


def channel_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.channel_heavy_hitters(events(spark, data_dir))


def receivers_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistency.receivers_without_profile(events(spark, data_dir), profiles(spark, data_dir))


def profiles_without_tunes(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistency.profiles_without_tunes(profiles(spark, data_dir), events(spark, data_dir))


def orphan_device_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistency.orphan_device_links(
        extracts.load_device_accounts(spark, data_dir), extracts.load_accounts(spark, data_dir)
    )


def receivers_with_many_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistency.receivers_with_many_accounts(extracts.load_device_accounts(spark, data_dir))


def receivers_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistency.receivers_per_account(extracts.load_device_accounts(spark, data_dir))


def profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistency.profile_conflicts(profiles(spark, data_dir))


def exclusion_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistency.exclusion_duplicates(extracts.load_exclusions(spark, data_dir))


def test_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistency.test_flag_agreement(
        profiles(spark, data_dir),
        extracts.load_exclusions(spark, data_dir),
        extracts.load_telemetry(spark, data_dir),
    )


def telemetry_unmatched_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistency.telemetry_unmatched_receivers(
        extracts.load_telemetry(spark, data_dir), profiles(spark, data_dir)
    )


def household_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.household_components(extracts.load_device_accounts(spark, data_dir))


def household_components_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return households.household_components_by_day(extracts.load_device_accounts(spark, data_dir), events(spark, data_dir))


def account_service_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_service_quality(
        extracts.load_accounts(spark, data_dir), extracts.load_device_accounts(spark, data_dir), events(spark, data_dir)
    )


def telemetry_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.telemetry_daily_summary(extracts.load_telemetry(spark, data_dir, with_day=True))


def telemetry_startup_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.telemetry_startup_by_state(
        extracts.load_telemetry(spark, data_dir), profiles(spark, data_dir)
    )


def telemetry_startup_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.telemetry_startup_quantiles(extracts.load_telemetry(spark, data_dir))


def telemetry_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    lines = extracts.extract_lines(spark, data_dir, extracts.TELEMETRY).withColumn(
        "day", extracts.folder_day("file_name")
    )
    free = extracts.mark_headers(lines, ["day"]).where(~F.col("is_header"))
    return telemetry.telemetry_repeated_lines(free)


def playback_tune_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player start with the live tune that led to it. Starts are parsed once, and written."""
    path = new_run_dir(spark, "player_starts")
    telemetry_rows = extracts.load_telemetry(spark, data_dir)
    telemetry_rows.select("receiverId", "Time", "TotalStartupTime", "tuneSuccess").write.parquet(path)
    return playback.match_playbacks(spark.read.parquet(path), events(spark, data_dir))


def network_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.network_audience(events(spark, data_dir), extracts.load_exclusions(spark, data_dir))


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.viewer_segments(events(spark, data_dir))


def failure_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.failure_drivers(events(spark, data_dir))


def household_viewing_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewing by area and dwelling type, written as the table that is given to outsiders."""
    path = new_run_dir(spark, "household_viewing_release")
    release.household_viewing(profiles(spark, data_dir), events(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def failed_tune_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.failed_tune_outcomes(events(spark, data_dir))


def campaign_reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.campaign_reach_plan(events(spark, data_dir), extracts.load_exclusions(spark, data_dir))
