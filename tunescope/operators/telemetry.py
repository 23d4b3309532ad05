"""Player start-up reports over typed telemetry rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _startup() -> F.Column:
    """Start-up time, with NaN treated as missing."""
    return F.when(~F.isnan("TotalStartupTime"), F.col("TotalStartupTime"))


def telemetry_daily_summary(telemetry: DataFrame) -> DataFrame:
    """Per folder day, box type and make: lines, successes, mean and max start-up."""
    return telemetry.groupBy("day", "StbType", "Make").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("tuneSuccess") == 1, F.lit(1))).alias("n_success"),
        F.avg(_startup()).alias("avg_startup"),
        F.max(_startup()).alias("max_startup"),
    )


def telemetry_startup_by_state(telemetry: DataFrame, profiles: DataFrame) -> DataFrame:
    """Mean start-up by profile state and test flag, over telemetry matched to profiles.

    Telemetry is summed per receiver before the join, so the join sees one row per
    receiver however many lines it sent.
    """
    per_receiver = telemetry.groupBy("receiverId").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(_startup()).alias("_sum"),
        F.count(_startup()).alias("_n"),
    )
    triples = profiles.select("RECEIVER_ID", "STATE", "test_flag").distinct()
    joined = per_receiver.join(triples, per_receiver["receiverId"] == triples["RECEIVER_ID"])
    return joined.groupBy("STATE", "test_flag").agg(
        F.sum("_lines").cast("long").alias("n_lines"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_startup"),
    )


def telemetry_startup_quantiles(telemetry: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of start-up time per box type.

    Greenwald-Khanna summaries merged across tasks; rank error is at most
    ``1 / accuracy`` of the group's rows.
    """
    valid = telemetry.where(~F.isnan("TotalStartupTime"))
    q = F.percentile_approx("TotalStartupTime", [0.5, 0.9], accuracy)
    return valid.groupBy("StbType").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "StbType", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def telemetry_repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-empty telemetry lines occurring at least twice within a day's files.

    ``lines`` are header-free telemetry lines with a ``day`` column.
    """
    return (
        lines.where(F.col("line") != "")
        .groupBy("day", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )
