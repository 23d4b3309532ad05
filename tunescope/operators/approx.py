"""Approximate aggregates over tune events: quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.operators.tunes import is_live_ip


def latency_quantiles_by_device_type(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 tune latency per device type, live IP tunes only.

    Uses mergeable quantile summaries (``percentile_approx``): each task summarises
    its rows and only the summaries are shuffled. Rank error is at most
    ``1 / accuracy`` of the group's rows.
    """
    valid = events.where(is_live_ip() & F.col("latency").isNotNull() & (F.col("latency") >= 0))
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return valid.groupBy(F.col("device.deviceType").alias("deviceType")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "deviceType", "n",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p95"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def channel_heavy_hitters(events: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Networks carrying at least ``min_share`` of live IP tune records.

    The number of networks is small, so counts are exact: a partial aggregation per
    task and a shuffle of one row per network and task. The threshold is applied
    against the total of the same counts, a scalar subquery evaluated once.
    """
    counts = (
        events.where(is_live_ip() & F.col("asset.companyName").isNotNull())
        .groupBy(F.col("asset.companyName").alias("companyName"))
        .agg(F.count(F.lit(1)).alias("n_est"))
    )
    total = counts.agg(F.sum("n_est")).scalar()
    return counts.where(F.col("n_est") >= F.lit(min_share) * total).select("companyName", "n_est")
