"""Selecting and flattening channel-tune events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.schemas import TUNE_LEAVES

LIVE_MEDIUM = "IP"
LIVE_ASSET_CLASS = "LINEAR_TV"


def is_live_ip() -> "F.Column":
    """Live linear TV delivered over IP: exact text, so ``ip`` or a trailing space fail
    and nulls never match."""
    return (F.col("deliveryMedium") == F.lit(LIVE_MEDIUM)) & (
        F.col("assetClass") == F.lit(LIVE_ASSET_CLASS)
    )


def live_ip_tunes(events: DataFrame, medium: str = LIVE_MEDIUM,
                  asset_class: str = LIVE_ASSET_CLASS) -> DataFrame:
    """Keep events of one delivery medium and asset class; columns unchanged.

    Both columns are top-level, so the predicate is pushed into the Parquet scan.
    """
    return events.where(
        (F.col("deliveryMedium") == F.lit(medium)) & (F.col("assetClass") == F.lit(asset_class))
    )


def flatten_tunes(events: DataFrame) -> DataFrame:
    """The fourteen leaves the analysis uses, named by leaf; one row per event."""
    return events.select(*[F.col(path).alias(name) for name, path in TUNE_LEAVES])


def distinct_live_tunes(events: DataFrame) -> DataFrame:
    """Distinct flattened live IP tunes. Repeated tunes with equal values count once.

    The aggregation is partial on the map side, so repeats collapse before the shuffle;
    its key is the whole row, so one busy receiver does not skew it.
    """
    return flatten_tunes(live_ip_tunes(events)).distinct()
