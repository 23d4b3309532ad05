"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunescope.operators.enrich import enrich_tunes
from tunescope.operators.tunes import distinct_live_tunes
from tunescope.sources import extracts
from tunescope.sources.events import read_tune_events

# The arrival day processed by the daily jobs when the caller names none.
DEFAULT_DAY = "2026-12-01"
# The arrival day that later ones are compared with when the caller names none.
TRAIN_DAY = "2026-11-30"


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tune_events(spark, data_dir)


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.load_profiles(spark, data_dir)


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct live IP tunes of every day joined to receiver profiles."""
    return enrich_tunes(distinct_live_tunes(events(spark, data_dir)), profiles(spark, data_dir))
