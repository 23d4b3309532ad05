"""Jobs over tune events: selection, flattening and enrichment with profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunescope.operators import enrich as enrich_ops
from tunescope.operators import tunes as tune_ops
from tunescope.plans.common import DEFAULT_DAY, enriched, events, profiles
from tunescope.sources import extracts
from tunescope.sources.events import tune_events_for_day as select_day


def live_ip_tunes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune events that are live linear TV delivered over IP, nesting unchanged."""
    return tune_ops.live_ip_tunes(events(spark, data_dir))


def flat_tunes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tune event flattened to the fourteen analysed leaves."""
    return tune_ops.flatten_tunes(events(spark, data_dir))


def distinct_live_tunes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flattened live IP tunes over all days."""
    return tune_ops.distinct_live_tunes(events(spark, data_dir))


def tune_events_for_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The tune events that arrived on one UTC day."""
    return select_day(events(spark, data_dir), day)


def enriched_tunes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct live IP tunes joined to receiver profiles, one copy of each row."""
    return enriched(spark, data_dir)


def enriched_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of enriched rows: distinct attribute combinations, not tunes."""
    return enriched(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def enriched_preview(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` enriched rows under a total order on all columns, nulls first.

    ``orderBy`` followed by ``limit`` plans a top-k: each task keeps its own first
    ``n`` rows and only those reach the final merge.
    """
    df = enriched(spark, data_dir)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def linked_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account attributes tied to receivers that tuned, through the device map."""
    return enrich_ops.link_profiles(
        extracts.load_attributes(spark, data_dir),
        extracts.load_device_accounts(spark, data_dir),
        events(spark, data_dir),
    )


def flagged_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with ``test_flag`` recomputed from the exclusion list."""
    p = profiles(spark, data_dir)
    flagged = enrich_ops.flag_test_receivers(p, extracts.load_exclusions(spark, data_dir))
    return flagged.select(*enrich_ops.PROFILE_COLUMNS)
