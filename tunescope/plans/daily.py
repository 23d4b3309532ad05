"""Daily jobs: one arrival day from raw inputs to exports, joined telemetry and model."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunescope.operators import enrich as enrich_ops
from tunescope.operators import tunes as tune_ops
from tunescope.plans.common import DEFAULT_DAY, events
from tunescope.sources import extracts
from tunescope.sources.csv_io import AS_IS, export_csv, read_csv_inferred, read_csv_text
from tunescope.sources.events import tune_events_for_day
from tunescope.workspace import new_run_dir, stable_dir


def day_enriched(spark: SparkSession, data_dir: str, day: str, profiles: DataFrame | None = None) -> DataFrame:
    """Distinct live IP tunes that arrived on ``day``, joined to profiles."""
    profiles = profiles if profiles is not None else extracts.load_profiles(spark, data_dir)
    day_events = tune_events_for_day(events(spark, data_dir), day)
    return enrich_ops.enrich_tunes(tune_ops.distinct_live_tunes(day_events), profiles)


def _loaded_profiles(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Parse profiles once, writing the typed table and the quarantine under ``out_dir``."""
    path = f"{out_dir}/profiles"
    written = extracts.write_classified(extracts.classify_extract(spark, data_dir, extracts.PROFILES), path)
    return extracts.loaded_rows(written, extracts.PROFILES)


def daily_live_tune_export(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                           out_dir: str | None = None) -> DataFrame:
    """One day's enriched live IP tunes, written as a table and exported as one CSV file.

    Profiles are parsed with a quarantine of bad lines. The enriched rows are written
    as Parquet first (cutting lineage), then exported from that table as a single CSV
    file with a header into ``<out_dir>/export``, which must not exist yet.
    """
    out_dir = out_dir or new_run_dir(spark, "daily_live_tune_export")
    rows = day_enriched(spark, data_dir, day, _loaded_profiles(spark, data_dir, out_dir))
    rows.write.mode("errorifexists").parquet(f"{out_dir}/enriched")
    written = spark.read.parquet(f"{out_dir}/enriched")
    export_csv(written, f"{out_dir}/export")
    return written


def enriched_csv_reread(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The day's enriched CSV export read back with inferred column types."""
    out_dir = new_run_dir(spark, "enriched_csv_reread")
    daily_live_tune_export(spark, data_dir, day, out_dir)
    return read_csv_inferred(spark, f"{out_dir}/export")


def account_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account extract, export it as one CSV file and report its row count.

    The loader's quarantine (lines with fewer than four fields) is written beside the
    export. The returned rows are read back from the CSV with every column as text,
    so leading zeros survive.
    """
    out_dir = new_run_dir(spark, "account_extract_export")
    path = f"{out_dir}/accounts"
    written = extracts.write_classified(extracts.classify_extract(spark, data_dir, extracts.ACCOUNTS), path)
    rows = extracts.loaded_rows(written, extracts.ACCOUNTS)
    export_csv(rows, f"{out_dir}/export")
    exported = read_csv_text(spark, f"{out_dir}/export", extracts.ACCOUNTS.columns)
    print(f"accounts exported: {rows.count()}")
    return exported


def profile_assembly(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Profiles for one day: attributes through the device map to receivers seen that
    day, flagged by the exclusion list, written as the day's typed profile table."""
    out_dir = new_run_dir(spark, "profile_assembly")
    assembled = enrich_ops.assemble_profiles(
        extracts.load_attributes(spark, data_dir),
        extracts.load_device_accounts(spark, data_dir),
        extracts.load_exclusions(spark, data_dir),
        tune_events_for_day(events(spark, data_dir), day),
    )
    assembled.write.mode("errorifexists").parquet(f"{out_dir}/profiles")
    return spark.read.parquet(f"{out_dir}/profiles")


def daily_telemetry_combine(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's enriched tunes joined to that day's telemetry on the receiver id.

    Each receiver contributes m × n rows; the key appears once. The enriched rows are
    written first: with both sides read from storage, adaptive execution can split a
    receiver whose product is large.
    """
    path = new_run_dir(spark, "daily_telemetry_combine")
    day_enriched(spark, data_dir, day).write.parquet(path)
    enriched = spark.read.parquet(path)
    telemetry = extracts.load_telemetry(spark, data_dir, day)
    return enrich_ops.join_telemetry(enriched, telemetry)


def write_day(df: DataFrame, path: str, day: str, fmt: str = "parquet",
              partition_by: tuple = (), n_files: int | None = None) -> DataFrame:
    """Write ``df`` as the folder ``run_day=<day>`` under ``path`` and read it back.

    A rerun for the same day replaces the day's folder as a whole, with all partitions in
    it, and leaves other days alone. A day without rows reads as an empty table.
    """
    folder = f"{path}/run_day={str(day)[:10]}"
    out = df if n_files is None else df.repartition(n_files)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**AS_IS)
    (writer.partitionBy(*partition_by) if partition_by else writer).format(fmt).save(folder)
    return df.sparkSession.read.schema(df.schema).options(**AS_IS).format(fmt).load(folder)


def daily_run(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
              out_root: str | None = None) -> DataFrame:
    """Run one day end to end and report row counts per stage.

    Writes day partitions (``run_day=<day>``) of: the parsed profiles and telemetry
    with their quarantines (partitioned by line status), the enriched table and its
    single-file CSV export, the combined telemetry table and the model's confusion
    counts. A rerun for the same day replaces that day's partitions; it never appends.
    """
    from tunescope.plans import model_jobs

    key = hashlib.sha1(str(data_dir).encode()).hexdigest()[:12]
    root = out_root or stable_dir(spark, f"daily_run/{key}")

    def loaded(spec, *columns) -> DataFrame:
        lines = extracts.classify_extract(spark, data_dir, spec, *columns).drop("day")
        stored = write_day(lines, f"{root}/{spec.table.removesuffix('_lines')}", day, partition_by=("status",))
        return stored.where(F.col("status") == extracts.LOADED).select(*spec.columns)

    profiles, telemetry = loaded(extracts.PROFILES), loaded(extracts.TELEMETRY, day)
    day_events = tune_events_for_day(events(spark, data_dir), day)
    enriched = write_day(
        enrich_ops.enrich_tunes(tune_ops.distinct_live_tunes(day_events), profiles), f"{root}/enriched", day
    )
    write_day(enriched, f"{root}/export", day, fmt="csv", n_files=1)
    combined = write_day(enrich_ops.join_telemetry(enriched, telemetry), f"{root}/combined", day)
    write_day(model_jobs.classify(enriched, verbose=True), f"{root}/confusion", day)

    stages = [
        ("events_read", day_events.count()),
        ("live_tunes", tune_ops.live_ip_tunes(day_events).count()),
        ("profiles_loaded", profiles.count()),
        ("enriched", enriched.count()),
        ("telemetry_loaded", telemetry.count()),
        ("combined", combined.count()),
    ]
    return spark.createDataFrame(stages, "stage string, n bigint")
