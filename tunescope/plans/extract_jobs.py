"""Jobs that load the delimited extracts and account for every raw line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunescope.operators import extract_quality as quality
from tunescope.plans.common import DEFAULT_DAY
from tunescope.sources import extracts
from tunescope.sources.extracts import SPECS, ExtractSpec
from tunescope.workspace import new_run_dir

HEADER_TABLES = ("device_account_lines", "profile_lines", "attribute_lines",
                 "exclusion_lines", "telemetry_lines")
GUARDED_TABLES = ("device_account_lines", "profile_lines", "telemetry_lines")


def load_extract(spark: SparkSession, data_dir: str, spec: ExtractSpec, day=None,
                 out_dir: str | None = None) -> DataFrame:
    """Parse one extract, write its typed table and quarantine, return the typed rows.

    The classified lines are written once, partitioned by status, under ``out_dir``
    (a fresh folder under the shared work folder by default): ``status=loaded`` is
    the typed table and ``status=quarantined`` the quarantine with file name, line
    number, field count and first bad column.
    """
    out_dir = out_dir or new_run_dir(spark, spec.table.replace("_lines", ""))
    written = extracts.write_classified(extracts.classify_extract(spark, data_dir, spec, day), out_dir)
    return extracts.loaded_rows(written, spec)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_extract(spark, data_dir, extracts.ACCOUNTS)


def load_device_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_extract(spark, data_dir, extracts.DEVICE_ACCOUNTS)


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_extract(spark, data_dir, extracts.PROFILES)


def load_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_extract(spark, data_dir, extracts.ATTRIBUTES)


def load_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_extract(spark, data_dir, extracts.EXCLUSIONS)


def load_telemetry(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One arrival day of telemetry, typed; the header is chosen among that day's files."""
    return load_extract(spark, data_dir, extracts.TELEMETRY, day=day)


def extract_line_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, empty lines, characters and header copies per file of every extract."""
    return quality.union_all([
        quality.line_inventory(extracts.extract_lines(spark, data_dir, SPECS[t]), t) for t in SPECS
    ])


def header_free_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the header-bearing extracts with every copy of the header removed."""
    return quality.union_all([
        quality.header_free_lines(extracts.extract_lines(spark, data_dir, SPECS[t]), SPECS[t])
        for t in HEADER_TABLES
    ])


def delimited_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every extract split into fields, headers included."""
    return quality.union_all([
        quality.delimited_fields(extracts.extract_lines(spark, data_dir, s), t, s.sep)
        for t, s in SPECS.items()
    ])


def guard_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the field-count guards drop silently, with their field counts."""
    return quality.union_all([
        quality.guard_rejected_lines(extracts.extract_lines(spark, data_dir, SPECS[t]), SPECS[t])
        for t in GUARDED_TABLES
    ])


def unparseable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted lines that their loader cannot parse, with the first failing column."""
    return quality.union_all([
        extracts.quarantine_rows(extracts.classify_extract(spark, data_dir, s), t)
        for t, s in SPECS.items()
    ])


def extract_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every extract, write typed tables and quarantines, and account for each line.

    Per extract: ``n_lines = n_header + n_guarded + n_quarantined + n_loaded``. The
    counts are read from the written tables, so the raw lines are parsed once.
    """
    root = new_run_dir(spark, "ingest")
    parts = []
    for table, spec in SPECS.items():
        path = f"{root}/{table.replace('_lines', '')}"
        written = extracts.write_classified(extracts.classify_extract(spark, data_dir, spec), path)
        parts.append(quality.ingest_counts(written, table))
    return quality.union_all(parts).select(
        "extract", *[F.col(c).cast("long").alias(c) for c in
                     ("n_lines", "n_header", "n_guarded", "n_quarantined", "n_loaded")]
    )
