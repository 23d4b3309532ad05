"""Stored tables that later runs go on with: the receiver registry and the latest profiles."""

from __future__ import annotations

from pyspark.sql import functions as F
from tunescope.plans import table_jobs
from tunescope.sources.tables import read_table
from tunescope.workspace import new_run_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_registry_takes_what_arrives_later_on_its_last_day(spark, sf0001):
    root = new_run_dir(spark, "test_registry")
    events = read_table(spark, sf0001, "tune_events")
    noon = F.lit("2026-12-01 12:00:00+00:00").cast("timestamp")
    events.where(F.col("received_at") < noon).write.parquet(f"{root}/noon/tune_events.parquet")
    table_jobs.receiver_registry_upsert(spark, f"{root}/noon", f"{root}/registry")
    got = table_jobs.receiver_registry_upsert(spark, sf0001, f"{root}/registry")
    assert _rows(got) == _rows(table_jobs.receiver_registry_upsert(spark, sf0001))


def test_profiles_are_upserted_by_file_order(spark, sf0001):
    root = new_run_dir(spark, "test_profiles")
    lines = read_table(spark, sf0001, "profile_lines")
    cut = lines.agg(F.expr("percentile_approx(line_no, 0.5)")).first()[0]
    # the later half first: the earlier lines must not overwrite it; each file keeps its header
    for name, half in (("late", F.col("line_no") > cut), ("early", F.col("line_no") <= cut)):
        lines.where(half | (F.col("line_no") == 1)).write.parquet(f"{root}/{name}/profile_lines.parquet")
    table_jobs.profile_latest(spark, f"{root}/late", f"{root}/table")
    got = _rows(table_jobs.profile_latest(spark, f"{root}/early", f"{root}/table"))
    assert got == _rows(table_jobs.profile_latest(spark, sf0001))
    assert got == _rows(table_jobs.profile_latest(spark, sf0001, f"{root}/table"))
