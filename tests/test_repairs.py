"""Households on long chains, text-preserving exports, reruns and days without input."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunescope.functions.fields import split_fields
from tunescope.operators.enrich import join_telemetry
from tunescope.operators.households import household_components
from tunescope.plans import daily, extract_jobs
from tunescope.sources.csv_io import export_csv, read_csv_text
from tunescope.sources.events import write_hourly_layout
from tunescope.sources.tables import read_table
from tunescope.workspace import new_run_dir


def test_long_chain_is_one_household(spark):
    order = [0, *range(120, 0, -1)]  # each account shares a receiver with the next one
    rows = [(f"{a:04d}", f"r{i}") for i, pair in enumerate(zip(order, order[1:])) for a in pair]
    got = household_components(spark.createDataFrame([*rows, ("9999", None)], "ACCOUNT_NUMBER string, RECEIVER_ID string"))
    assert {tuple(r) for r in got.select("component", "n_accounts").collect()} == {("0000", 121), ("9999", 1)}


def test_export_keeps_padding_and_empty_text(spark):
    rows = {(" Ann ", "", "a,b"), ("", " ", "x"), ("ß", "\ty", "")}  # made up for the test
    path = new_run_dir(spark, "test_export")
    export_csv(spark.createDataFrame(list(rows), "a string, b string, c string"), path)
    assert {tuple(r) for r in read_csv_text(spark, path, ["a", "b", "c"]).collect()} == rows


def test_account_export_returns_the_loaded_rows(spark, odd):
    got, want = daily.account_extract_export(spark, odd), extract_jobs.load_accounts(spark, odd)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_split_rule_before_a_line_end_character(spark):
    df = spark.createDataFrame([("a,b,,\r",), ("a,b,,",)], "line string")
    assert [r[0] for r in df.select(F.size(split_fields("line", ","))).collect()] == [4, 2]


def test_day_without_telemetry_has_no_rows(spark, sf0001):
    assert extract_jobs.load_telemetry(spark, sf0001, day="2020-01-01").count() == 0


def test_reruns_leave_no_old_rows(spark, sf0001):
    events, path = read_table(spark, sf0001, "tune_events"), new_run_dir(spark, "test_layout")
    write_hourly_layout(events, path)
    few = events.limit(5).cache()
    write_hourly_layout(few, path)
    assert spark.read.parquet(path).count() == few.count()
    rows = spark.createDataFrame([(1, "loaded"), (2, "quarantined")], "n int, status string")
    for part in (rows, rows.where("n = 1"), rows.where("n = 0")):
        written = daily.write_day(part, f"{path}-day", "2026-12-01", partition_by=("status",))
        assert written.count() == part.count()


def test_each_receiver_gives_every_pair(spark):
    tunes = spark.createDataFrame([("r", i) for i in range(3)] + [("s", 9)], "receiverId string, tune int")
    starts = spark.createDataFrame([("r", i) for i in range(4)] + [("t", 9)], "receiverId string, start int")
    assert join_telemetry(tunes, starts).distinct().count() == 12
