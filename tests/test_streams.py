"""Streams over landed files: restarts, batches without events, and hours that are still open."""

from __future__ import annotations

from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tunescope.sources.tables import read_table
from tunescope.streaming import tune_streams
from tunescope.workspace import new_run_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_alerts_count_distinct_events_across_restarts(spark, sf0001):
    events, root = read_table(spark, sf0001, "tune_events"), new_run_dir(spark, "test_alerts")
    no_id = events.withColumn("header", F.col("header").withField("uuid", F.lit(None).cast("string")))
    half = F.pmod(F.crc32(F.col("header.uuid").cast("binary")), F.lit(2)) == 0
    # nothing to count at first, then half of the events, then all of them with that half repeated
    for batch in (no_id.limit(20), events.where(half), events):
        batch.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        got = tune_streams.failure_alerts_stream(
            spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint", min_events=2, min_share=0.4)
        if batch is not events:
            got.count()
    window = F.window("header.timestamp", "10 minutes")["start"]
    failed = F.when(F.col("tuneStatus").isin("FAILURE", "TIMEOUT"), F.col("header.uuid"))
    want = events.where("header.uuid is not null and device.deviceType is not null").groupBy(
        window.alias("window_start"), F.col("device.deviceType").alias("deviceType")
    ).agg(F.countDistinct("header.uuid").alias("n"), F.countDistinct(failed).alias("bad")).where("n >= 2 and bad >= 0.4 * n")
    assert _rows(got) == _rows(want) != []
    alerts = spark.read.parquet(f"{root}/out/alerts")
    assert alerts.count() == alerts.select("window_us", "deviceType").distinct().count() >= want.count()


def test_hour_that_has_not_closed_is_reported(spark, sf0001):
    root = new_run_dir(spark, "test_open_hour")
    events = read_table(spark, sf0001, "tune_events").where(tune_streams.is_live_ip() & F.col("header.uuid").isNotNull())
    hour = F.date_trunc("hour", "header.timestamp")
    first = events.select(hour.alias("hour")).groupBy("hour").count().orderBy(F.desc("count"), "hour").first()
    events.where(hour == F.lit(first["hour"])).coalesce(1).write.parquet(f"{root}/landing")
    got = tune_streams.hourly_live_tunes_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint").collect()
    ids = events.where(hour == F.lit(first["hour"])).select("header.uuid").distinct().count()
    assert [(r["hour"], r["n_events"]) for r in got] == [(first["hour"], ids)]


def test_first_delivery_stays_across_restarts(spark, sf0001, monkeypatch):
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", None)  # no call of Python for every event id
    events, root = read_table(spark, sf0001, "tune_events"), new_run_dir(spark, "test_first_delivery")
    late = events.withColumn("received_at", F.expr("received_at + INTERVAL 9 DAYS"))
    half = F.pmod(F.crc32(F.col("header.uuid").cast("binary")), F.lit(2)) == 0
    for batch in (events.where(half), late.where(half).unionByName(events.where(~half)).unionByName(late.where(~half))):
        batch.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        got = tune_streams.tune_event_stream_ingest(spark, f"{root}/landing", f"{root}/table", f"{root}/checkpoint")
    want = events.where("header.uuid is not null").groupBy("header.uuid").agg(F.min("received_at"))
    assert _rows(got.select("uuid", "received_at")) == _rows(want) != []
