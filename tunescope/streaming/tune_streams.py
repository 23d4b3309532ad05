"""Streaming jobs over landed tune-event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunescope.operators.enrich import ENRICHED_COLUMNS, PROFILE_COLUMNS
from tunescope.operators.tunes import flatten_tunes, is_live_ip
from tunescope.streaming.common import (
    flat_event_columns, read_tune_event_stream, run_available, use_rocksdb_state,
)

INGESTED_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("receiverId", T.StringType()),
    T.StructField("macAddress", T.StringType()),
    T.StructField("deviceType", T.StringType()),
    T.StructField("partner", T.StringType()),
    T.StructField("ipAddress", T.StringType()),
    T.StructField("firmwareVersion", T.StringType()),
    T.StructField("rawUrl", T.StringType()),
    T.StructField("companyName", T.StringType()),
    T.StructField("deliveryMedium", T.StringType()),
    T.StructField("assetClass", T.StringType()),
    T.StructField("tuneStatus", T.StringType()),
    T.StructField("statusMessage", T.StringType()),
    T.StructField("latency", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])


def tune_event_stream_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                             files_per_batch: int = 1) -> DataFrame:
    """Ingest landed tune events, keeping the first delivery of every event id.

    Files are taken oldest first (they land in arrival order). Within a micro-batch
    each event id keeps its earliest copy; ids that earlier batches put into the Parquet
    ``table`` are left out, so any later redelivery is discarded however late it arrives.
    Of the stored events only the ids are read for this. A batch writes a partition of its
    own, which it replaces if it is run again, so a restart neither loses nor repeats rows.
    """
    schema = T.StructType([*INGESTED_SCHEMA, T.StructField("batch_id", T.LongType())])

    def process(batch: DataFrame, batch_id: int) -> None:
        event = F.struct(*[c for c in batch.columns if c != "uuid"])
        firsts = batch.groupBy("uuid").agg(F.min_by(event, "received_at").alias("event")).select("uuid", "event.*")
        known = _stored(spark, table, schema).where(F.col("batch_id") < batch_id).select("uuid")
        new = firsts.join(known.hint("merge"), "uuid", "left_anti").withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(new, table, "batch_id")

    stream = (
        read_tune_event_stream(spark, landing, files_per_batch)
        .where(F.col("header.uuid").isNotNull())
        .select(*flat_event_columns())
    )
    run_available(stream.writeStream.foreachBatch(process), checkpoint)
    return _stored(spark, table, schema).drop("batch_id")


def live_tune_enrichment_stream(spark: SparkSession, landing: str, profiles: DataFrame, table: str,
                                checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Enrich streamed live IP tunes with profiles, appending each distinct row once.

    ``profiles`` is a fixed table (stream-static join). The tunes seen are the state of
    a streaming ``dropDuplicates``, kept in the checkpoint. As tunes and profiles are both
    distinct before they meet, each distinct enriched row is in the table exactly once,
    whatever the batching or restarts, and repeats of a busy receiver are never joined.
    """
    use_rocksdb_state(spark)
    tunes = flatten_tunes(read_tune_event_stream(spark, landing, files_per_batch).where(is_live_ip())).dropDuplicates()
    prof = profiles.select(*PROFILE_COLUMNS).distinct()
    enriched = tunes.join(prof, tunes["receiverId"] == prof["RECEIVER_ID"]).select(*ENRICHED_COLUMNS)
    run_available(enriched.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    return spark.read.parquet(table)


def _overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` replacing only the partitions it contains (idempotent per batch)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table at ``path``, which is empty until the first batch has written it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def lateness_reference(batch: DataFrame, prev_max) -> DataFrame:
    """Per arrival instant of a batch: the largest event time of strictly earlier rows.

    ``prev_max`` is the largest event time of all earlier batches (a column or
    literal). Within the batch the running maximum is built in two levels so no
    single task sorts the whole batch: per arrival minute (a handful of rows per
    batch, ordered in one small window) and within each minute (its distinct arrival
    instants, ordered in a window partitioned by minute).
    """
    minute = 60_000_000
    per_instant = batch.groupBy("received_at").agg(F.max("event_ts").alias("_mx")).withColumn(
        "_minute", F.floor(F.unix_micros("received_at") / F.lit(minute))
    )
    per_minute = per_instant.groupBy("_minute").agg(F.max("_mx").alias("_minute_mx"))
    before_minute = per_minute.withColumn(
        "_before_minute",
        F.max("_minute_mx").over(Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_minute", "_before_minute")
    within = per_instant.withColumn(
        "_before_instant",
        F.max("_mx").over(
            Window.partitionBy("_minute").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    joined = within.join(before_minute, "_minute")
    m = F.greatest(prev_max, F.col("_before_minute"), F.col("_before_instant"))
    return joined.select("received_at", m.alias("M"))


MAXIMA = "max_ts timestamp, batch_id long"
HOUR_FACTS = "hour_us long, uuid string, n_records long, n_late long, event_day long, batch_id long"
HOURS = "hour_us long, n_events long, n_kept_late long, batch_id long"


def hourly_live_tunes_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                             files_per_batch: int = 24, delay_hours: int = 2) -> DataFrame:
    """Hourly live IP counts over event time, dropping records whose hour has closed.

    A record is dropped when its event hour ends at or before ``M - delay``, where
    ``M`` is the largest event time among all records (any medium) that arrived
    before it. Files are streamed in arrival order. Each micro-batch computes ``M``
    for its own records from the running maximum kept in the window state plus a
    two-level running maximum inside the batch, so the result does not depend on how
    files are grouped into batches.

    State lives under ``out_dir``: the largest event time per batch, and per (hour,
    event id) the kept records and late records, partitioned by event day. Once
    ``M - delay`` passes an hour's end its counts can no longer change and the hour is
    appended to ``hours`` once. A batch reads only the days that still had open hours.
    Every write replaces only the partitions of its own batch, so a batch replayed
    after a restart rewrites the same files. The result adds the hours still open
    when the input is exhausted.
    """
    delay = delay_hours * 3_600_000_000
    hour, day = 3_600_000_000, 86_400_000_000
    maxts_path, facts_path, hours_path = f"{out_dir}/state_max", f"{out_dir}/state_hours", f"{out_dir}/hours"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("event_ts", F.col("header.timestamp"))
        maxima = _stored(spark, maxts_path, MAXIMA)
        prev_us = maxima.where(F.col("batch_id") < batch_id).agg(F.unix_micros(F.max("max_ts"))).first()[0]
        prev_max = F.timestamp_micros(F.lit(prev_us).cast("long"))
        ref = lateness_reference(batch.select("received_at", "event_ts"), prev_max)
        live = batch.where(
            is_live_ip() & F.col("header.uuid").isNotNull() & F.col("event_ts").isNotNull()
        ).select(
            F.col("header.uuid").alias("uuid"), "received_at",
            (F.unix_micros("event_ts") - F.pmod(F.unix_micros("event_ts"), F.lit(hour))).alias("_h"),
        )
        kept = live.join(ref, "received_at").where(
            F.col("M").isNull() | (F.col("_h") + F.lit(hour) > F.unix_micros("M") - F.lit(delay))
        )
        facts = kept.groupBy("_h", "uuid").agg(
            F.count(F.lit(1)).alias("n_records"),
            F.sum((F.unix_micros("received_at") > F.col("_h") + F.lit(hour)).cast("int")).alias("n_late"),
        ).withColumn("batch_id", F.lit(batch_id)).withColumnRenamed("_h", "hour_us")
        facts = facts.withColumn("event_day", F.floor(F.col("hour_us") / F.lit(day)))
        _overwrite_partitions(facts, facts_path, "event_day", "batch_id")
        batch_max = batch.agg(F.max("event_ts").alias("max_ts")).withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(batch_max, maxts_path, "batch_id")

        ends = F.col("hour_us") + F.lit(hour)
        now_max = _stored(spark, maxts_path, MAXIMA).where(F.col("batch_id") <= batch_id).agg(F.max("max_ts")).scalar()
        facts = _stored(spark, facts_path, HOUR_FACTS).where(F.col("batch_id") <= batch_id)
        if prev_us is not None:  # hours that ended before this were closed by earlier batches
            closed_us = prev_us - delay
            facts = facts.where((F.col("event_day") >= (closed_us - hour) // day) & (ends > F.lit(closed_us)))
        closing = hour_counts(facts.where(ends <= F.unix_micros(now_max) - F.lit(delay)))
        _overwrite_partitions(closing.withColumn("batch_id", F.lit(batch_id)), hours_path, "batch_id")

    stream = read_tune_event_stream(spark, landing, files_per_batch)
    run_available(stream.writeStream.foreachBatch(process), checkpoint)

    closed = _stored(spark, hours_path, HOURS).select("hour_us", "n_events", "n_kept_late")
    still_open = hour_counts(
        _stored(spark, facts_path, HOUR_FACTS).join(closed.select("hour_us"), "hour_us", "left_anti")
    )
    return closed.unionByName(still_open).select(
        F.timestamp_micros("hour_us").alias("hour"), "n_events", "n_kept_late"
    )


def hour_counts(facts: DataFrame) -> DataFrame:
    """Per hour: distinct kept event ids and kept late records, from (hour, id) facts."""
    per_event = facts.groupBy("hour_us", "uuid").agg(F.sum("n_late").alias("n_late"))
    return per_event.groupBy("hour_us").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("n_late").cast("long").alias("n_kept_late")
    )


WINDOW_COUNTS = "window_us long, deviceType string, n_events long, n_failed long, batch_id long"


def failure_alerts_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                          files_per_batch: int = 24, min_events: int = 20,
                          min_share: float = 0.3) -> DataFrame:
    """Alerts for ten-minute windows where a device type's tune failures spike.

    No record is dropped for lateness. Every event is a "seen" row and, if it failed, a
    "failed" row as well; the query's state drops repeats of these and counts them per
    window and device type. Each micro-batch stores the counts that it changed, and appends
    pairs that reach ``min_events`` distinct events with at least ``min_share`` of them
    failed to ``<out_dir>/alerts`` the first time they do (once per pair). Writes replace
    only the batch's own partitions, so replays are harmless. The returned table is the
    alert condition over the final counts once the input is exhausted.
    """
    use_rocksdb_state(spark)
    window = 10 * 60 * 1_000_000
    counts_path, alerts_path = f"{out_dir}/counts", f"{out_dir}/alerts"
    pair = ["window_us", "deviceType"]
    fires = (F.col("n_events") >= min_events) & (F.col("n_failed") >= F.lit(min_share) * F.col("n_events"))

    def process(changed: DataFrame, batch_id: int) -> None:
        _overwrite_partitions(changed.withColumn("batch_id", F.lit(batch_id)), counts_path, "batch_id")
        stored = _stored(spark, counts_path, WINDOW_COUNTS).where((F.col("batch_id") == batch_id) & fires)
        alerted = _stored(spark, alerts_path, WINDOW_COUNTS).where(F.col("batch_id") < batch_id)
        _overwrite_partitions(stored.join(alerted.select(*pair), pair, "left_anti"), alerts_path, "batch_id")

    ts = F.unix_micros("header.timestamp")
    failed = F.coalesce(F.col("tuneStatus").isin("FAILURE", "TIMEOUT"), F.lit(False))
    counts = (
        read_tune_event_stream(spark, landing, files_per_batch)
        .where(F.col("header.uuid").isNotNull() & F.col("header.timestamp").isNotNull()
               & F.col("device.deviceType").isNotNull())
        .select(
            (ts - F.pmod(ts, F.lit(window))).alias("window_us"), F.col("device.deviceType").alias("deviceType"),
            F.col("header.uuid").alias("uuid"),
            F.explode(F.when(failed, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("failed"),
        )
        .dropDuplicates()
        .groupBy(*pair).agg(F.count_if(~F.col("failed")).alias("n_events"), F.count_if("failed").alias("n_failed"))
    )
    run_available(counts.writeStream.outputMode("update").foreachBatch(process), checkpoint)
    final = _stored(spark, counts_path, WINDOW_COUNTS).groupBy(*pair).agg(  # counts only grow
        F.max("n_events").alias("n_events"), F.max("n_failed").alias("n_failed")
    )
    return final.where(fires).select(
        F.timestamp_micros("window_us").alias("window_start"), "deviceType", "n_events", "n_failed"
    )
