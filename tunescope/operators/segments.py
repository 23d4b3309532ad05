"""Segments of receivers with a similar taste in networks."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.operators.tunes import live_ip_tunes
from tunescope.workspace import new_run_dir


def receiver_tastes(events: DataFrame) -> DataFrame:
    """What share of its live tunes each receiver gives to every network: ``receiverId``, ``n_events``, ``taste``.

    ``taste`` has a number for each network in order of name, and is kept sparse where that is
    shorter. An event counts once for a network, whatever its redeliveries. The names of the
    networks, of which there are some hundreds, are read to the driver.
    """
    pairs = live_ip_tunes(events).select(
        F.col("device.receiverId").alias("receiverId"), F.col("header.uuid").alias("uuid"), F.col("asset.companyName").alias("companyName")
    ).dropna().distinct()
    names = [r["companyName"] for r in pairs.select("companyName").distinct().orderBy("companyName").collect()]
    per_event = pairs.groupBy("receiverId", "uuid").agg(F.lit(1).alias("one")).groupBy("receiverId").agg(F.count("one").alias("n_events"))
    counts = pairs.groupBy("receiverId", "companyName").agg(F.count(F.lit(1)).alias("n")).groupBy("receiverId").agg(
        F.map_from_entries(F.collect_list(F.struct("companyName", "n"))).alias("n_by_network"), F.sum("n").alias("n")
    )
    # one division for each share: equal tastes are equal to the last bit
    share = F.transform(F.lit(names).cast("array<string>"), lambda c: F.coalesce(F.try_element_at("n_by_network", c), F.lit(0)) / F.col("n"))
    rows = counts.join(per_event, "receiverId").select("receiverId", "n_events", array_to_vector(share).alias("shares"))
    sized = VectorSizeHint(inputCol="shares", size=len(names), handleInvalid="optimistic").transform(rows)
    return VectorAssembler(inputCols=["shares"], outputCol="taste").transform(sized).drop("shares")


def viewer_segments(events: DataFrame, segments: int = 8, seed: int = 11) -> DataFrame:
    """Put each receiver into one of at most ``segments`` groups by k-means over tastes.

    Tastes are written first, so that every pass of the clustering reads the same rows.
    """
    spark, path = events.sparkSession, new_run_dir(events.sparkSession, "tastes")
    receiver_tastes(events).write.parquet(path)
    tastes = spark.read.parquet(path)
    if tastes.isEmpty():
        return tastes.select("receiverId", F.lit(0).alias("segment"), "n_events")
    model = KMeans(k=segments, featuresCol="taste", predictionCol="segment", seed=seed, maxIter=200, tol=1e-6).fit(tastes)
    return model.transform(tastes).select("receiverId", "segment", "n_events")
