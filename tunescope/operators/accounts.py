"""Service quality of customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_service_quality(accounts: DataFrame, device_accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Receivers, tunes and failures of every account, so that the worst served can be called.

    ``n_silent`` counts receivers without any event. Events are reduced to one row per
    receiver and event id before they meet the accounts, so redeliveries cost nothing there.
    Accounts without receivers or events stay, with zeros.
    """
    links = device_accounts.select("ACCOUNT_NUMBER", "RECEIVER_ID").where(F.col("RECEIVER_ID").isNotNull()).distinct()
    sent = events.select(
        F.col("device.receiverId").alias("RECEIVER_ID"), F.col("header.uuid").alias("uuid"),
        F.coalesce(F.col("tuneStatus").isin("FAILURE", "TIMEOUT"), F.lit(False)).alias("failed"),
        F.col("header.timestamp").alias("ts"),
    ).where(F.col("RECEIVER_ID").isNotNull())

    heard = sent.select("RECEIVER_ID").distinct().withColumn("heard", F.lit(True))
    receivers = links.join(heard, "RECEIVER_ID", "left").groupBy("ACCOUNT_NUMBER").agg(
        F.count(F.lit(1)).alias("n_receivers"), F.count_if(F.col("heard").isNull()).alias("n_silent")
    )
    failure = [F.max("failed").alias("failed"), F.max("last_failure").alias("last_failure")]
    tunes = sent.where(F.col("uuid").isNotNull()).withColumn("last_failure", F.when(F.col("failed"), F.col("ts")))
    tunes = tunes.groupBy("RECEIVER_ID", "uuid").agg(*failure).join(links, "RECEIVER_ID")
    served = tunes.groupBy("ACCOUNT_NUMBER", "uuid").agg(*failure).groupBy("ACCOUNT_NUMBER").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if("failed").alias("n_failed"), F.max("last_failure").alias("last_failure")
    )
    columns = ["ACCOUNT_NUMBER", "FIRST_NAME", "LAST_NAME", "PARTNER"]
    rows = accounts.select(*columns).distinct().join(receivers, "ACCOUNT_NUMBER", "left").join(served, "ACCOUNT_NUMBER", "left")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_receivers", "n_silent", "n_events", "n_failed")]
    return rows.select(*columns, *counts, "last_failure")
