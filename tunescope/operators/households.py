"""Households: accounts connected through shared receivers in the device map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.functions.fields import utc_date
from tunescope.operators.components import connected_components


def household_components(device_accounts: DataFrame) -> DataFrame:
    """Connected components of accounts linked by a shared receiver id.

    Each account gets ``component`` = the smallest account number (code-point order)
    reachable from it, and ``n_accounts`` = its component's size.

    Every account is linked to the smallest account of each of its receivers, so a
    receiver shared by many accounts costs one link per account and never a pair of them.
    """
    mapped = device_accounts.select("ACCOUNT_NUMBER", "RECEIVER_ID").where(F.col("ACCOUNT_NUMBER").isNotNull())
    shared = mapped.where(F.col("RECEIVER_ID").isNotNull())
    first = shared.groupBy("RECEIVER_ID").agg(F.min("ACCOUNT_NUMBER").alias("first_account"))
    links = shared.join(first, "RECEIVER_ID").select("ACCOUNT_NUMBER", "first_account")
    alone = mapped.select("ACCOUNT_NUMBER", F.col("ACCOUNT_NUMBER").alias("first_account"))
    labels = connected_components(links.unionAll(alone))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_accounts"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("ACCOUNT_NUMBER"), "component", "n_accounts"
    )


def household_components_by_day(device_accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Households of each arrival day, linked only by receivers that sent events that day.

    All days are labelled in one run: accounts and receivers carry their day in front, so
    nothing links two days and the smallest account of a day stays the smallest.
    """
    day = F.date_format(utc_date("received_at"), "yyyy-MM-dd").alias("day")
    seen = events.select(F.col("device.receiverId").alias("RECEIVER_ID"), day).where("day is not null").distinct()
    mapped = device_accounts.select("ACCOUNT_NUMBER", "RECEIVER_ID").distinct().join(seen, "RECEIVER_ID")
    dated = mapped.select(*[F.concat("day", c).alias(c) for c in ("ACCOUNT_NUMBER", "RECEIVER_ID")])
    account = lambda c: F.expr(f"substring({c}, 11)").alias(c)
    return household_components(dated).select(
        F.to_date(F.substring("ACCOUNT_NUMBER", 1, 10)).alias("day"), account("ACCOUNT_NUMBER"), account("component"), "n_accounts"
    )
