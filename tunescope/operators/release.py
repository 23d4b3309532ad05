"""Viewing figures that can be given away without singling out a household."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.operators.tunes import live_ip_tunes

#: Levels of area, finest first, with the columns that name their groups.
LEVELS = {"city": ["STATE", "City", "Dwell_type"], "state": ["STATE", "Dwell_type"], "all": ["Dwell_type"]}
AREA = LEVELS["city"]


def anonymous_groups(profiles: DataFrame, least_accounts: int = 10) -> DataFrame:
    """Put receivers into groups of at least ``least_accounts`` accounts.

    Returns the distinct ``level``, ``STATE``, ``City``, ``Dwell_type``, ``ACCOUNT_NUMBER`` and
    ``RECEIVER_ID`` of the rows that have a group. Rows of a group that is too small go on to the next
    coarser level, where only such rows count; what is too few there as well is left out.
    """
    rows = profiles.select(*AREA, "ACCOUNT_NUMBER", "RECEIVER_ID").distinct()
    found = []
    for level, columns in LEVELS.items():
        accounts = rows.where(F.col("ACCOUNT_NUMBER").isNotNull()).select(*columns, "ACCOUNT_NUMBER").distinct()
        large = accounts.groupBy(*columns).count().where(F.col("count") >= least_accounts).drop("count").alias("large")
        same = reduce(lambda a, b: a & b, [F.col(f"rows.{c}").eqNullSafe(F.col(f"large.{c}")) for c in columns])
        area = [F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in AREA]
        grouped = rows.alias("rows").join(large, same, "left_semi")
        found.append(grouped.select(F.lit(level).alias("level"), *area, "ACCOUNT_NUMBER", "RECEIVER_ID").distinct())
        rows = rows.alias("rows").join(large, same, "left_anti")
    return reduce(DataFrame.unionAll, found)


def household_viewing(profiles: DataFrame, events: DataFrame, least_accounts: int = 10) -> DataFrame:
    """Accounts, receivers and live tunes by area and dwelling type, in groups that hide a household.

    The result has no ids or names. Events are reduced to distinct pairs of receiver and event id
    before they meet the groups, so redeliveries and repeated profile lines change nothing.
    """
    members, group = anonymous_groups(profiles, least_accounts), ["level", *AREA]
    sent = live_ip_tunes(events).select(
        F.col("device.receiverId").alias("RECEIVER_ID"), F.col("header.uuid").alias("uuid")
    ).where("RECEIVER_ID is not null and uuid is not null").distinct()
    receivers = members.select(*group, "RECEIVER_ID").distinct()
    # one row per thing to count, so that no group is gathered in one task
    kinds = [("account", members.select(*group, F.col("ACCOUNT_NUMBER").alias("id"))),
             ("receiver", receivers.select(*group, F.col("RECEIVER_ID").alias("id"))),
             ("event", receivers.join(sent, "RECEIVER_ID").select(*group, F.col("uuid").alias("id")))]
    things = reduce(DataFrame.unionAll, [d.select(*group, F.lit(k).alias("kind"), "id") for k, d in kinds])
    things = things.where("id is not null").distinct()
    return things.groupBy(*group).agg(*[F.count_if(F.col("kind") == k).alias(f"n_{k}s") for k, _ in kinds])
