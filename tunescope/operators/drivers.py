"""Attributes of tunes that go with unusually many failures."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ["deviceType", "firmwareVersion", "partner", "hostname", "companyName", "streamHost"]
#: What a group is named by: one attribute with its value, or two.
GROUP = ["attribute_1", "value_1", "attribute_2", "value_2"]


def _groups() -> F.Column:
    """Every single attribute and every pair of a row, as an array of ``GROUP`` structs."""
    none = F.lit(None).cast("string")
    sides = [((a, F.col(a)), (none, none)) for a in ATTRIBUTES]
    sides += [((a, F.col(a)), (b, F.col(b))) for a, b in combinations(ATTRIBUTES, 2)]
    named = lambda a: F.lit(a) if isinstance(a, str) else a
    return F.array(*[F.struct(*[c.alias(n) for c, n in zip((named(a), x, named(b), y), GROUP)]) for (a, x), (b, y) in sides])


def failure_drivers(events: DataFrame, least_events: int = 100, least_lift: tuple[int, int] = (3, 2)) -> DataFrame:
    """Groups of events whose share of failures is at least ``least_lift`` times that of all events.

    A group is one value of one of ``ATTRIBUTES``, or a combination of two values; null is a value.
    An event counts once in a group, whatever its redeliveries say, and as failed if any row of it
    in the group failed. ``least_lift`` is a fraction, compared in whole numbers.

    Nearly all events have the same attributes in all their rows. Those are counted by full
    combination first, so that only the counts are spread over the 21 groups. The others are spread
    one by one, and made distinct in each group.
    """
    stream = F.when(F.col("asset.rawUrl").contains("//"), F.regexp_extract("asset.rawUrl", "//([^/]*)", 1))
    rows = events.where(F.col("header.uuid").isNotNull()).select(
        F.col("header.uuid").alias("uuid"), *[F.col(f"device.{c}").alias(c) for c in ATTRIBUTES[:3]],
        F.col("header.hostname").alias("hostname"), F.col("asset.companyName").alias("companyName"), stream.alias("streamHost"),
        F.coalesce(F.col("tuneStatus").isin("FAILURE", "TIMEOUT"), F.lit(False)).alias("failed"),
    )
    known = F.struct(*ATTRIBUTES)
    by_event = rows.groupBy("uuid").agg(
        F.max("failed").alias("failed"), F.min(known).alias("one"), (F.min(known) != F.max(known)).alias("varies")
    )
    counts = [F.sum("n").alias("n_events"), F.sum("n_failed").alias("n_failed")]
    alike = by_event.where("not varies").groupBy("one").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("n_failed"))
    alike = alike.select("one.*", "n", "n_failed").select(F.explode(_groups()).alias("group"), "n", "n_failed")
    varied = rows.join(by_event.where("varies").select("uuid"), "uuid", "left_semi")
    varied = varied.select("uuid", "failed", F.explode(_groups()).alias("group")).groupBy("uuid", "group").agg(F.max("failed").alias("failed"))
    varied = varied.select("group", F.lit(1).cast("long").alias("n"), F.col("failed").cast("long").alias("n_failed"))
    groups = alike.unionAll(varied).groupBy("group").agg(*counts).where(F.col("n_events") >= least_events)
    everything = by_event.agg(F.count(F.lit(1)).alias("all_events"), F.count_if("failed").alias("all_failed"))
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    found, usual = whole("n_failed") * whole("all_events"), whole("n_events") * whole("all_failed")
    up, down = least_lift
    return groups.crossJoin(F.broadcast(everything)).where(  # a single row of totals
        (F.col("all_failed") > 0) & (found * F.lit(down) >= usual * F.lit(up))
    ).select("group.*", "n_events", "n_failed", (found.cast("double") / usual.cast("double")).alias("lift"))
