"""Accounts compared with their nearest neighbours on the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunescope.operators.tunes import live_ip_tunes
from tunescope.workspace import new_run_dir

EARTH_KM, NEIGHBOURS = 6371.0, 20
#: Sides of the cubes that places are sorted into, in radii of the earth: from 24 m up to the whole earth.
SIDES = [2.0**e for e in range(-18, 3, 2)]


def _kilometres(a: str, b: str) -> Column:
    """Distance on the sphere between ``latitude`` and ``longitude`` of two structs."""
    north, east = (F.radians(F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) / 2 for c in ("latitude", "longitude"))
    level = F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude"))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), F.sin(north) ** 2 + level * F.sin(east) ** 2)))


def _cubes(place: str, side: float) -> list[Column]:
    """The cube that a place of the unit sphere lies in."""
    north, east = F.radians(f"{place}.latitude"), F.radians(f"{place}.longitude")
    return [F.floor(v / side) for v in (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north))]


def nearest(places: DataFrame, known: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest rows of ``known`` to each of ``places``, exactly; ties go to the smallest ``id``.

    Both have a struct ``place`` of ``latitude`` and ``longitude``; ``known`` also has ``id`` and ``value``.
    Returns ``place`` and ``near``, an ascending list of ``km``, ``id`` and ``value``.

    The search goes from small cubes to large ones. A place looks at its own cube and those around it,
    which hold all that lies within a cube's side; once enough rows are that near, it is done. So a
    place that is still open has few rows around it, and few open places share a crowded cube.
    Places have 27 cubes each, so they are shuffled and never sent whole to every task.
    """
    spark, path = places.sparkSession, new_run_dir(places.sparkSession, "nearest")
    # more rows at one place are never needed
    first = Window.partitionBy("place").orderBy("id")
    known.withColumn("k", F.row_number().over(first)).where(F.col("k") <= count).drop("k").write.parquet(f"{path}/known")
    places.select("place").distinct().write.parquet(f"{path}/open0")
    known, left = spark.read.parquet(f"{path}/known"), spark.read.parquet(f"{path}/open0")
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    done = []
    for n, side in enumerate(SIDES, 1):
        asked = left.select("place", *[c.alias(k) for c, k in zip(_cubes("place", side), "xyz")])
        for k in "xyz":
            asked = asked.withColumn("step", F.explode(around)).withColumn(k, F.col(k) + F.col("step")).drop("step")
        there = known.select(F.col("place").alias("other"), "id", "value", *[c.alias(k) for c, k in zip(_cubes("place", side), "xyz")])
        km = _kilometres("place", "other")
        # the straight line is a little shortened, so that rounding can't hide a row in a cube further off
        within = 2 * F.sin(F.col("km") / (2 * EARTH_KM)) <= 0.999 * side
        pairs = asked.hint("merge").join(there, ["x", "y", "z"]).select("place", km.alias("km"), "id", "value").where(within)
        ranked = pairs.withColumn("k", F.row_number().over(Window.partitionBy("place").orderBy("km", "id"))).where(F.col("k") <= count)
        near = ranked.groupBy("place").agg(F.array_sort(F.collect_list(F.struct("km", "id", "value"))).alias("near"))
        if side < SIDES[-1]:
            near = near.where(F.size("near") == count)
        near.write.parquet(f"{path}/near{n}")
        done.append(f"{path}/near{n}")
        left.join(spark.read.parquet(done[-1]), "place", "left_anti").write.parquet(f"{path}/open{n}")
        left = spark.read.parquet(f"{path}/open{n}")
        if left.isEmpty():
            break
    return spark.read.parquet(*done)


def home_or_area_faults(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Accounts with failed tunes beside the failure rate of the accounts around them.

    A high rate in an area that is well points to the home; high rates all around point to the area.
    ``profiles`` has one row for each receiver. An account lies where its smallest receiver id does;
    accounts without events or a valid position are left out, also as neighbours.
    """
    sent = live_ip_tunes(events).where("header.uuid is not null and device.receiverId is not null").groupBy(
        F.col("device.receiverId").alias("RECEIVER_ID"), F.col("header.uuid").alias("uuid")
    ).agg(F.max(F.coalesce(F.col("tuneStatus").isin("FAILURE", "TIMEOUT"), F.lit(False))).alias("failed"))
    counts = sent.join(profiles.select("RECEIVER_ID", "ACCOUNT_NUMBER"), "RECEIVER_ID").groupBy("ACCOUNT_NUMBER", "uuid").agg(
        F.max("failed").alias("failed")
    ).groupBy("ACCOUNT_NUMBER").agg(F.count(F.lit(1)).alias("n_events"), F.count_if("failed").alias("n_failed"))
    places = profiles.groupBy("ACCOUNT_NUMBER").agg(F.min_by(F.struct("latitude", "longitude"), "RECEIVER_ID").alias("place"))
    path = new_run_dir(profiles.sparkSession, "account_places")
    counts.join(places, "ACCOUNT_NUMBER").where(
        "place.latitude between -90 and 90 and place.longitude between -180 and 180"
    ).withColumn("failure_rate", F.col("n_failed") / F.col("n_events")).write.parquet(path)
    accounts = profiles.sparkSession.read.parquet(path)
    faulty = accounts.where("n_failed > 0")
    known = accounts.select("place", F.col("ACCOUNT_NUMBER").alias("id"), F.col("failure_rate").alias("value"))
    # one more than needed, as an account is among the nearest to its own place
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("ACCOUNT_NUMBER")), 1, NEIGHBOURS)
    found = faulty.join(nearest(faulty, known, NEIGHBOURS + 1), "place").withColumn("others", others)
    total = F.aggregate("others", F.lit(0.0), lambda a, n: a + n["value"])
    return found.select(
        "ACCOUNT_NUMBER", "n_events", "n_failed", "failure_rate", F.try_divide(total, F.size("others")).alias("neighbour_rate"),
        F.array_max(F.col("others.km")).alias("radius_km"),
    )
