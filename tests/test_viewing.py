"""Viewing jobs on small made-up rows: matching, audience, restatement, segments, failures and releases."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunescope.operators import audience, campaign, drivers, playback, release, restatement, segments
from tunescope.plans import model, model_jobs, report_jobs
from tunescope.sources.events import read_tune_events
from tunescope.workspace import new_run_dir

START = dt.datetime(2026, 12, 1, 6, 0)
EVENT = (
    "header struct<uuid string, timestamp timestamp, hostname string>, "
    "device struct<receiverId string, macAddress string, deviceType string, partner string, ipAddress string, firmwareVersion string>, "
    "asset struct<rawUrl string, companyName string>, deliveryMedium string, assetClass string, tuneStatus string, "
    "statusMessage string, latency long, received_at timestamp"
)


def event(uuid, receiver, at, company="N1", status="SUCCESS", medium="IP", arrived=None, device="BX", url="http://host/a"):
    at = START + dt.timedelta(seconds=at) if at is not None else None
    return ((uuid, at, "h"), (receiver, None, device, None, None, "1"), (url, company), medium, "LINEAR_TV", status, None, 5,
            arrived or at or START)


def events_of(spark, rows):
    return spark.createDataFrame(rows, EVENT).repartition(3)


@pytest.mark.parametrize("slot", [7, 3600])
def test_latest_row_up_to_a_time(spark, slot):
    rng = random.Random(1)  # one busy key, whose slots are shorter than most gaps, and quiet ones
    time = lambda: START + dt.timedelta(seconds=rng.randrange(900))
    left = [(i, rng.choice("aaab"), time()) for i in range(300)] + [(900, None, START), (901, "a", None), (902, "z", START)]
    right = {(rng.choice("aaac"), time()) for _ in range(60)} | {(None, START)}
    found = {(k, t): n for n, (k, t) in enumerate(sorted(right, key=str))}
    got = playback.join_latest(
        spark.createDataFrame(left, "n int, key string, t timestamp"),
        spark.createDataFrame([(k, t, n) for (k, t), n in found.items()], "key string, t timestamp, found int"), "key", "t", "found", slot,
    )
    want = []
    for n, key, t in left:
        before = [u for k, u in right if k == key and key is not None and t is not None and u <= t]
        want.append((n, found[key, max(before)] if before else None))
    assert sorted((r["n"], r["found"]) for r in got.collect()) == sorted(want)


def test_playbacks_keep_their_rows_and_break_ties(spark):
    tunes = [event("u2", "r", 0, "A"), event("u1", "r", 0, None), event("u1", "r", 0, "B"), event("u0", "r", 1, medium="QAM")]
    texts = ["2026-12-01T06:00:00.500Z", "2026-12-01T06:00:00.500Z", "1796104800000", "2026-12-01 06:00:01", "2026-13-01T06:00:00.500Z",
             "2026-12-01T05:59:59.999Z", "", None]
    telemetry = spark.createDataFrame([("r", t, 1.0, 1) for t in texts], "receiverId string, Time string, TotalStartupTime double, tuneSuccess int")
    got = playback.match_playbacks(telemetry, events_of(spark, tunes * 2)).collect()
    assert len(got) == len(texts)
    assert sorted((r["start_time"] is None, r["companyName"] or "") for r in got) == sorted(
        [(False, "B")] * 3 + [(True, "")] * 4 + [(False, "")]
    )


@pytest.mark.parametrize("slot", [audience.SLOT, 50_000_000])
def test_peak_overlap(spark, monkeypatch, slot):
    monkeypatch.setattr(audience, "SLOT", slot)
    rng = random.Random(2)
    spells = [(rng.choice("ab"), s := rng.randrange(10**9), s + rng.randrange(1, 3 * 10**8)) for _ in range(200)]
    spells += [("c", 5, 9), ("c", 9, 12)]  # one ends as the other starts
    got = dict(map(tuple, audience.peak_overlap(spark.createDataFrame(spells, "key string, start long, stop long"), ["key"]).collect()))
    assert got == {k: max(sum(a <= t < b for q, a, b in spells if q == k) for q, t, _ in spells if q == k) for k in "abc"}


def test_spells_end_at_the_next_event_or_after_four_hours(spark):
    rows = [event("a", "r", 0), event("a", "r", 0), event("b", "r", 3 * 3600, status="FAILURE"), event("c", "r", 4 * 3600, "N2"),
            event("d", "r", 30 * 3600), event("e", "test", 0), event("f", None, 0)]
    listed = spark.createDataFrame([("test",), ("test",)], "RECEIVER_ID string")
    got = audience.viewing_spells(events_of(spark, rows), listed).collect()
    assert sorted((r["companyName"], (r["stop"] - r["start"]) / 3.6e9) for r in got) == [("N1", 3.0), ("N1", 4.0), ("N2", 4.0)]


def _files(folder: str) -> dict[str, float]:
    return {p: os.stat(p).st_mtime_ns for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet") for p in [f"{d}/{n}"]}


def test_restating_touches_only_changed_days(spark):
    folder, day = new_run_dir(spark, "test_restatement"), 86_400
    first = [event(f"u{i}", "r", i * day // 2, c, arrived=START) for i, c in enumerate(["A", "A", None, "B"])]
    restatement.restate_day(spark, folder, events_of(spark, first * 2), "2026-12-01")
    before = _files(folder.removeprefix("file://"))
    assert restatement.restate_day(spark, folder, events_of(spark, first), "2026-12-01") == []
    assert _files(folder.removeprefix("file://")) == before
    late = [event("u1", "r", day // 2, "A"), event("new", "r", day // 2, "A")]  # a redelivery and a late event
    assert restatement.restate_day(spark, folder, events_of(spark, late), "2026-12-02") == [dt.date(2026, 12, 1)]
    after = _files(folder.removeprefix("file://"))
    kept = {p: t for p, t in before.items() if "event_day=2026-12-01" not in p}
    assert kept and kept.items() <= after.items()
    rows = sorted(map(tuple, restatement.published_totals(spark, folder).collect()), key=str)
    one, two = dt.date(2026, 12, 1), dt.date(2026, 12, 2)
    assert rows == sorted([(one, "A", one, 2, 2), (one, "A", two, 1, 3), (two, None, one, 1, 1), (two, "B", one, 1, 1)], key=str)


def test_segments_are_tight_and_equal_tastes_stay_together(spark, sf001):
    events = read_tune_events(spark, sf001)
    segment = {r["receiverId"]: r["segment"] for r in segments.viewer_segments(events).collect()}
    rows = segments.receiver_tastes(events).collect()
    tastes = np.array([r["taste"].toArray() for r in rows])
    own = np.array([segment[r["receiverId"]] for r in rows])
    assert len(segment) == len(rows) and set(own) <= set(range(8)) and np.allclose(tastes.sum(axis=1), 1)
    numbers = np.unique(own)
    centres = np.stack([tastes[own == s].mean(axis=0) for s in numbers])
    apart = np.linalg.norm(tastes[:, None] - centres, axis=2)
    mine = apart[np.arange(len(own)), np.searchsorted(numbers, own)]
    assert (mine <= 1.01 * apart.min(axis=1) + 1e-12).mean() >= 0.98
    assert (mine**2).sum() <= 0.7 * ((tastes - tastes.mean(axis=0)) ** 2).sum()
    by_taste: dict[bytes, set] = {}
    for taste, s in zip(tastes, own):
        by_taste.setdefault(taste.tobytes(), set()).add(s)
    assert all(len(s) == 1 for s in by_taste.values())
    assert segments.viewer_segments(events.limit(0)).collect() == []


def test_failure_groups_count_events_once_and_reach_the_limit(spark):
    # 30 of 100 events of device X fail and 10 of 100 others, so the lift is exactly 1.5
    rows = [event(f"x{i}", "r", i, status="TIMEOUT" if i < 30 else "SUCCESS", device="X") for i in range(100)]
    rows += [event(f"y{i}", "r", i, status="FAILURE" if i < 10 else None, device="Y", company=None, url="none") for i in range(100)]
    rows += [event("x1", "r", 5, status="SUCCESS", device="X"), event(None, "r", 5, status="FAILURE", device="Y")]
    found = {tuple(r)[:4]: tuple(r)[4:] for r in drivers.failure_drivers(events_of(spark, rows * 2)).collect()}
    assert found["deviceType", "X", None, None] == (100, 30, 1.5) == found["companyName", "N1", "streamHost", "host"]
    assert not any("Y" in k for k in found)
    moved = rows + [event("x1", "r", 5, "N9", device="X")]  # an event with two networks is still one of device X
    found = {tuple(r)[:4]: tuple(r)[4:] for r in drivers.failure_drivers(events_of(spark, moved)).collect()}
    assert found["deviceType", "X", None, None] == (100, 30, 1.5)
    assert drivers.failure_drivers(events_of(spark, [r for r in rows if r[5] == "SUCCESS"])).collect() == []


def test_released_groups_hide_households(spark):
    place = [("TX", "Big", 12), ("TX", "Small", 6), ("TX", "Tiny", 5), ("CA", "Far", 9), ("NV", "Dry", 2)]
    lines = [(s, c, "SFU", f"{c}{i}", f"r{c}{i}") for s, c, n in place for i in range(n)] + [("TX", "Big", "MDU", "alone", "r")]
    profiles = spark.createDataFrame(lines * 2, "STATE string, City string, Dwell_type string, ACCOUNT_NUMBER string, RECEIVER_ID string")
    tunes = events_of(spark, [event("u1", "rBig1", 0), event("u1", "rBig1", 0), event("u2", "rTiny1", 0), event(None, "rFar1", 0)])
    got = {tuple(r) for r in release.household_viewing(profiles, tunes).collect()}
    assert got == {("city", "TX", "Big", "SFU", 12, 12, 1), ("state", "TX", None, "SFU", 11, 11, 1), ("all", None, None, "SFU", 11, 11, 0)}


def test_release_has_no_small_groups_or_ids(spark, odd):
    got = report_jobs.household_viewing_release(spark, odd)
    assert got.columns == ["level", "STATE", "City", "Dwell_type", "n_accounts", "n_receivers", "n_events"]
    assert got.count() and got.where("n_accounts < 10").count() == 0


def test_suspects_come_from_the_saved_model(spark, sf001):
    path = new_run_dir(spark, "test_model")
    got = {r["receiverId"]: r for r in model_jobs.suspected_test_receivers(spark, sf001, path=path).collect()}
    rows = model.usable_rows(model.model_input(model_jobs.day_enriched(spark, sf001, "2026-12-02"), keep=("receiverId",)))
    again = model_jobs.PipelineModel.load(path).transform(model._numeric_as_double(rows))
    for r in again.select("receiverId", F.get(model.vector_to_array("probability"), F.lit(1)).alias("p")).groupBy("receiverId").agg(
        F.avg("p").alias("p"), F.count("p").alias("n")
    ).collect():
        assert got[r["receiverId"]]["n_rows"] == r["n"] and got[r["receiverId"]]["p_test"] == pytest.approx(r["p"])
    sides = [[r["p_test"] for r in got.values() if r["listed"] == listed] for listed in (True, False)]
    assert min(map(len, sides)) > 0 and np.mean(sides[0]) > np.mean(sides[1])
    assert all(r["suspected"] == (not r["listed"] and r["p_test"] > 0.5) for r in got.values())


def test_strength_of_constant_features(spark, sf0001):
    rows = model_jobs.model_input_rows(spark, sf0001).withColumn("latency", F.lit(3).cast("long")).withColumn("STATE", F.lit("TX"))
    got = {r["feature"]: r["strength"] for r in model.feature_strength(rows).collect()}
    assert len(got) == 13 and got["latency"] is None and got["STATE"] == pytest.approx(0, abs=1e-12) and got["deviceType"] > 0
    same = {r["strength"] for r in model.feature_strength(rows.withColumn("label", F.lit(1.0))).collect()}
    assert same == {None}
    assert {tuple(r)[1:] for r in model.feature_strength(rows.limit(0)).collect()} == {(0, None)}


def test_feature_table_replaces_only_its_day(spark, sf0001):
    folder = new_run_dir(spark, "test_features")
    first = model_jobs.receiver_feature_table(spark, sf0001, "2026-12-01", folder)
    n = first.count()
    assert n == first.select("receiverId").distinct().count() > 0
    other = model_jobs.receiver_feature_table(spark, sf0001, "2026-12-02", folder).count()
    model_jobs.receiver_feature_table(spark, sf0001, "2026-12-01", folder)
    assert spark.read.parquet(folder).count() == n + other


def test_campaign_takes_the_best_slot_each_time(spark):
    rng = random.Random(3)
    rows = [event(f"u{i}", f"r{rng.randrange(60)}", 3600 * rng.randrange(5), rng.choice("AB")) for i in range(150)]
    rows += [event("x", "test", 0, "B"), event("y", "r1", 0, None), event("z", None, 0), event("w", "r0", 0, "C", status="TIMEOUT")]
    reach: dict[tuple, set] = {}
    for (_, at, _), (receiver, *_), (_, company), _, _, status, *_ in rows:
        if receiver not in (None, "test") and company and status == "SUCCESS":
            reach.setdefault((at.hour, company), set()).add(receiver)
    want, seen = [], set()
    while len(want) < 10 and (best := min(reach, key=lambda s: (-len(reach[s] - seen), s))) and reach[best] - seen:
        new = len(reach[best] - seen)
        seen |= reach[best]
        want.append((len(want) + 1, *best, len(reach[best]), new, len(seen)))
    listed = spark.createDataFrame([("test",)], "RECEIVER_ID string")
    assert [tuple(r) for r in campaign.campaign_reach_plan(events_of(spark, rows * 2), listed).orderBy("step").collect()] == want
    assert campaign.campaign_reach_plan(events_of(spark, rows[-4:]), listed).collect() == []
