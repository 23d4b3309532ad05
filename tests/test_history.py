"""Periods of receivers' attributes on made-up rows that arrive out of order."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tunescope.operators import history
from tunescope.operators.registry import DEVICE_ATTRIBUTES
from tunescope.workspace import new_run_dir

START = dt.datetime(2026, 12, 1)
EVENT = f"header struct<timestamp timestamp>, device struct<receiverId string, {', '.join(c + ' string' for c in DEVICE_ATTRIBUTES)}>"


def periods(rows):
    """Periods worked out one time after the other."""
    found = []
    for receiver in {r for r, t, _ in rows if r and t}:
        held, mine = None, [(t, v) for r, t, v in rows if r == receiver and t]
        for time in sorted({t for t, _ in mine}):
            told = [min((v[i] for t, v in mine if t == time and v[i] is not None), default=None) for i in range(5)]
            now = tuple(new if new is not None else old for new, old in zip(told, held or [None] * 5))
            if now != held:
                if held is not None:
                    found[-1][2] = time
                found.append([receiver, time, None, *now])
            held = now
    return sorted(map(tuple, found), key=repr)


def files(folder):
    return {os.path.join(at, n) for at, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


@pytest.mark.parametrize("slot", [3600, 40_000])
def test_late_records_split_move_and_join_periods(spark, slot):
    rng, folder, rows = random.Random(slot), new_run_dir(spark, "test_history"), []
    hours = lambda a, b: START + dt.timedelta(hours=rng.randrange(a, b))
    for first, last in ((24, 72), (60, 96), (0, 96)):  # the third day brings records from before all others
        new = [(rng.choice(["busy"] * 4 + ["a", "b"]), hours(first, last), (rng.choice(["x", "x", "y", None]), None, "p", rng.choice("mn"), None))
               for _ in range(40)] + [(None, START, ("x",) * 5), ("a", None, ("x",) * 5)]
        rows += new
        arrived = spark.createDataFrame([((t,), (r, *v)) for r, t, v in new], EVENT)
        assert history.merge_history_day(spark, folder, arrived, slot)
        got = sorted(map(tuple, history.dated_periods(spark, folder, slot).collect()), key=repr)
        assert got == periods(rows)
        before = files(folder)
        assert history.merge_history_day(spark, folder, arrived.repartition(3), slot) == [] and files(folder) == before


def test_a_day_can_lose_all_its_periods(spark):
    folder, values = new_run_dir(spark, "test_history"), ("x", "box", "p", "1", "2")
    row = lambda day: ((START + dt.timedelta(days=day),), ("r", *values))
    for day in (3, 1, 0):
        history.merge_history_day(spark, folder, spark.createDataFrame([row(day)], EVENT))
    assert [tuple(r) for r in history.dated_periods(spark, folder).collect()] == [("r", START, None, *values)]
