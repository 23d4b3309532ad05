"""Households by day and service quality, against plain Python over the loaded rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tunescope.plans import extract_jobs, report_jobs
from tunescope.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, spark, sf0001, odd):
    folder = odd if request.param == "odd" else sf0001
    links = {(r.ACCOUNT_NUMBER, r.RECEIVER_ID) for r in extract_jobs.load_device_accounts(spark, folder).collect()}
    events = read_table(spark, folder, "tune_events").selectExpr(
        "device.receiverId r", "header.uuid u", "header.timestamp ts", "tuneStatus s", "to_date(received_at) day").collect()
    return folder, {(a, r) for a, r in links if r is not None}, events


def test_households_by_day(spark, loaded):
    folder, links, events = loaded
    want = set()
    for day in {e.day for e in events if e.day}:
        seen = {e.r for e in events if e.day == day}
        pairs = [(a, r) for a, r in links if r in seen and a is not None]
        label = {a: a for a, _ in pairs}
        changed = True
        while changed:
            least = {}
            for a, r in pairs:
                least[r] = min(least.get(r, label[a]), label[a])
            new = {a: min(least[r] for b, r in pairs if b == a) for a in label}
            changed, label = new != label, new
        want |= {(day, a, c, list(label.values()).count(c)) for a, c in label.items()}
    got = [tuple(r) for r in report_jobs.household_components_by_day(spark, folder).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_account_service_quality(spark, loaded):
    folder, links, events = loaded
    sent, owned = defaultdict(list), defaultdict(set)
    for e in events:
        sent[e.r].append(e)
    for a, r in links:
        owned[a].add(r)
    want = set()
    for row in {tuple(r) for r in extract_jobs.load_accounts(spark, folder).collect()}:
        mine = owned[row[0]] if row[0] is not None else set()
        tunes = [e for r in mine for e in sent.get(r, []) if e.u is not None]
        bad = [e for e in tunes if e.s in ("FAILURE", "TIMEOUT")]
        want.add((*row, len(mine), sum(r not in sent for r in mine), len({e.u for e in tunes}), len({e.u for e in bad}),
                  max((e.ts for e in bad if e.ts), default=None)))
    got = [tuple(r) for r in report_jobs.account_service_quality(spark, folder).collect()]
    assert len(got) == len(want) > 0 and set(got) == want
