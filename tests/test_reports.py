"""Reports without reference SQL, checked against brute force or tolerances."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunescope.plans import report_jobs, tune_jobs
from tunescope.sources import extracts


def test_households_match_union_find(spark, odd):
    got = {r.ACCOUNT_NUMBER: (r.component, r.n_accounts) for r in report_jobs.household_components(spark, odd).collect()}
    rows = extracts.load_device_accounts(spark, odd).select("ACCOUNT_NUMBER", "RECEIVER_ID").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_receiver = {}
    for r in rows:
        find(r.ACCOUNT_NUMBER)
        by_receiver.setdefault(r.RECEIVER_ID, []).append(r.ACCOUNT_NUMBER)
    for accts in by_receiver.values():
        for other in accts[1:]:
            ra, rb = find(accts[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for a in parent:
        members.setdefault(find(a), []).append(a)
    want = {a: (min(ms), len(ms)) for ms in members.values() for a in ms}
    assert got == want


def test_households_chain(spark):
    # Made-up device map: a chain A-B-C through receivers R1, R2, and a loner D.
    rows = [("A", "s", "p", "R1"), ("B", "s", "p", "R1"), ("B", "s", "p", "R2"), ("C", "s", "p", "R2"), ("D", "s", "p", "R9")]
    df = spark.createDataFrame(rows, "ACCOUNT_NUMBER string, SERVICE_ACCOUNT_ID string, PHYSICAL_DEVICE_ID string, RECEIVER_ID string")
    from tunescope.operators.households import household_components

    got = {r.ACCOUNT_NUMBER: (r.component, r.n_accounts) for r in household_components(df).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1)}


def test_approx_active_receivers_within_tolerance(spark, sf001):
    exact = {r.day: r for r in report_jobs.daily_active_receivers(spark, sf001).collect()}
    for r in report_jobs.approx_daily_active_receivers(spark, sf001).collect():
        e = exact[r.day]
        assert abs(r.n_receivers - e.n_receivers) <= 0.05 * e.n_receivers
        assert abs(r.n_live_receivers - e.n_live_receivers) <= 0.05 * max(e.n_live_receivers, 1)


def test_latency_quantiles_rank_error(spark, sf001):
    from tunescope.sources.events import read_tune_events

    ev = read_tune_events(spark, sf001).where(
        "deliveryMedium = 'IP' AND assetClass = 'LINEAR_TV' AND latency >= 0")
    values = {}
    for r in ev.select(F.col("device.deviceType").alias("t"), "latency").collect():
        values.setdefault(r.t, []).append(r.latency)
    for r in report_jobs.latency_quantiles_by_device_type(spark, sf001).collect():
        v = sorted(values[r.deviceType])
        n = len(v)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = v[max(0, int((q - 0.01) * n) - 1)]
            hi = v[min(n - 1, int((q + 0.01) * n))]
            assert lo <= got <= hi


def test_heavy_hitters_thresholds(spark, sf001):
    from tunescope.sources.events import read_tune_events

    live = read_tune_events(spark, sf001).where(
        "deliveryMedium = 'IP' AND assetClass = 'LINEAR_TV' AND asset.companyName IS NOT NULL")
    counts = {r.c: r.n for r in live.groupBy(F.col("asset.companyName").alias("c")).agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    got = {r.companyName: r.n_est for r in report_jobs.channel_heavy_hitters(spark, sf001).collect()}
    for name, n in counts.items():
        if n >= 0.05 * total:
            assert name in got
        if n < 0.04 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.005 * total


def test_enrichment_plan_has_no_python_or_cartesian(spark, sf001):
    plan = tune_jobs.enriched_tunes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Cartesian" not in plan
    df = tune_jobs.live_ip_tunes(spark, sf001)
    scan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "EqualTo(deliveryMedium,IP)" in scan and "EqualTo(assetClass,LINEAR_TV)" in scan
