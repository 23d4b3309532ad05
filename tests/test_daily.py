"""The daily run, its joined telemetry, and what the model makes of a day."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunescope.operators.tunes import live_ip_tunes
from tunescope.plans import daily, model_jobs, report_jobs, tune_jobs
from tunescope.sources import extracts
from tunescope.workspace import new_run_dir

DAY = "2026-12-01"


def test_daily_run_reports_its_stages_and_replaces_the_day(spark, sf0001):
    root = new_run_dir(spark, "test_daily_run")
    got = {r["stage"]: r["n"] for r in daily.daily_run(spark, sf0001, DAY, root).collect()}
    events = tune_jobs.tune_events_for_day(spark, sf0001, DAY)
    assert got == {
        "events_read": events.count(), "live_tunes": live_ip_tunes(events).count(),
        "profiles_loaded": extracts.load_profiles(spark, sf0001).count(),
        "enriched": daily.daily_live_tune_export(spark, sf0001, DAY).count(),
        "telemetry_loaded": extracts.load_telemetry(spark, sf0001, DAY).count(),
        "combined": daily.daily_telemetry_combine(spark, sf0001, DAY).count(),
    }
    assert {r["stage"]: r["n"] for r in daily.daily_run(spark, sf0001, DAY, root).collect()} == got
    for table, stage in (("enriched", "enriched"), ("combined", "combined")):
        assert spark.read.parquet(f"{root}/{table}").count() == got[stage]


def test_combined_rows_pair_tunes_with_telemetry(spark, sf0001):
    got = daily.daily_telemetry_combine(spark, sf0001, DAY)
    enriched, telemetry = daily.day_enriched(spark, sf0001, DAY), extracts.load_telemetry(spark, sf0001, DAY)
    tunes = {r["receiverId"]: r["count"] for r in enriched.groupBy("receiverId").count().collect()}
    starts = {r["receiverId"]: r["count"] for r in telemetry.groupBy("receiverId").count().collect()}
    pairs = {r["receiverId"]: r["count"] for r in got.groupBy("receiverId").count().collect()}
    assert pairs == {r: tunes[r] * starts[r] for r in tunes.keys() & starts.keys()} != {}
    assert len(got.columns) == len(set(got.columns)) == len(enriched.columns) + len(telemetry.columns) - 1


def test_enriched_export_reads_back_with_types(spark, sf0001):
    got, rows = daily.enriched_csv_reread(spark, sf0001, DAY), daily.day_enriched(spark, sf0001, DAY)
    assert got.columns == rows.columns and got.count() == rows.count()
    kinds = dict(got.dtypes)
    assert kinds["latency"] in ("int", "bigint") and kinds["Total_Payment"] == "double" and kinds["City"] == "string"
    total = lambda d: d.agg(F.sum("latency"), F.count("latency")).first()
    assert tuple(total(got)) == tuple(total(rows))


def test_scores_and_coefficients_agree(spark, sf0001):
    scored = model_jobs.holdout_scores(spark, sf0001, DAY).collect()
    assert scored and all(r["side"] == "test" for r in scored)
    weights = {(r["feature"], r["value"]): r["coefficient"] for r in model_jobs.model_coefficients(spark, sf0001, DAY).collect()}
    names = {f for f, _ in weights}
    for r in scored:
        terms = [weights.get((f, r[f]), 0.0) if (f, None) not in weights else weights[f, None] * float(r[f])
                 for f in names - {"intercept"}]
        margin = sum(terms) + weights["intercept", None]
        assert r["raw_score"][1] == pytest.approx(margin, rel=1e-6, abs=1e-6)
        assert r["probability"][1] == pytest.approx(1 / (1 + np.exp(-margin)), abs=1e-6)
        assert r["prediction"] == (r["probability"][1] > 0.5)


def test_startup_quantiles_have_small_rank_errors(spark, sf001):
    values: dict = {}
    for r in extracts.load_telemetry(spark, sf001).where("not isnan(TotalStartupTime)").select("StbType", "TotalStartupTime").collect():
        values.setdefault(r[0], []).append(r[1])
    got = report_jobs.telemetry_startup_quantiles(spark, sf001).collect()
    assert {r["StbType"]: r["n"] for r in got} == {k: len(v) for k, v in values.items()}
    for r in got:
        ordered = sorted(values[r["StbType"]])
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            low, high = np.searchsorted(ordered, value), np.searchsorted(ordered, value, "right")
            assert value in ordered and low - 1 <= (share + 0.01) * len(ordered) and high + 1 >= (share - 0.01) * len(ordered)
