"""Erasure of closed accounts from stored tables, on made-up customers."""

from __future__ import annotations

import os

from tunescope.plans import table_jobs
from tunescope.workspace import new_run_dir

TABLES = {
    "attribute_lines": {"a.csv": ["A1" + ",x" * 14 + ",CLOSED", "a2" + ",x" * 14 + ",CLOSED", "A2" + ",x" * 15, "A3,CLOSED"]},
    "device_account_lines": {"d=1.txt": ["A1|s|p|R1", "A1|s|p|R2"], "d2.txt": ["A2|s|p|R2", "|s|p|R9", "A2|s|p|R3"]},
    "profile_lines": {"p.csv": ["A1, r4 ,x", "A2,R2,x"]},
    "account_lines": {"c.txt": ["A1|Ann|B|C", "A2|Bob|B|C"]},
    "exclusion_lines": {"e.csv": ['"R1"', "R2", "R9", ""]},
    "telemetry_lines": {"stb/1": ["x,R1,y", "R4"], "stb/2": ["x,R2,y"]},
}


def files(folder):
    return {os.path.join(at, n) for at, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def test_only_closed_customers_go(spark):
    root = new_run_dir(spark, "test_erasure")
    for table, parts in TABLES.items():
        rows = [(name, i, line) for name, lines in parts.items() for i, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{root}/in/{table}.parquet")
    events = [("r1 ", "2026-12-01 10:00:00"), ("R2", "2026-12-01 10:00:00"), (None, "2026-12-02 10:00:00"), ("R4", "2026-12-03 10:00:00")]
    spark.createDataFrame(events, "r string, t string").selectExpr(
        "named_struct('receiverId', r) device", "CAST(t AS timestamp) received_at"
    ).write.parquet(f"{root}/in/tune_events.parquet")

    got = {(r["source"], r["part"]): (r["n_rows"], r["n_erased"]) for r in table_jobs.closed_account_erasure(spark, f"{root}/in", f"{root}/kept").collect()}
    assert got == {
        ("attribute_lines", "a.csv"): (4, 1), ("device_account_lines", "d=1.txt"): (2, 2), ("device_account_lines", "d2.txt"): (3, 0),
        ("profile_lines", "p.csv"): (2, 1), ("account_lines", "c.txt"): (2, 1), ("exclusion_lines", "e.csv"): (4, 1),
        ("telemetry_lines", "stb/1"): (2, 2), ("telemetry_lines", "stb/2"): (1, 0),
        ("tune_events", "2026-12-01"): (2, 1), ("tune_events", "2026-12-02"): (1, 0), ("tune_events", "2026-12-03"): (1, 1),
    }
    for table in TABLES:
        left = {r["line"] for r in spark.read.parquet(f"{root}/kept/{table}").collect()}
        assert left == {line for lines in TABLES[table].values() for line in lines if not {"A1", "R1", "R4"} & {
            f.strip().strip('"').upper() for f in line.replace("|", ",").split(",")}}
    assert {r["device"]["receiverId"] for r in spark.read.parquet(f"{root}/kept/tune_events").collect()} == {"R2", None}

    before = files(f"{root}/kept")
    again = table_jobs.closed_account_erasure(spark, f"{root}/in", f"{root}/kept").collect()
    assert sum(r["n_erased"] for r in again) == 0 and files(f"{root}/kept") == before
