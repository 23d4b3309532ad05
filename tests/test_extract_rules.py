"""Split, header, guard and parse rules on small made-up lines, including odd ones.

Every line in this module is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tunescope.functions.fields import split_fields
from tunescope.operators import extract_quality
from tunescope.sources import extracts


def fields_of(spark, lines, sep):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return [r.f for r in df.select(split_fields("line", sep).alias("f")).collect()]


def test_split_rule(spark):
    got = fields_of(spark, ['a|"b|c"||', "a|b|c|", 'a|b|c|""', "a||c|d", "", "|||", 'O"Neil|x'], "|")
    assert got == [
        ["a", "b", "c"],
        ["a", "b", "c"],
        ["a", "b", "c", ""],
        ["a", "", "c", "d"],
        [""],
        [],
        ["ONeil", "x"],
    ]


def test_comma_split_keeps_quoted_commas_apart(spark):
    assert fields_of(spark, ['1,"Lakeview, North",x', ",,"], ",") == [["1", "Lakeview", " North", "x"], []]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_headers_removed_by_value_everywhere(spark):
    # Made-up device-map lines: a header repeated in a second file and mid-file.
    rows = [
        ("b.txt", 1, "H|E|A|D"), ("b.txt", 2, "1|s|p|R1"), ("b.txt", 3, "H|E|A|D"),
        ("a.txt", 1, "H|E|A|D"), ("a.txt", 2, "2|s|p|R2"), ("a.txt", 3, "3|s|p|"),
        ("a.txt", 4, "4|s||R4|extra"),
    ]
    c = extracts.classify_lines(lines_df(spark, rows), extracts.DEVICE_ACCOUNTS)
    status = {(r.file_name, r.line_no): r.status for r in c.collect()}
    assert status[("b.txt", 1)] == "header" and status[("b.txt", 3)] == "header"
    assert status[("a.txt", 3)] == "guarded"
    loaded = extracts.loaded_rows(c, extracts.DEVICE_ACCOUNTS).collect()
    assert sorted(r.RECEIVER_ID for r in loaded) == ["R1", "R2", "R4"]
    assert [r.PHYSICAL_DEVICE_ID for r in loaded if r.RECEIVER_ID == "R4"] == [""]


def test_accounts_keep_header_and_quarantine_short_lines(spark):
    # Made-up account lines: a header, stray quotes and padding, and a short line.
    rows = [("acc.txt", 1, "ACCOUNT_NUMBER|FIRST_NAME|LAST_NAME|PARTNER"),
            ("acc.txt", 2, '"0001"|Ka"ren| Lee |p'), ("acc.txt", 3, "0002|Only|Three")]
    c = extracts.classify_lines(lines_df(spark, rows), extracts.ACCOUNTS)
    got = {r.line_no: (r.status, r.bad_column) for r in c.collect()}
    assert got == {1: ("loaded", None), 2: ("loaded", None), 3: ("quarantined", "PARTNER")}
    row = extracts.loaded_rows(c, extracts.ACCOUNTS).where(F.col("FIRST_NAME") == "Karen").first()
    assert row.ACCOUNT_NUMBER == "0001" and row.LAST_NAME == " Lee "


def test_profile_numbers_and_guard(spark):
    # Made-up profile lines covering leading zeros, NaN, exponents and bad numbers.
    header = ",".join(c for c, _ in extracts.PROFILES.layout)
    good = "A1,R1,01234, 7 ,CA,Town,1,ACTIVE,G1,NaN,2020-01-01,1.5,-2e3,Y,SFU,2,0,1"
    empty_zip4 = "A2,R2,01234,,CA,Town,1,ACTIVE,G1,1.0,x,1,1,Y,SFU,2,0,0"
    decimal_int = "A3,R3,7.0,1,CA,Town,1,ACTIVE,G1,1.0,x,1,1,Y,SFU,2,0,0"
    seventeen = "A4,R4,1,1,CA,Town,1,ACTIVE,G1,1.0,x,1,1,Y,SFU,2,0"
    short = "A5,R5,1"
    overflow = "A6,R6,2147483648,1,CA,Town,1,ACTIVE,G1,1.0,x,1,1,Y,SFU,2,0,0"
    rows = [("p.csv", i + 1, x) for i, x in enumerate([header, good, empty_zip4, decimal_int, seventeen, short, overflow])]
    c = {r.line_no: r for r in extracts.classify_lines(lines_df(spark, rows), extracts.PROFILES).collect()}
    assert c[1].status == "header"
    assert c[2].status == "loaded" and c[2].ZIP == 1234 and c[2].ZIP4 == 7
    assert c[2].Total_Payment != c[2].Total_Payment  # NaN
    assert c[2].longitude == -2000.0
    assert (c[3].status, c[3].bad_column) == ("quarantined", "ZIP4")
    assert (c[4].status, c[4].bad_column) == ("quarantined", "ZIP")
    assert (c[5].status, c[5].bad_column) == ("quarantined", "test_flag")
    assert c[6].status == "guarded"
    assert (c[7].status, c[7].bad_column) == ("quarantined", "ZIP")


def test_loading_splits_each_line_once(spark):
    line = "A1,R1,1,7,CA,Town,1,ACTIVE,G1,1.0,2020-01-01,1.5,2.5,Y,SFU,2,0,1"
    c = extracts.classify_lines(lines_df(spark, [("p.csv", 1, "header"), ("p.csv", 2, line)]), extracts.PROFILES)
    loaded = extracts.loaded_rows(c, extracts.PROFILES)
    assert loaded._jdf.queryExecution().optimizedPlan().toString().count(" split(") == 1
    assert [r.RECEIVER_ID for r in loaded.collect()] == ["R1"]


def test_exclusions_separator_only_line_quarantined(spark):
    rows = [("x.csv", 1, "RECEIVER_ID,LIST_NAME"), ("x.csv", 2, '"R1",lab'), ("x.csv", 3, ",,"),
            ("x.csv", 4, "R1,lab"), ("x.csv", 5, "")]
    c = {r.line_no: r for r in extracts.classify_lines(lines_df(spark, rows), extracts.EXCLUSIONS).collect()}
    assert c[2].RECEIVER_ID == "R1" and c[4].RECEIVER_ID == "R1"
    assert (c[3].status, c[3].bad_column) == ("quarantined", "RECEIVER_ID")
    assert c[5].status == "loaded" and c[5].RECEIVER_ID == ""


def test_telemetry_header_chosen_per_day(spark):
    a = "stb-metrics/daily/2026/12/01/a.csv"
    b = "stb-metrics/daily/2026/12/02/b.csv"
    rows = [(a, 1, "H1"), (a, 2, "H2"), (b, 1, "H2"), (b, 2, "H1")]
    c = {(r.file_name, r.line_no): r.status for r in extracts.classify_lines(lines_df(spark, rows), extracts.TELEMETRY).collect()}
    assert c[(a, 1)] == "header" and c[(b, 1)] == "header"
    assert c[(a, 2)] == "guarded" and c[(b, 2)] == "guarded"


def test_ingest_report_adds_up(spark, sf001):
    from tunescope.plans import extract_jobs

    for r in extract_jobs.extract_ingest_report(spark, sf001).collect():
        assert r.n_lines == r.n_header + r.n_guarded + r.n_quarantined + r.n_loaded


def test_each_day_of_telemetry_has_its_own_header(spark):
    # Made-up files: two days with different headers, each of which is data on the other day.
    rows = [("d/2026/12/01/a", 1, "H1"), ("d/2026/12/01/a", 2, "H2"), ("d/2026/12/01/b", 1, "x,1"), ("d/2026/12/01/b", 2, "H1"),
            ("d/2026/12/02/a", 1, "H2"), ("d/2026/12/02/a", 2, "H1"), ("loose", 1, "H3"), ("loose2", 1, "H3"), ("loose2", 2, "H1")]
    lines = lines_df(spark, rows)
    free = extract_quality.header_free_lines(lines, extracts.TELEMETRY)
    want = [("d/2026/12/01/a", "H2"), ("d/2026/12/01/b", "x,1"), ("d/2026/12/02/a", "H1"), ("loose2", "H1")]
    assert sorted((r.file_name, r.line) for r in free.collect()) == want
    short = extract_quality.guard_rejected_lines(lines, extracts.TELEMETRY)
    assert sorted((r.file_name, r.n_fields) for r in short.collect()) == [(f, len(t.split(","))) for f, t in want]
    counts = {r.file_name: (r.n_lines, r.n_header_copies) for r in extract_quality.line_inventory(lines, "t").collect()}
    assert counts["d/2026/12/01/b"] == (2, 1) and counts["loose2"] == (2, 1)
