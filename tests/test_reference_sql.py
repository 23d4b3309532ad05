"""Every job with an SQL statement of its result returns exactly that statement's rows in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck, duck_rows, spark_rows
from tunescope.plans import daily, extract_jobs, model_jobs, report_jobs, table_jobs, tune_jobs
from tunescope.plans.reference_sql import all_reference_sql

JOBS = {}
for module in (tune_jobs, report_jobs, extract_jobs, daily, model_jobs, table_jobs):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            JOBS.setdefault(name, fn)

NAMES = sorted(n for n in all_reference_sql() if n in JOBS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = spark_rows(JOBS[name](spark, data_dir))
    want = duck_rows(duck(data_dir), all_reference_sql()[name])
    only_spark, only_ref = diff(got, want)
    assert not only_spark and not only_ref, f"{name}: spark-only {only_spark} reference-only {only_ref}"
