"""Every job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from compare import diff, duck, spark_rows, sql_rows
from quarry import jobs, reference_sql


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_tables, odd_tables, name, which):
    tables = small_tables if which == "small" else odd_tables
    job = getattr(jobs, f"{name}_job")
    cols, got = spark_rows(job(spark, tables))
    want = sql_rows(duck(tables), reference_sql.QUERIES[name], cols)
    assert got == want, diff(got, want)
