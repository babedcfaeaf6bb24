"""Each job with a plain-SQL statement must return the same rows as DuckDB."""

import pytest

from schedule_analytics.plans import sql as statements
from schedule_analytics.plans import ingest_jobs, workload_jobs
from tests.compare import assert_same_rows

NAMES = statements.available()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_equals_statement(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    job = getattr(workload_jobs, f"{name}_job", None) or getattr(ingest_jobs, f"{name}_job")
    assert_same_rows(job(spark, tables), tables, statements.statement(name))
