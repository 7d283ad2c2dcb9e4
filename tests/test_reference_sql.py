"""Each job with reference SQL returns the same multiset of rows as DuckDB, over sf0.01 and
over the odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

from bugferry import jobs
from bugferry.reference_sql import reference_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

CASES = sorted(reference_sql().items())


FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def cons():
    return {f: duck(os.path.join(os.environ["TEST_DATA_DIR"], f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, cons, folder, name, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(jobs, name)(spark, base)
    cols, expected = rows_of_duck(cons[folder], sql)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = rows_of_spark(df)
    problem = diff(got, expected)
    assert not problem, f"{name}:\n{problem}"
