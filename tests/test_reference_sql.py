"""Every job with reference SQL returns exactly the rows of that SQL on the sf0.01 tables."""

import pytest

from auditlake import jobs, reference_sql
from tests.sql_compare import diff, duck, rows_of_duckdb, rows_of_spark


SQL = {name.lower(): sql for name, sql in vars(reference_sql).items() if hasattr(jobs, name.lower()) and name.isupper()}


# sf0.01 is the regular extract; "odd" is a small copy with NULLs, repeated rows and repeated keys.
@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(location):
    return duck(location)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_its_sql(spark, location, con, name):
    cols, want = rows_of_duckdb(con, SQL[name])
    got = rows_of_spark(getattr(jobs, name)(spark, location), cols)
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, f"{name}: spark-only {only_spark} duckdb-only {only_duck}"
    assert len(got) == len(want)
