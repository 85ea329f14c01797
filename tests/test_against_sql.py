"""Every job with a SQL statement returns the same rows as that statement on DuckDB."""

import pytest

from listingflow import jobs
from listingflow.sql_definitions import statements
from tests.helpers import diff, duck, duck_rows, spark_rows

ORDERED = {"market_flow", "market_flow_corrected"}
NAMES = sorted(statements())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, location, name):
    con = duck(location)
    expected = duck_rows(con, statements()[name])
    got = spark_rows(getattr(jobs, name)(spark, location))
    if name in ORDERED:
        assert got == expected, diff(got, expected)
    else:
        assert sorted(got, key=repr) == sorted(expected, key=repr), diff(got, expected)
