"""Check every job with a SQL equivalent against DuckDB on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gammatlas.cli import JOBS
from gammatlas.plain_sql import load_statements
from tests.support import assert_matches_sql

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark, fleet, awkward, empty):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    folders = {"fleet": fleet, "awkward": awkward, "empty": empty}

    def compare(job: str, folder: str) -> None:
        assert_matches_sql(
            JOBS[job](spark.newSession(), folder), folder, STATEMENTS[job]
        )

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    cases = [
        (test.callspec.params["job"], test.callspec.params["data"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {(job, data): pool.submit(compare, job, folders[data]) for job, data in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["fleet", "awkward", "empty"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(comparisons, job, data):
    comparisons[job, data].result()


@pytest.mark.parametrize(
    "values", ["(1e0), (1.000001e0)", "(1e0)", "(1e0), (NULL)", "(1), (1)"]
)
def test_comparison_detects_value_row_count_or_type_mismatch(spark, empty, values):
    result = spark.sql("SELECT * FROM VALUES (1e0), (1e0) AS ones(x)")
    with pytest.raises(AssertionError):
        assert_matches_sql(result, empty, f"FROM (VALUES {values}) AS others(x)")
