"""Tests that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedloom.crosscheck import has_expected_sql
from feedloom.registry import discover_jobs
from tests.support import collect_multiset, run_expected_sql, write_tables

JOBS = {name: job for name, job in discover_jobs().items() if has_expected_sql(name)}


@pytest.fixture(scope="module")
def inputs(spark, cramped, samples, messy_dir, tmp_path_factory):
    return {
        "sample": (spark, str(samples / "sf0.001")),
        "messy": (cramped, messy_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected cases concurrently, since query planning dominates runtime on such small inputs."""

    def run_job(name, catalog):
        df = JOBS[name](*inputs[catalog])
        return df.columns, collect_multiset(df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["catalog"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("catalog", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(results, inputs, name, catalog):
    columns, rows = results[name, catalog].result()
    expected_columns, expected_rows = run_expected_sql(name, inputs[catalog][1])
    assert columns == expected_columns
    assert (
        sorted(rows - expected_rows, key=repr)
        == sorted(expected_rows - rows, key=repr)
        == []
    )
    assert rows or catalog != "messy"
