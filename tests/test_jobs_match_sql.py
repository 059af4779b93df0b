"""Compare each job's output with its reference SQL query."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerfold.analysis.concentration import entity_overlaps, shared_counterparties
from ledgerfold.catalog import all_jobs, expected_sql
from ledgerfold.sources.tables import read_table
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    fixture_ledger_path,
    get_executed_plan,
    settings,
)

JOBS = all_jobs()


def compare(spark, job, ledger):
    result = job(spark, ledger)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", get_executed_plan(result)
    )
    assert_matches_sql(result, job, ledger)


@pytest.fixture(scope="module", params=["given", "awkward", "empty"])
def comparisons(request, spark, awkward_ledger, empty_ledger):
    """Yield a comparison future per selected job on one ledger. These small jobs mostly wait, so run concurrently."""
    ledger, overrides = {
        "given": (fixture_ledger_path("sf0.001"), {}),
        "awkward": (awkward_ledger, LARGE_SCALE_SETTINGS),
        "empty": (empty_ledger, {}),
    }[request.param]
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]
    with settings(spark, overrides), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, spark, JOBS[name], ledger) for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if expected_sql(job)]
)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_tiling_does_not_change_shared_counterparties(spark, awkward_ledger):
    tiled_overlaps = entity_overlaps(
        read_table(spark, awkward_ledger, "invoices"), entities_per_tile=2
    )
    assert_matches_sql(tiled_overlaps, shared_counterparties, awkward_ledger)
