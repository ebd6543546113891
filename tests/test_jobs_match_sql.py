"""Check that each job with a reference SQL query matches its output on both typical and edge-case data."""

import importlib
import pkgutil
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from swipewatch import plans
from tests.support import assert_same_table, get_physical_plan, run_sql

# Maps each dataset fixture to its session fixture. The edge-case dataset exercises the large-data code paths.
SESSION_BY_DATASET = {
    "sample_dir": "spark",
    "awkward_dir": "cramped",
    "lone_dir": "spark",
    "empty_dir": "spark",
}


def _discover_jobs_with_sql() -> dict[str, tuple]:
    """Map job names to (job, query), where the query is the same-named constant in the sibling ``_sql`` module."""
    jobs_by_name = {}
    for module in pkgutil.iter_modules(plans.__path__, "swipewatch.plans."):
        if module.name.endswith("_sql") and not module.name.endswith("common_sql"):
            job_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, query in vars(importlib.import_module(module.name)).items():
                if name.isupper() and not name.startswith("_"):
                    jobs_by_name[name.lower()] = (
                        getattr(job_module, name.lower()),
                        query,
                    )
    return jobs_by_name


JOBS = _discover_jobs_with_sql()


def _run_with_plan_checks(job, session, data_dir: str):
    """Assert that the job's plan has no cross joins or row-at-a-time Python UDFs, then return its rows as Arrow."""
    result_df = job(session, data_dir)
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(result_df),
    )
    return result_df.toArrow()


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since single-threaded query planning dominates on data this small."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(8) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(
                _run_with_plan_checks,
                JOBS[case["job"]][0],
                request.getfixturevalue(SESSION_BY_DATASET[case["data"]]),
                request.getfixturevalue(case["data"]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("data", SESSION_BY_DATASET)
def test_job_matches_reference_sql(job, data, results, request):
    expected = run_sql(JOBS[job][1], request.getfixturevalue(data))
    assert_same_table(results[job, data].result(), expected)
