"""Compare each job's output with its reference SQL query, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from starshelf.jobs import JOBS, Job
from tests.support import assert_matches_sql


def get_reference_sql(job: Job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), f"{job.__name__.upper()}_SQL", None)


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, request):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir), get_reference_sql(JOBS[name]), data_dir
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(compare, name) for name in job_names}


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
