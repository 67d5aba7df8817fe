"""Run the jobs of a parametrised test concurrently, since small jobs leave most cores idle."""

from collections.abc import Callable, Hashable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_jobs_concurrently(
    request: pytest.FixtureRequest, param_name: str, run_job: Callable[..., DataFrame]
) -> dict[Hashable, Future[pa.Table]]:
    """Call ``run_job`` for each value of ``param_name`` in the selected tests that use the calling fixture.

    Return a mapping from each value to a future holding the job's rows as an Arrow table.
    A job's exception is raised by its future's ``result()``, so it fails only the corresponding test.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = [test.callspec.params[param_name] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(lambda case: run_job(case).toArrow(), case)
            for case in cases
        }
