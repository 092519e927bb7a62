"""Every job against its SQL or its expectations, on ordinary, awkward and empty tables.

The awkward tables run under tight size bounds, so that they also take the paths of huge and skewed ones.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from seekframe.jobs.registry import all_jobs
from tests.expectations import check_result
from tests.support import physical_plan, lower_size_limits

JOBS = all_jobs()
# On small tables a job mostly waits, so several run side by side.
MAX_CONCURRENT_JOBS = 6


def check_plan(frame):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", physical_plan(frame)
    )


def write_with_checked_plan(writer, path, write=DataFrameWriter.parquet):
    """Most of a job's work happens in the steps that it writes, so their plans are held to the same rule."""
    check_plan(writer._df)
    write(writer, path)


def check_job(spark, data_dir, name):
    result = JOBS[name].run(spark, data_dir)
    check_plan(result)
    check_result(name, result, data_dir)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, spark):
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]
    names = [params["name"] for params in selected if params["checks"] == request.param]
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(
        MAX_CONCURRENT_JOBS
    ) as pool:
        if request.param == "sample":
            monkeypatch.setattr(DataFrameWriter, "parquet", write_with_checked_plan)
        if request.param == "awkward":
            lower_size_limits(monkeypatch)
        yield {name: pool.submit(check_job, spark, data_dir, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job(checks, name):
    checks[name].result()
