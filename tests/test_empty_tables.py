import inspect

import pytest

from refrainery import cli
from tests.support import side_by_side, write_tables

TABLE_JOBS = {
    name: job
    for name, job in cli.discover_jobs().items()
    if "data_dir" in inspect.signature(job).parameters
    and name != "normalize_record_folder"
}


@pytest.fixture(scope="module")
def running(request, spark, tmp_path_factory):
    with side_by_side(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", TABLE_JOBS.values(), ids=TABLE_JOBS)
def test_job_returns_no_rows_for_empty_tables(running, job):
    assert running[job].result().collect() == []
