import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from bagframe.session import build_session
from tests import awkward_tables
from tests.helpers import LARGE_DATA_CONF, FAST_MODEL_CONF, overridden, write_inputs
from tests.runs import Outcome, Run


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "bagframe-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            **FAST_MODEL_CONF,
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force the large-data code paths on small tables: salted joins and range-partitioned totals."""
    with overridden(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def either_size(request) -> None:
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def started_runs(
    request, spark, sample_dir, awkward_dir, tmp_path_factory
) -> Iterator[dict[Run, Future]]:
    """Submit the job runs needed by this module's selected tests to a thread pool, and yield their futures."""
    data_dirs = {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "outcome" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        run: pool.submit(
            run.perform, spark, data_dirs[run.tables], tmp_path_factory.mktemp("output")
        )
        for run in (test.callspec.params["outcome"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, started_runs) -> Outcome:
    return started_runs[request.param].result()
