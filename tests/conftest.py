import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone with daylight saving time to expose code that depends on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Return the data directory for end-to-end query tests, selected by `TEST_DATA_SCALE`."""
    return str(data_root / os.environ.get("TEST_DATA_SCALE", "sf0.01"))


@pytest.fixture(scope="session")
def running_cases(spark):
    # PySpark cannot safely start its first streaming queries from several threads at once.
    pools = {"batch": ThreadPoolExecutor(5), "stream": ThreadPoolExecutor(1)}
    yield pools, {}
    for pool in pools.values():
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, running_cases):
    """Run `check(**parameters)` for the current case of a parametrized test.

    The first case submits all cases to the thread pools, because a single query on small tables
    leaves most cores idle.
    """
    pools, futures = running_cases

    def run(check) -> None:
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                pool = pools["stream" if "stream" in case.name else "batch"]
                futures[case] = pool.submit(check, **case.callspec.params)
        futures[request.node].result()

    return run
