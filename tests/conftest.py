"""Spark session and data directory fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from quoteloom import settings
from quoteloom.session import build_session
from tests import awkward
from tests.support import write_tables

TEST_OPTIONS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
    # Compilation dominates run time on tiny tables, so use the fast JIT tier and cache generated classes.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "10000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The suite runs thousands of queries and their UI history is unused, so keep it minimal.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
    # Use a zone with daylight saving time to verify that results use UTC regardless of the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

# Limits low enough that a few hundred rows exercise the code paths meant for large tables.
LOW_LIMITS = {
    settings.MIN_CHUNK_ROWS: 1,
    settings.MAX_BROADCAST_ROWS: 1,
    settings.TILE_SIZE: 3,
    settings.MAX_EDGES_PER_TASK: 12,
    settings.MAX_FILES_PER_BATCH: 1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("quoteloom-tests", "local[*]", TEST_OPTIONS)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a low-limit session that splits every series, group and graph and never broadcasts derived tables."""
    session = spark.newSession()
    for setting, value in LOW_LIMITS.items():
        session.conf.set(setting.key, value)
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables, with about 20,000 quotes."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write the edge-case tables, two files each, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables(), files=2)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every table is empty except ``board`` and ``instruments``."""
    empty_tables = {name: [] for name in awkward.tables()}
    reference_tables = {"board": awkward.board(), "instruments": awkward.instruments()}
    return write_tables(
        tmp_path_factory.mktemp("empty"), empty_tables | reference_tables
    )


@pytest.fixture
def data_dir(data, request):
    """Return the data directory selected by the test's ``data`` parameter."""
    return request.getfixturevalue(f"{data}_dir")


@pytest.fixture
def result(plan, data, started_plans):
    """Return the output of the test's ``plan`` on its ``data`` as an Arrow table."""
    return started_plans[plan, data].result()


@pytest.fixture(scope="session", autouse=True)
def started_plans(request):
    """Submit the plans of all selected tests to a thread pool; each uses only one core on small tables.

    Plans on the edge-case tables run in the low-limit ``cramped`` session.
    """

    def run_plan(plan, session, input_dir):
        return plan(session, input_dir).toArrow()

    executor, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if "result" not in item.fixturenames:
            continue
        plan, data = item.callspec.params["plan"], item.callspec.params["data"]
        if (plan, data) not in futures:
            session = request.getfixturevalue(
                "cramped" if data == "awkward" else "spark"
            )
            input_dir = request.getfixturevalue(f"{data}_dir")
            futures[plan, data] = executor.submit(run_plan, plan, session, input_dir)
    yield futures
    executor.shutdown(cancel_futures=True)
