"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from readloom import build_session
from readloom.sources.schemas import TABLES
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(autouse=True)
def run_side_by_side(request, tmp_path_factory):
    """Run all of a module's ``side_by_side`` tests in a thread pool when the first one is reached.

    A job on tiny tables barely uses one core. Marked tests may use ``tmp_path`` and wider-scoped
    fixtures, and must not mutate shared state.
    """
    if (
        not request.node.get_closest_marker("side_by_side")
        or _OUTCOME_KEY in request.node.stash
    ):
        return

    def resolve_argument(item: pytest.Item, name: str) -> object:
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return request.getfixturevalue(name)

    with ThreadPoolExecutor(6) as pool:
        for item in request.session.items:
            if item.path == request.path and item.get_closest_marker("side_by_side"):
                args = [
                    resolve_argument(item, name)
                    for name in inspect.signature(item.obj).parameters
                ]
                item.stash[_OUTCOME_KEY] = pool.submit(item.obj, *args)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the outcome of a test that has already run in a thread."""
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Allow two attempts per task to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # On tiny tables, compiling code and zeroing memory pages dominate the runtime.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # A time zone with a half-hour offset exposes any hour or date not computed in UTC.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLES}
    )


@pytest.fixture(scope="session")
def data_dirs(small_data, medium_data, awkward_data, empty_data) -> dict[str, str]:
    return dict(
        small=small_data, medium=medium_data, awkward=awkward_data, empty=empty_data
    )
