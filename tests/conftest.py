"""Shared fixtures for the Spark session, the sample export and the synthetic exports."""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.exports import generate_edge_case_tables, write_export
from tierhouse import Warehouse, build_session

_FUTURE_KEY = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run a module's selected ``side_by_side`` tests concurrently and report them individually.

    All of them are submitted when pytest reaches the first. Jobs on tiny tables are dominated by
    query planning, which uses only one core. Each test gets its own ``tmp_path`` and
    ``warehouse``; all other fixtures are shared.
    """
    concurrent_items = [
        item
        for item in pyfuncitem.session.items
        if item.get_closest_marker("side_by_side")
    ]
    if pyfuncitem not in concurrent_items:
        return None
    get_fixture = pyfuncitem.funcargs["request"].getfixturevalue

    def resolve_argument(test_item: pytest.Function, name: str):
        params = test_item.callspec.params if hasattr(test_item, "callspec") else {}
        if name == "export":
            return get_fixture(params[name])
        if name == "tmp_path":
            return get_fixture("tmp_path_factory").mktemp("case")
        if name == "warehouse":
            return Warehouse(
                get_fixture("spark"), str(resolve_argument(test_item, "tmp_path"))
            )
        return params[name] if name in params else get_fixture(name)

    if _FUTURE_KEY not in pyfuncitem.stash:
        with ThreadPoolExecutor(6) as pool:
            for test_item in (
                item for item in concurrent_items if item.module is pyfuncitem.module
            ):
                param_names = inspect.signature(test_item.function).parameters
                arguments = [resolve_argument(test_item, name) for name in param_names]
                test_item.stash[_FUTURE_KEY] = pool.submit(
                    test_item.function, *arguments
                )
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


@pytest.fixture(autouse=True)
def _with_request(request: pytest.FixtureRequest) -> None:
    """Expose ``request`` so that ``pytest_pyfunc_call`` can resolve fixtures for other tests."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # A DST time zone that differs from both warehouse zones; results must not depend on it.
        "spark.sql.session.timeZone": "America/Havana",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The optimizing JIT compiler is not worth its overhead on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def at_scale(configure) -> None:
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sf0.001",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def export(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty exports."""
    return request.getfixturevalue(request.param)
