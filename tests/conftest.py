"""Shared fixtures and concurrent test execution.

Spark jobs on tiny tables spend most of their time waiting. Tests that need only the session, the
shared tables and their own directories are therefore submitted to a thread pool up front, and each
result is reported when pytest reaches that test. Set TEST_THREADS=0 to run tests serially, e.g.
when debugging.
"""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables
from tests.support.failures import create_text_or_stop
from tests.support.rows import write_tables
from wardbook import build_session
from wardbook.sources.files import StoragePath
from wardbook.sources.schema import TABLE_SPECS

TEST_THREADS = int(os.environ.get("TEST_THREADS", "8"))
TEST_FUTURE_KEY = pytest.StashKey[Future]()

# The tests run thousands of tiny plans, which do not benefit from the optimizing JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to check that results are time zone independent.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class InputFolders(dict):
    """Input directories by name. Sample datasets are resolved lazily, when a test requests them."""

    SAMPLES = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip(
                "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
            )
        return str(Path(os.environ["TEST_DATA_DIR"]) / self.SAMPLES[name])


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> InputFolders:
    """Shared input directories. Tests must treat them as read-only."""
    return InputFolders(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        empty=write_tables(
            tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SPECS}
        ),
    )


@pytest.fixture
def input_dir(tmp_path: Path) -> str:
    return str(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session", autouse=True)
def stoppable_commits() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoragePath, "create_text", create_text_or_stop)
        yield


@pytest.fixture(scope="session", autouse=True)
def side_by_side(
    request, spark, folders, stoppable_commits, tmp_path_factory
) -> Iterator[None]:
    pool = ThreadPoolExecutor(TEST_THREADS or 1)
    for test in request.session.items if TEST_THREADS else []:
        test_dir = tmp_path_factory.mktemp("test")
        available_args = {
            "spark": spark,
            "folders": folders,
            "input_dir": str(test_dir / "input"),
            "output_dir": str(test_dir / "output"),
            **(test.callspec.params if hasattr(test, "callspec") else {}),
        }
        required_args = inspect.signature(test.obj).parameters.keys()
        if "spark" in required_args and required_args <= available_args.keys():
            # A separate session keeps a job's temporary config overrides out of other tests.
            kwargs = {name: available_args[name] for name in required_args} | {
                "spark": spark.newSession()
            }
            test.stash[TEST_FUTURE_KEY] = pool.submit(test.obj, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    if TEST_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[TEST_FUTURE_KEY].result()
    return True
