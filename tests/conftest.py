import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from bidlane.session import create_session
from bidlane.sources.folders import Folder
from tests.builders import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "ERROR",
        # Use a time zone with DST to verify that it does not affect wall-clock timestamps.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # The tests run many tiny jobs, which are faster with lightweight JIT compilation and small buffers.
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn600m",
        "spark.buffer.pageSize": "1m",
    }
    return create_session("local[*]", settings)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="module")
def pool(spark) -> Iterator[ThreadPoolExecutor]:
    """Provide a thread pool to run a module's jobs concurrently. On small data, one job leaves most cores idle."""
    thread_pool = ThreadPoolExecutor(5)
    yield thread_pool
    thread_pool.shutdown(cancel_futures=True)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that injects a failure between data write and commit, and asserts that the job fails.

    The first `allowed_commits` commits succeed.
    """

    @contextmanager
    def inject_commit_failure(allowed_commits: int = 0) -> Iterator[None]:
        create_json = Folder.create_json
        attempts = count()

        def create_json_or_fail(*args) -> None:
            if next(attempts) >= allowed_commits:
                raise InterruptedError("stopped by the test")
            create_json(*args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_json", create_json_or_fail)
            yield

    return inject_commit_failure


@pytest.fixture
def written_plans(monkeypatch, capsys) -> Callable[[], str]:
    """Provide a function that returns the query plans of all Parquet writes, bucketed or not, since its last call."""

    def wrap_with_explain(write: Callable) -> Callable:
        def explain_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
            writer._df.explain("formatted")
            write(writer, *args, **kwargs)

        return explain_and_write

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, wrap_with_explain(getattr(DataFrameWriter, method))
        )
    return lambda: capsys.readouterr().out


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), *make_edge_case_tables())
