import os
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import awkward
from tests.settings import LARGE_SCALE_SETTINGS, session_settings
from txnlens.queries import inputs
from txnlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return build_session(
        "txnlens tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # A time zone with DST exposes any timestamp that is not handled as timezone-naive.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_settings(spark, {name: value})
        )


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        # Back off exponentially so that stages can still finish on a slow machine.
        delay_seconds = 0.2
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.1

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


def _tables_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return _tables_path("sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    return _tables_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.make_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {name: table.slice(0, 0) for name, table in awkward.make_tables().items()}
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def model_rows(spark: SparkSession, sample_tables: str) -> DataFrame:
    return inputs.load_model_rows(spark, sample_tables)


@pytest.fixture(scope="session")
def larger_model_rows(spark: SparkSession, larger_tables: str) -> DataFrame:
    return inputs.load_model_rows(spark, larger_tables)
