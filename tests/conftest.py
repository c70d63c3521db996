import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from creasebook.session import build_session
from creasebook.sources.files import Location
from creasebook.sources.warehouse import Warehouse
from tests.builders import MANY_TASKS_CONFIG, write_league
from tests.odd_league import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_session(8, config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to about 500 matches of realistic, slightly dirty data."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to about 5,000 matches, enough to measure model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_league(tmp_path_factory.mktemp("odd"), **odd_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_league(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config for the duration of the test."""
    original_config = {}

    def set_config(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_config.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_config
    for key, value in original_config.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure) -> None:
    configure(MANY_TASKS_CONFIG)


@pytest.fixture
def stopped_before(monkeypatch) -> Callable[[str], AbstractContextManager]:
    """Inject and expect a failure just before a job publishes a path containing the given text."""

    @contextmanager
    def inject_failure(path_substring: str) -> Iterator[None]:
        original_publish = Location.publish_as

        def publish_or_fail(staging: Location, target: Location) -> None:
            if path_substring in str(target):
                raise RuntimeError("stopped by the test")
            original_publish(staging, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Location, "publish_as", publish_or_fail)
            yield

    return inject_failure
