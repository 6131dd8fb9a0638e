import os
import sys
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfspark.session import build_session
from shelfspark.sources.tables import Tables
from tests.support.odd_tables import write_edge_case_tables
from tests.support.rows import write_tables

# Hadoop spawns a process for every local file it creates, which is much faster with vfork.
JVM_OPTIONS = "-XX:+UseParallelGC -Duser.timezone=UTC" + (
    " -Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "shelfspark-tests",
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/Edmonton",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE coalescing so small inputs span all shuffle partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
