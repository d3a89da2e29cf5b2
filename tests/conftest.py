from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_shop import generate_edge_case_tables
from tests.support import settings, write_shop
from tests.workers import run_tests_in_parallel
from tillhouse import local_session
from tillhouse.operators import baskets


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    return run_tests_in_parallel(session)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Tests are too short to benefit from the JVM's optimising JIT compiler.
    jvm_options = (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = local_session(8, {"spark.driver.extraJavaOptions": jvm_options})
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """Return the path to the synthetic marketplace dataset with about 3,000 orders."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_shop() -> str:
    """Return the path to the synthetic marketplace dataset with about 30,000 orders."""
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_shop(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def small_baskets(monkeypatch) -> None:
    """Lower the size thresholds so that small test data exercises the large and oversized basket code paths."""
    monkeypatch.setattr(baskets, "SMALL_BASKET", 64)
    monkeypatch.setattr(baskets, "GATHERED_ROWS", 95)


@pytest.fixture
def many_slices(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that a hot key is split across partitions as it would be at scale."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, overrides):
        yield
