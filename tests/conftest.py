from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import make_edge_case_feeds, write_feeds
from touchtrail.operators import skew
from touchtrail.runtime import start_spark
from touchtrail.sources import tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    config = {
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # This zone has a DST transition within the test data. Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = start_spark("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_chunks(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Lower the skew thresholds so that small test data triggers hot-key salting and chunking."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(skew, "MAX_ROWS_PER_WINDOW", 60)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def many_buckets() -> Iterator[None]:
    """Write tables with multiple buckets, as a session configured for large data would."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(tables, "TASKS_PER_BUCKET", 2)
        yield


@pytest.fixture(scope="session")
def sample_feeds() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_feeds() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_feeds(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("odd"), **make_edge_case_feeds(seed=7))


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))
