"""Shared fixtures for the Spark session, sample data, snapshots and fault injection."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from centflow.plans.snapshot import Snapshot
from centflow.session import build_session
from centflow.sources.literals import create_literal_df
from centflow.sources.table import Table
from tests.building import Stopped, write_snapshot
from tests.settings import LARGE_SCALE_CONF, changed_settings

_TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session in a daylight saving time zone. Results must not depend on the zone."""
    os.environ.setdefault("SPARK_SUBMIT_OPTS", _TEST_JVM_OPTIONS)
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def huge(configure) -> None:
    """Force the code paths for very large and skewed tables."""
    configure(LARGE_SCALE_CONF)


@pytest.fixture(params=["small", "huge"])
def any_size(request, configure) -> None:
    """Parametrize the test over the small-table and large-table code paths."""
    configure(LARGE_SCALE_CONF if request.param == "huge" else {})


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[str, list], DataFrame]:
    """Create a DataFrame from a DDL schema and tuples."""
    return lambda ddl, rows: create_literal_df(spark, rows, ddl)


@pytest.fixture
def snapshot_of(spark: SparkSession, tmp_path_factory) -> Callable[..., Snapshot]:
    """Create a snapshot from rows keyed by table name. Omitted tables are empty."""
    return lambda **tables: Snapshot(
        spark, write_snapshot(tmp_path_factory.mktemp("in"), tables)
    )


@pytest.fixture
def stop_before_writing(monkeypatch) -> Callable[..., None]:
    """Let ``after`` writes to a table succeed, then fail the next one before it commits."""
    original_publish = Table._publish
    remaining_writes = {}

    def publish_or_fail(table: Table, *args) -> None:
        name = table.spec.name
        if name in remaining_writes:
            remaining_writes[name] -= 1
            if remaining_writes[name] < 0:
                del remaining_writes[name]
                raise Stopped(name)
        original_publish(table, *args)

    monkeypatch.setattr(Table, "_publish", publish_or_fail)
    return lambda name, after=0: remaining_writes.update({name: after})
