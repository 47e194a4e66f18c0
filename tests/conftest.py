"""Shared Spark session and dataset fixtures."""

import pytest
from pyspark.sql import SparkSession

from orderflow.operators import skew
from orderflow.session import build_session
from orderflow.sources.registry import SchemaRegistry
from tests import awkward, wire


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with DST, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny queries, so startup overhead outweighs execution time.
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["plain", "split"])
def either_way(request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch) -> None:
    """Run a test twice: with hot-key splitting disabled and enabled."""
    if request.param == "plain":
        monkeypatch.setattr(skew, "SAMPLES_OF_HOT_KEY", skew.MAX_SAMPLES + 1)


@pytest.fixture(scope="session")
def registry() -> SchemaRegistry:
    return SchemaRegistry(wire.SCHEMA_VERSIONS)


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small datasets with ties, boundary values and malformed records."""
    return awkward.write(
        awkward.generate_datasets(seed=7), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every dataset except the schema registry is empty."""
    return awkward.write(
        {"schema_versions": wire.SCHEMA_VERSIONS}, tmp_path_factory.mktemp("empty")
    )
