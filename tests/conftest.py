"""Shared fixtures: a local Spark session, test datasets, and temporary output locations."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from siltgate import Settings, Site
from siltgate.session import build_session
from siltgate.sources.location import Location
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local session with task retries and a DST time zone, which must not affect results."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Path to the exported tables with the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Input directory, parametrized over the sample, edge-case and empty datasets."""
    if request.param == "sample":
        return request.getfixturevalue("sample_tables")
    tables = generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    """An empty temporary directory."""
    return Location(spark, str(tmp_path))


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> Site:
    """An empty primary site."""
    return Site(spark, Settings(str(tmp_path / "primary")))


@pytest.fixture
def replica(site: Site, tmp_path: Path) -> Site:
    """An empty replica that shares the outbox of ``site``, so there is no transfer lag."""
    return Site(
        site.spark, Settings(str(tmp_path / "replica"), outbox=site.outbox.root.uri)
    )
