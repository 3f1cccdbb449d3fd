"""Shared fixtures for the local Spark session and the test tables."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from farelake.sinks.lake import Lake
from tests import awkward
from tests.builders import make_arrow_table

pytest.register_assert_rewrite("tests.comparison")

JVM_OPTIONS = (
    # JDBC requires a UTC JVM; the Spark session still uses a different time zone.
    "-Duser.timezone=UTC",
    # Test inputs are too small to benefit from the optimising JIT compiler.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving to expose shifted timestamps."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "10000")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory) -> str:
    """Write the smallest sample tables with edge-case rows appended and return the directory."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name, rows in awkward.rows().items():
        edge_cases = make_arrow_table(name, rows)
        sample = pq.read_table(samples / "sf0.001" / f"{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def larger_data(samples) -> str:
    """Return the directory of sample tables with enough trips for model training."""
    return str(samples / "sf0.01")


@pytest.fixture(params=["data_dir", "larger_data"])
def any_data(request) -> str:
    """Parametrize a test over the edge-case dataset and the larger dataset."""
    return request.getfixturevalue(request.param)
