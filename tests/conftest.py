"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from payout_directory.session import build_session
from payout_directory.sources.directory import ParquetDirectory
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

# Each example runs a Spark job, so property-based tests use a few long lists rather than many short ones.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Simulate a machine without a UTF-8 locale to catch any dependence on the default charset.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
    }
    return build_session("local[*]", options)


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_values = {}

    def configure(options):
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield configure
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configured):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def directory_with(spark, tmp_path_factory):
    """Return a factory that builds a ``ParquetDirectory`` from the given rows, with two countries by default."""

    def build(**tables):
        tables.setdefault("country", [(1, "Aland", "AAA"), (2, "Beland", "BBB")])
        return ParquetDirectory(
            spark, write_tables(tmp_path_factory.mktemp("directory"), **tables)
        )

    return build
