import os
from pathlib import Path
from uuid import uuid4

import pytest

from salesmart.cli import main
from salesmart.session import CHECKPOINT_SETTING, build_session
from salesmart.sources.folder import InputFolder
from salesmart.sources.warehouse import Warehouse
from tests.awkward_chain import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Skip the optimising JIT compiler: the thousands of test jobs are too short to benefit.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    yield session
    session.stop()


class DataDirs(dict):
    """Input directories by dataset name. Skips tests that need sample data if it is unavailable."""

    def __missing__(self, name):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR is not set")
        return str(
            Path(
                os.environ["TEST_DATA_DIR"],
                {"tiny": "sf0.001", "sample": "sf0.01"}[name],
            )
        )


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the input directories for the sample, edge-case and empty datasets."""
    return DataDirs(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def awkward(spark, data_dirs):
    return InputFolder(spark, data_dirs["awkward"])


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def namespace(warehouse):
    return warehouse.namespace.strip("`")


@pytest.fixture
def command(spark, tmp_path, namespace):
    """Provide a function that runs a CLI subcommand and returns its output DataFrame, if any."""

    def run(*args, namespace=namespace, status=0):
        output_path = tmp_path / uuid4().hex
        argv = [
            *map(str, args),
            "--namespace",
            namespace,
            "--save-to",
            str(output_path),
        ]
        assert main(argv, spark) == status
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    return run


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark session settings until the end of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small inputs span shuffle partitions, as a large table would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
