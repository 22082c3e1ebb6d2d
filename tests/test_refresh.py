"""Tests for the batch job, its data quality gate and the CLI, using clean synthetic retail data."""

import pytest
from salesmart.cli import main
from salesmart.sources.folder import InputFolder
from salesmart.sources.serving import ServingDatabase


@pytest.fixture(scope="module")
def clean_input(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("clean"))
    main(
        [
            "generate",
            input_dir,
            "--orders",
            "600",
            "--customers",
            "80",
            "--products",
            "20",
        ],
        spark,
    )
    return InputFolder(spark, input_dir)


@pytest.fixture(scope="module")
def serving(spark):
    return ServingDatabase.embedded(spark)


@pytest.fixture
def namespace():
    return "refreshed"


def get_failed_checks(results_df):
    return {row.check_name for row in results_df.collect() if not row.passed}


def test_publish_requires_serving_database(command):
    with pytest.raises(SystemExit, match="serving.url"):
        command("refresh", "--stage", "publish")
