import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_market
from wickline.session import session_builder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        session_builder("wickline-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        # Results must not depend on the session time zone, so test with one that observes DST.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample exchange tables."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables that cover edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_market.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing an empty version of each table."""
    data_dir = tmp_path_factory.mktemp("empty")
    awkward_market.write_tables(data_dir, empty=True)
    return str(data_dir)
