import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from payscope.runtime import build_session
from tests import brute_force, building

pytest.register_assert_rewrite("tests.comparing")

# On a local disk, the default checkpoint file manager spawns several processes per file rename.
_LOCAL_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A SparkSession in a time zone far from UTC, to catch time-zone-dependent results."""
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.streaming.checkpointFileManagerClass": _LOCAL_CHECKPOINT_FILE_MANAGER,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A data folder with a thousand postings."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """A data folder with enough postings to measure held-out accuracy reliably."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[building.Record]]:
    """Small tables with missing, infinite, duplicate, conflicting and misspelled values."""
    return building.make_dirty_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward: dict, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data folder with the `awkward` tables, each split across several files."""
    return building.write_data_folder(
        tmp_path_factory.mktemp("awkward"), files=3, **awkward
    )


@pytest.fixture(scope="session")
def matrix(awkward: dict) -> brute_force.Matrix:
    """The reference feature matrix for the `awkward` postings, computed without Spark."""
    return brute_force.build_matrix(awkward["postings"])


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data folder whose tables have no rows."""
    tables = dict.fromkeys(building.SCHEMAS, [])
    return building.write_data_folder(tmp_path_factory.mktemp("empty"), **tables)


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
