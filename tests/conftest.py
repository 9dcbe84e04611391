import os
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_tables, write_minimal_tables
from tillguard.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        8, {"spark.sql.shuffle.partitions": "3", "spark.default.parallelism": "3"}
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Directory of sample tables with a few thousand payments each."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables' folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Directory of small edge-case tables with nulls, ties, duplicates and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def blank_folder(tmp_path_factory):
    """Directory with saved models; the other tables have a few rows with every nullable column set to null."""
    return write_minimal_tables(tmp_path_factory.mktemp("blank"), length=20)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Directory with saved models; the other tables are empty."""
    return write_minimal_tables(tmp_path_factory.mktemp("empty"), length=0)
