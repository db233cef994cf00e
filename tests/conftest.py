import os
from pathlib import Path

import pytest

from holdfast.session import build_session
from tests.odd_inputs import write_edge_case_inputs
from tests.support import write_inputs

# Disable the optimising JIT compiler, which does not benefit hundreds of tiny jobs.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_folder():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_folder():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_edge_case_inputs(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))
