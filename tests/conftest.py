import os

import pytest

from gatelag import build_session
from tests.odd_rows import EdgeCaseRowGenerator
from tests.support import write_dataset

pytest_plugins = ["tests.side_by_side"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny stages, where the optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session", autouse=True)
def side_by_side(start_independent_tests):
    """Start the parallel test threads from a test in this directory, as the shared fixtures are only visible here."""


def get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the datasets sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list]:
    return EdgeCaseRowGenerator(1).tables()


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def datasets(small_dir, medium_dir, odd_dir, empty_dir) -> dict[str, str]:
    return {
        "small": small_dir,
        "medium": medium_dir,
        "odd": odd_dir,
        "empty": empty_dir,
    }
