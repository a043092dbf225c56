import os

import pytest

from tests.awkward_tables import write_edge_case_tables
from wardcast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("wardcast tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_folder) -> str:
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(data_folder) -> str:
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory, small_tables) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, small_tables)
    return str(folder)
