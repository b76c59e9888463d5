import os

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.support import write_input_tables
from wordtide.session import build_session
from wordtide.settings import ROWS_PER_TASK_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "wordtide tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """A session with a very low rows-per-task limit, which forces jobs onto their code paths for skewed keys."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_KEY, "8")
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows):
    return write_input_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    """An input directory, parametrized over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
