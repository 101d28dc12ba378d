import os

import pytest

from tests import odd_market
from tests.support import ALL_TABLES, write_tables
from wickline.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session with a time zone far from UTC to expose time-zone-dependent results."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folders sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_market.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(ALL_TABLES, []))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")
