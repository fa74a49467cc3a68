import os

import pytest

from revtide.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import LARGE_TABLE_CONF, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def any_dir(request, spark):
    """Yield each dataset directory. Edge cases run with large-table query plans and a time zone far from UTC."""
    edge_case_conf = LARGE_TABLE_CONF | {
        "spark.sql.session.timeZone": "America/Los_Angeles"
    }
    with settings(spark, edge_case_conf if request.param == "odd_dir" else {}):
        yield request.getfixturevalue(request.param)
