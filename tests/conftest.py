import os

import pytest
from pyspark.sql import SparkSession

from eventlake.session import configure
from eventlake.storage import Location, Workspace
from tests.awkward_shop import generate_edge_case_tables
from tests.support import write_data_folder


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield configure(session)
    session.stop()


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(Location.of(spark, tmp_path))


@pytest.fixture(scope="session")
def shop():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop", "awkward_shop", "empty_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)
