import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskflow.session import SPARK_CONF
from riskflow.storage.scratch import CHECKPOINT_DIR_KEY
from tests import tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local SparkSession, deliberately non-UTC to catch results that depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONF)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write_data_folder(
        tmp_path_factory.mktemp("awkward"), tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def blank_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write_data_folder(
        tmp_path_factory.mktemp("blank"), tables.make_null_heavy_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write_data_folder(tmp_path_factory.mktemp("empty"), {})
