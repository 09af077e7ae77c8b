import os

import pytest

from tallyfold.session import build_session
from tallyfold.sources.tables import SCHEMAS
from tests import awkward
from tests.support import add_input_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to verify that results are independent of the time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_tables(scale_factor):
    data_dir = os.path.join(os.environ.get("TEST_DATA_DIR", ""), scale_factor)
    if "TEST_DATA_DIR" not in os.environ or not os.path.isdir(data_dir):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return data_dir


@pytest.fixture(scope="session")
def small_data():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def data():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    awkward.write_input_tables(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table_name in SCHEMAS:
        add_input_file(data_dir, table_name, [])
    return data_dir


@pytest.fixture(scope="session", params=["data", "awkward_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override session config for one test and restore it afterwards."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def beyond_limits(configure):
    """Lower the size thresholds so that small inputs use the query plans for large inputs."""
    configure(
        {
            "spark.tallyfold.broadcastBytes": -1,
            "spark.tallyfold.rowsPerSalt": 10,
            "spark.tallyfold.shardSize": 16,
            "spark.tallyfold.productsPerBlock": 7,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
