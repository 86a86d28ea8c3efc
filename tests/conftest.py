import os

import pytest

from fourfold.operators.lookup import BROADCAST_BYTES_CONF
from fourfold.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("fourfold-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def broadcast_budget(spark):
    """Yield a setter for the broadcast threshold, to force large-table code paths on small data."""

    def set_threshold(threshold_bytes: int) -> None:
        spark.conf.set(BROADCAST_BYTES_CONF, threshold_bytes)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    yield set_threshold
    spark.conf.unset(BROADCAST_BYTES_CONF)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def all_partitions(spark):
    """Disable AQE partition coalescing so small shuffles keep all partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
