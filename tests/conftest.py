import os
from pathlib import Path

import pytest

from tests.rough_tables import generate_dirty_rows, write_tables
from tracklore.session import build_session
from tracklore.sources.tables import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={derby_log}",
    }
    session = build_session("tracklore-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables():
    """Return a function that maps a scale factor, such as ``sf0.01``, to its test data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale_factor: str(root / scale_factor)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so small tables span all partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def rough_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("rough"), generate_dirty_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def shuffled(spark, settings):
    """Return a function that runs an action and returns its result and the shuffle bytes written.

    Automatic broadcast joins are disabled to mimic large tables.
    """
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure_shuffle(action) -> tuple:
        bytes_before = get_shuffle_write_bytes()
        return action(), get_shuffle_write_bytes() - bytes_before

    return measure_shuffle
