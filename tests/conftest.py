import os
from pathlib import Path

import pytest

from tests.messy_tables import write_messy_tables
from tillworks.session import build_session
from tillworks.sources.store import Store

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Deliberately unusual values, to expose results that depend on the session time zone or default charset.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
    }
    # Allow two attempts per task so that tests can inject a failure into the first one.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def scale():
    """Return a function that maps a scale factor such as ``"sf0.01"`` to its test data directory."""
    return lambda scale_factor: str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def messy_dir(scale, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(scale("sf0.01"), data_dir)
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
