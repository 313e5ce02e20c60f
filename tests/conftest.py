import os
from pathlib import Path

import pytest

from tests.support import new_session
from tillhouse.operators.skew import MAX_GROUP_ROWS_SETTING
from tillhouse.session import build_session
from tillhouse.sources.layer import Layer
from tillhouse.sources.storage import Location
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that plans small tables as large ones, in a time zone with midnight DST transitions.

    Automatic broadcast joins and implicit cross joins are disabled, and even small groups count as skewed.
    """
    conf = {
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.crossJoin.enabled": "false",
        MAX_GROUP_ROWS_SETTING: "12",
    }
    return new_session(spark, conf)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse")).initialise()


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(Location(spark, str(tmp_path / "layer")))
