import os
from pathlib import Path

import pytest

from recallyard.session import build_session
from recallyard.sources.warehouse import Warehouse
from tests.odd_extracts import write_edge_case_extracts
from tests.support import LARGE_SCALE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "recallyard-tests",
        master="local[*,2]",
        settings={
            "spark.sql.shuffle.partitions": "4",
            # A zone far from UTC with daylight saving exposes time zone-dependent results.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # _SUCCESS markers and checksum files would dominate the cost of small writes.
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    extracts_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_extracts(extracts_dir)
    return str(extracts_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def few_rows(spark):
    """Tune Spark for tiny datasets so that tests with many small jobs run quickly."""
    small_data_settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    }
    with settings(spark, small_data_settings):
        yield


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield
