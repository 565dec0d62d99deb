import os
from pathlib import Path

import pytest

from feedloom import tuning
from feedloom.session import build_session
from tests.messy_catalog import MessyCatalog
from tests.meter import event_log_settings
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        **event_log_settings(tmp_path_factory.mktemp("events")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with very low per-task limits, so that small inputs exercise the large-data code paths.

    It also uses an unusual time zone and disables ANSI mode, neither of which should affect results.
    """
    session = spark.newSession()
    session.conf.set(tuning.BLOCK_LINES, "4")
    session.conf.set(tuning.TASK_ROWS, "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample catalogs for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **MessyCatalog(seed=1).tables()
    )


@pytest.fixture
def make_data(spark, tmp_path_factory):
    """Return a factory that writes lists of rows to a new data folder. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
