"""Shared fixtures: one local Spark session and the sample tables."""

import os

import pytest

from payrisk.scale.skew import MIN_SLICE_ROWS_SETTING
from payrisk.session import build_session, work_folder
from tests.losses import MAX_EXECUTOR_LOSSES
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.stage.maxConsecutiveAttempts": str(MAX_EXECUTOR_LOSSES + 1),
        # A time zone with a half-hour offset and daylight saving exposes any reliance on local time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("payrisk-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def folder(spark):
    return work_folder(spark, "test")


@pytest.fixture
def small_slices(spark):
    """Lower the hot-key threshold so that small inputs exercise skew handling."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "3")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture(params=["whole", "sliced"])
def either_path(request):
    """Run a test both with and without hot-key slicing."""
    if request.param == "sliced":
        request.getfixturevalue("small_slices")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
