import os
from pathlib import Path

import pytest

from tenderline.operators.skew import ROWS_PER_TASK_SETTING
from tenderline.session import build_session
from tests.messy import generate_messy_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            # The tests run hundreds of queries too short to benefit from the JVM's optimising compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            # Results must not depend on the time zone, so use one with a large UTC offset.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session that treats small tables as large: no auto-broadcast, and a 40-row hot key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_TASK_SETTING, "40")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), generate_messy_rows(seed=7), files=3
    )


@pytest.fixture(scope="module")
def selected_cases(request) -> list[dict]:
    """Return the parameters of the module's selected tests, so their results can be computed concurrently."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    return [item.callspec.params for item in module_items if hasattr(item, "callspec")]
