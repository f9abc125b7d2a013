import pytest

from parcelhouse.session import build_session
from tests.dirty_data import write_dirty_folder

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
    # Use a time zone that observes DST and is far from the data's own, to expose time-zone-dependent results.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("parcelhouse-tests", "local[*]", LOCAL_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory) -> str:
    return write_dirty_folder(tmp_path_factory.mktemp("dirty"))
