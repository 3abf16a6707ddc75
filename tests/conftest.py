"""Fixtures shared by all tests."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from hypothesis import settings as hypothesis_settings
from pyspark.sql import SparkSession

from hazeline.session import build_session, temporary_conf
from tests.awkward_tables import make_edge_case_tables
from tests.support import LOW_THRESHOLD_CONF, create_arrow_table, get_data_dir

hypothesis_settings.register_profile(
    "spark", max_examples=6, deadline=None, derandomize=True, database=None
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with daylight saving, which must not affect timezone-naive timestamps."""
    return build_session(
        "local[*]",
        {
            # On tables this small, the JVM's optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture(params=["usual limits", "tiny limits"])
def any_limits(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with default thresholds, then with low ones that force the hot-key and large-lookup code paths."""
    with temporary_conf(
        spark, LOW_THRESHOLD_CONF if request.param == "tiny limits" else {}
    ):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in make_edge_case_tables().items():
        pq.write_table(create_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)
