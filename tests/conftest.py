import os

import pytest
from pyspark.sql.types import StructType

from tests import awkward_tables
from tests.support import make_arrow_table, write_tables
from tickfolio.operators.skew import ROWS_PER_SHARD_SETTING
from tickfolio.session import build_session
from tickfolio.workspace import session_settings


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.driver.memory": "6g",
        # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from a schema and rows."""

    def build(schema, *rows):
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return spark.createDataFrame(make_arrow_table(struct_type, rows), struct_type)

    return build


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_shards(spark):
    """Lower the hot key threshold so that small inputs exercise the skew-handling code paths."""
    with session_settings(spark, {ROWS_PER_SHARD_SETTING: "3"}):
        yield


@pytest.fixture
def separate_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles still span multiple tasks."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
