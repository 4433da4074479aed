import os

import pytest

from tests.roughen import write_dirty_copy
from tickerloom.session import build_session
from tickerloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a session that uses multiple partitions even for tiny inputs, in a non-UTC, non-market time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Reduce the overhead that dominates tiny jobs: JIT compilation, plan descriptions and checksum files.
            "spark.sql.ui.explainMode": "simple",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_data(small_data, tmp_path_factory) -> str:
    return write_dirty_copy(small_data, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
