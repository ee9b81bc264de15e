import pytest

from ordermill.session import build_session
from ordermill.sources.topic import FolderTopic
from ordermill.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import sample_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "ordermill-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(base_dir / "tables"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            # Keep small test inputs spread across several tasks, as large inputs would be.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Dates must be UTC regardless of the session time zone; this one has DST and a half-hour offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir():
    """Return a directory with six months of sample data for a small shop."""
    return sample_data_dir()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with ties, boundary values and invalid records."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))
