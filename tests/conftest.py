import os
from collections import defaultdict

import pytest
from pyspark.sql import SparkSession

from dugout.sources import storage
from tests.messy import generate_messy_tables
from tests.support import write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with Spark's defaults, since jobs must not depend on custom tuning."""
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(tmp_path):
    """Return a function that writes row lists to a data directory; omitted tables are empty."""
    return lambda **tables: write_data(tmp_path / "data", **tables)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def staged(monkeypatch):
    """Capture the DataFrames that jobs stage during a test, grouped by staging path prefix."""
    staged_dfs = defaultdict(list)
    write_table = storage.write_table

    def capture_write(df, path, partition_by=()):
        staged_dfs[os.path.basename(path).rpartition("-")[0]].append(df)
        return write_table(df, path, partition_by)

    monkeypatch.setattr(storage, "write_table", capture_write)
    return staged_dfs
