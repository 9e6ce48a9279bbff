import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from keyfan import StoredTable
from tests.databases import Derby, DuckDb, Sqlite

# The tests run thousands of tiny jobs, which finish faster with only the JVM's C1 compiler.
JAVA_OPTIONS = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -Duser.timezone=UTC -Dderby.stream.error.file={os.devnull}"


@pytest.fixture(scope="session")
def spark():
    # Allow two attempts per task so that tests can inject a task failure.
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.default.parallelism", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JAVA_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=[DuckDb, Sqlite, Derby])
def any_database(request, spark, tmp_path):
    """Provide one database per connection type: Arrow cursors, plain DB-API cursors and JDBC."""
    return request.param(spark, tmp_path)


@pytest.fixture(params=[DuckDb, Sqlite])
def binding_database(request, spark, tmp_path):
    """Provide each database that can bind parameters on executors, as lookups and caller-supplied keys require."""
    return request.param(spark, tmp_path)


@pytest.fixture
def duck(spark, tmp_path):
    return DuckDb(spark, tmp_path)


@pytest.fixture
def sqlite(spark, tmp_path):
    return Sqlite(spark, tmp_path)


@pytest.fixture
def derby(spark, tmp_path):
    return Derby(spark, tmp_path)


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same stored table on every call, simulating a new run."""
    return lambda: StoredTable(spark, str(tmp_path / "stored"))


@pytest.fixture
def configure(spark):
    """Override session config values for the duration of a test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
