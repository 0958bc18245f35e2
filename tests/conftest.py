import os
import uuid
from functools import cache
from types import SimpleNamespace

import pytest

from tenderlens.queries.statements import statement
from tenderlens.session import build_session
from tests import odd_tables
from tests.comparing import run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tenderlens-tests",
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # Without native libraries, Hadoop spawns a process for each local file and for its checksum file.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Return a directory of small edge-case tables with nulls, duplicates and extreme values."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["tables", "odd"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awards_of():
    """Return a cached loader that computes a directory's scored awards with DuckDB, as plain Python objects."""

    @cache
    def load_scored_awards(tables_dir):
        return [
            SimpleNamespace(**row)
            for row in run_sql(statement("scored"), tables_dir).to_pylist()
        ]

    return load_scored_awards


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex[:12]}"
