import os
from pathlib import Path

import pytest

from roadledger.session import build_session
from roadledger.sources.batches import BatchLog
from tests.support import small_limits_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tight_spark(spark):
    """A session with low thresholds, so a few rows trigger the code paths for hot keys, large graphs and dense areas."""
    return small_limits_session(spark)


@pytest.fixture(params=["default limits", "small limits"])
def any_spark(request, spark):
    return spark if request.param == "default limits" else small_limits_session(spark)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def land(tmp_path_factory):
    """Return a function that writes the given rows as landed tables in a new folder and returns that folder."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("landed"), **tables)


@pytest.fixture
def buckets_read(monkeypatch):
    """Record the table path and bucket number of every bucket read during the test."""
    recorded_reads = set()
    original_read_parts = BatchLog.read_parts

    def spy_read_parts(log, parts):
        recorded_reads.update((log.path, bucket) for _, bucket in parts)
        return original_read_parts(log, parts)

    monkeypatch.setattr(BatchLog, "read_parts", spy_read_parts)
    return recorded_reads
