import os

import pytest
from pyspark.sql import SparkSession

from streetmill.model import SCHEMAS
from streetmill.operators import shaping, sizing, skew
from streetmill.sources import lookup
from tests.odd_map import make_edge_case_tables
from tests.support import settings, write_tables

# By default Spark would broadcast or coalesce tables this small, hiding how their rows are partitioned.
PLAIN_SHUFFLES = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The JVM's optimizing JIT compiler costs more than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A half-hour UTC offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = (
        SparkSession.builder.master("local[*, 2]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small tables exercise the code paths for large, skewed tables."""
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(shaping, "MAX_INLINE_FIXES", 1)
    monkeypatch.setattr(lookup, "FILE_ROWS", 50)
    monkeypatch.setattr(lookup, "GROUP_ROWS", 10)
    monkeypatch.setattr(skew, "LANE_ROWS", 6)
    monkeypatch.setattr(skew, "PAIRING_LANE_ROWS", 2)


@pytest.fixture
def lopsided(spark, monkeypatch):
    """Yield a skewed DataFrame in which one hot key accounts for a third of the rows."""
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(skew, "LANE_ROWS", 200)
    with settings(spark, PLAIN_SHUFFLES):
        yield spark.range(0, 30_000, numPartitions=40).selectExpr(
            "if(id % 3 = 0, -1, id % 1000) AS key", "id AS step"
        )
