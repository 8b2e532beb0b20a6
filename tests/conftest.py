import os

import pytest

from epitally import Store, build_session, sizes
from tests.awkward import write_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler, which costs more than it saves on thousands of tiny test jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(params=[0, 10**9], ids=["small batches", "large batches"])
def any_batch_size(request, monkeypatch):
    """Run a test twice: with small-batch handling and monthly partitioning both forced on, then both off."""
    monkeypatch.setattr(sizes, "SMALL_BATCH_RATIO", request.param)
    monkeypatch.setattr(sizes, "FILE_OPEN_BYTES", request.param)


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of realistic input tables with about 80 regions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small input tables covering edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty input tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(data_dir)
    return str(data_dir)
