import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target

from keyfold.session import get_session, local_settings
from keyfold.sources.warehouse import Warehouse
from tests.model.data import InputTables
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a time zone with daylight saving time. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = get_session(local_settings(os.cpu_count()) | settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated_tables():
    """The folder of the generated tables at scale 0.01. Tests that need it are skipped where none is named."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR does not name the folder that holds the generated tables"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def sample_data(generated_tables):
    return InputTables(generated_tables)


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Small edge-case tables, with one hot key that accounts for a third of the rows."""
    return InputTables(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def odd_keyed_data(tmp_path_factory):
    """Like `odd_data`, but every pending raw record and every complete dump line has a key."""
    return InputTables(
        write_edge_case_tables(
            tmp_path_factory.mktemp("odd_keyed"), seed=1, keyless_pending=False
        )
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Input tables with a catalog but no records."""
    return InputTables(write_empty_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="module")
def start_jobs(spark, request):
    """Submit the `job` of each selected test in the module to a thread pool, since small jobs leave cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    jobs = [test.callspec.params["job"] for test in tests if "job" in test.fixturenames]
    pool = ThreadPoolExecutor(4)
    yield lambda folder: {
        job: pool.submit(inheritable_thread_target(spark)(job), spark, folder)
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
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
