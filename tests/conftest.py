import os

import pytest

from reelpick.session import build_session, run_concurrently
from reelpick.sources.store import Store
from tests import samples
from tests.event_log import EventLog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with a large UTC offset, since results must not depend on the time zone."""
    settings = {
        "spark.master": "local[8]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
        **EventLog.settings(tmp_path_factory.mktemp("events")),
    }
    session = build_session("reelpick tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(samples.make_edge_case_tables(), [])
    )


@pytest.fixture
def store_with(spark, tmp_path_factory):
    """Return a factory that builds a Store from lists of rows keyed by table name."""
    return lambda **tables: Store(
        spark, samples.write_tables(tmp_path_factory.mktemp("store"), **tables)
    )


@pytest.fixture
def out(store_with):
    return store_with()


@pytest.fixture
def executed(spark):
    """Return an EventLog of the plans and tasks Spark executes during the test."""
    return EventLog(spark)


@pytest.fixture
def on_all_data(spark, sample_dir, odd_dir, empty_dir, executed):
    """Return a function that runs a query on the sample, edge-case and empty datasets.

    It returns the results keyed by data directory, and fails if a physical plan contains an unscalable operator.
    """
    data_dirs = (sample_dir, odd_dir, empty_dir)

    def run(query):
        jobs = (
            lambda data_dir=data_dir: query(spark.newSession(), data_dir).toArrow()
            for data_dir in data_dirs
        )
        results = dict(zip(data_dirs, run_concurrently(spark, *jobs)))
        assert executed.unscalable_steps() == []
        return results

    return run
