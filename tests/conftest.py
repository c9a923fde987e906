import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from ludex.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, build_session
from tests import awkward_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "ludex-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A UTC offset that is not a multiple of ten minutes exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def store_dir():
    """Return the directory of the sample crawl data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a directory of small edge-case tables with nulls, ties, duplicates, hot keys and malformed data."""
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_tables.build_tables().items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a directory with an empty version of every input table."""
    folder = tmp_path_factory.mktemp("empty")
    for name in awkward_tables.build_tables():
        write_table(folder / f"{name}.parquet", name, [])
    return str(folder)


@pytest.fixture(params=["store_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def finished_queries():
    return {}


@pytest.fixture
def result(request, spark, data_dir, finished_queries):
    """Return the result of running the test's ``query`` on ``data_dir`` as an Arrow table.

    Small queries spend most of their time waiting, so a test's first parametrized case runs the
    queries for all its cases concurrently.
    """

    def run_query(query):
        return query(spark, data_dir).toArrow()

    def get_group_key(item):
        return item.function, item.callspec.params["data_dir"]

    if request.node not in finished_queries:
        with ThreadPoolExecutor(6) as pool:
            for item in request.session.items:
                if "result" in item.fixturenames and get_group_key(
                    item
                ) == get_group_key(request.node):
                    finished_queries[item] = pool.submit(
                        run_query, item.callspec.params["query"]
                    )
    return finished_queries.pop(request.node).result()


@pytest.fixture
def as_if_huge(spark):
    """Make operators treat every lookup table as too large to broadcast and even small groups as skewed."""
    settings = {
        MAX_BROADCAST_BYTES: "-1",
        MAX_GROUP_ROWS: "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
