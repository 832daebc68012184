"""Spark session and dataset fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor

import hypothesis
import pytest

from shelftrace.queries.catalog import get_all_queries
from shelftrace.session import local_session
from tests.support.odd_tables import make_edge_case_tables
from tests.support.story import make_scenario_tables
from tests.support.tables import write_tables

# Spark jobs run concurrently with the tests, so per-example deadlines would be flaky.
hypothesis.settings.register_profile(
    "busy", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("busy")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large UTC offset to expose any time zone dependence."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = local_session(cores=8, memory="6g", settings=spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread(spark):
    """Create a session with auto-broadcast joins and partition coalescing disabled to mimic plans for large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Map dataset names to directories: realistic samples, edge cases, a hand-computed scenario and empty tables."""
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
        "larger_sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "story": write_tables(
            tmp_path_factory.mktemp("story"), **make_scenario_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session", autouse=True)
def results(request, spark, spread, datasets):
    """Run the queries of all selected tests that use `result` in a background thread pool."""
    query_keys = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in request.session.items
        if "result" in item.fixturenames
    )

    def run_query(query, dataset):
        session = spread if dataset == "odd" else spark
        return get_all_queries()[query](session, datasets[dataset]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {key: pool.submit(run_query, *key) for key in query_keys}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, query, dataset):
    """Return the result of the test's `query` on its `dataset` as an Arrow table."""
    return results[query, dataset].result()
