import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from halfstar.session import build_session
from halfstar.sources.scratch import materialize
from tests import made_up
from tests.comparing import assert_plan_scales


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        # The tables are so small that the JVM's optimizing JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    return build_session("halfstar tests", "local[*, 2]", spark_conf)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.build_edge_case_tables()
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins shuffle as they would on large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def job_inputs(spark, small_dir, awkward_dir):
    """Return sessions and input directories: typical data with broadcast joins, edge cases with shuffle joins."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return {
        "typical": (spark.newSession(), small_dir),
        "awkward": (no_broadcast_session, awkward_dir),
    }


@pytest.fixture(scope="module", autouse=True)
def started_runs(request, job_inputs, tmp_path_factory):
    """Submit a module's `run` jobs up front, four at a time, since a job on small tables uses only one core."""

    def run_job(job, spark, data_dir, output_dir):
        accepts_output_dir = "output_dir" in inspect.signature(job).parameters
        result = (
            job(spark, data_dir, output_dir)
            if accepts_output_dir
            else job(spark, data_dir)
        )
        assert_plan_scales(result)
        return materialize(result), data_dir, output_dir

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module and "run" in item.fixturenames:
            job, inputs = (
                item.callspec.params["job"],
                job_inputs[item.callspec.params["run"]],
            )
            futures[item] = pool.submit(
                run_job, job, *inputs, str(tmp_path_factory.mktemp("output"))
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["typical", "awkward"])
def run(request, started_runs, job):
    """Return the result, input directory and output directory of the test's `job`."""
    return started_runs[request.node].result()


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
