"""Shared fixtures for Spark sessions, input datasets and job results."""

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tapeline.operators.joins import BROADCAST_LIMIT_SETTING
from tapeline.operators.slices import SLICE_COUNT_SETTING
from tapeline.plans import get_all_jobs, writes_tables
from tapeline.session import get_stream_defaults
from tapeline.storage import Folder
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables

# Force small tables through the large-table code paths, in a time zone far from UTC.
CLUSTER_LIKE_SETTINGS = {
    SLICE_COUNT_SETTING: "23",
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
}


def sample_dir(scale="sf0.01"):
    """Return the sample data directory for `scale`. Only tests calling this need TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


class TableSets(dict):
    """Mapping of dataset name to directory. The sample directory is resolved lazily."""

    def __missing__(self, name):
        return {"sample": sample_dir}[name]()


@pytest.fixture(scope="session")
def shared_spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        # Test queries finish too quickly to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            f" -Dderby.stream.error.file={tmp_path_factory.mktemp('derby')}/log"
        ),
    }
    spark = get_stream_defaults("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    yield spark
    spark.stop()


@pytest.fixture
def spark(shared_spark):
    """Yield a per-test session with isolated config, temp views and streaming queries."""
    session = shared_spark.newSession()
    yield session
    for query in session.streams.active:
        query.stop()


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def database_url():
    """Return the JDBC URL of an empty in-memory Derby database in the driver JVM."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="session")
def table_sets(tmp_path_factory):
    return TableSets(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, table_sets):
    return table_sets[request.param]


@pytest.fixture(scope="session")
def job_runs(request, shared_spark, table_sets, tmp_path_factory):
    """Run the jobs for all selected tests concurrently, since a small job uses only one core.

    Maps each (job, dataset) pair to a future holding the results of all its runs. On the edge-case
    ("awkward") dataset, jobs that write tables are run twice against the same output directory.
    """
    jobs = get_all_jobs()
    output_root = tmp_path_factory.mktemp("outputs")

    def run_job(job, dataset):
        session = shared_spark.newSession()
        if dataset != "awkward":
            return [jobs[job](session, table_sets[dataset]).toArrow()]
        for key, value in CLUSTER_LIKE_SETTINGS.items():
            session.conf.set(key, value)
        runs = (
            [{"output_dir": str(output_root / job)}] * 2
            if writes_tables(jobs[job])
            else [{}]
        )
        return [
            jobs[job](session, table_sets[dataset], **options).toArrow()
            for options in runs
        ]

    tests = (test for test in request.session.items if "job_runs" in test.fixturenames)
    test_params = (test.callspec.params for test in tests)
    cases = dict.fromkeys((params["job"], params["data_dir"]) for params in test_params)
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, job, data_dir, job_runs):
    """Return the output of the test's `job` on the tables in `data_dir` as an Arrow table."""
    return job_runs[job, request.node.callspec.params["data_dir"]].result()[0]
