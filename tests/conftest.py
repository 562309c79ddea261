from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import datasets
from viewmill.session import LOCAL_DISK_SETTINGS, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return _get_shared_session(tmp_path_factory.getbasetemp() / "spark")


@cache
def _get_shared_session(scratch: Path) -> SparkSession:
    """Return one SparkSession per process, even if several test directories import the fixture."""
    settings = {
        **LOCAL_DISK_SETTINGS,
        "spark.sql.shuffle.partitions": "3",
        # The JVM's optimizing JIT compiler is not worth its overhead on small inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
        "spark.checkpoint.dir": str(scratch / "shared"),
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone; this one has a DST change in the data's range.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("viewmill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Data directory with a few days of realistic traffic."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small data directory of edge cases: ties, nulls, duplicates and boundary timestamps."""
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), **datasets.generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Data directory with empty tables."""
    return datasets.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize tests over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def finished_jobs(request, spark, data_dir) -> dict:
    """Run the selected tests' jobs concurrently, since each uses only one core on small data."""
    items = (item for item in request.session.items if "result" in item.fixturenames)
    jobs = dict.fromkeys(item.callspec.params["job"] for item in items)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in jobs
        }


@pytest.fixture
def result(finished_jobs, job):
    """Return the output of the parametrized `job` for the current `data_dir`."""
    return finished_jobs[job].result()
