"""Fixtures for the shared Spark session and the jobs' input directories."""

import os
from pathlib import Path

import pytest

from matchlake import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR on which all jobs are run",
    )
    parser.addoption(
        "--seed", type=int, default=11, help="the seed of the awkward tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, request):
    tables = generate_edge_case_tables(request.config.getoption("--seed"))
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session", params=["awkward", "sample"])
def input_dir(request):
    """Return the input directory, parametrized over the edge-case and sample tables."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return str(
        request.getfixturevalue("data_dir") / request.config.getoption("--sample")
    )
