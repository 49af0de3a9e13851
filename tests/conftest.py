import os

import pytest

from hyeto.session import start_session
from hyeto.workspace import CHECKPOINT_DIR_KEY, Workspace
from tests.odd_data import (
    write_spatially_skewed_data_set,
    write_empty_data_set,
    write_edge_case_data_set,
)

# Tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "hyeto-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset exposes any accidental use of local time.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def work(spark):
    with Workspace(spark, "test") as workspace:
        yield workspace


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_data_set(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory):
    return write_spatially_skewed_data_set(tmp_path_factory.mktemp("crowded"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_data_set(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir"])
def map_dir(request):
    return request.getfixturevalue(request.param)
