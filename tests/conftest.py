import itertools
import os

import pytest

from tests.made_up_tables import make_edge_case_tables, write_tables
from weekcast.session import build_session
from weekcast.sources.versions import CommitLog


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone far from UTC to verify that results are time zone independent."""
    conf = {
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests generate more code than fits in the JVM's default code cache.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Honolulu",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["given_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that simulates a killed job by failing the n-th commit from now, after its files are written."""
    original_commit = CommitLog.commit

    def inject_failure(n: int) -> None:
        call_counter = itertools.count(1)

        def commit_or_fail(commit_log, version, metadata):
            if next(call_counter) == n:
                raise InterruptedError
            original_commit(commit_log, version, metadata)

        monkeypatch.setattr(CommitLog, "commit", commit_or_fail)

    return inject_failure
