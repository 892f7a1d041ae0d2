import pytest

from plantlytics.session import create_session
from tests.odd_plant import generate_edge_case_tables
from tests.support import STRESS_SETTINGS, create_session_with_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            # The test tables are tiny, so tune only for startup overhead.
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-Xms3g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def pressed(spark):
    """Return a session whose stress settings trigger large-scale code paths on small inputs."""
    return create_session_with_settings(spark, STRESS_SETTINGS)


@pytest.fixture(scope="session", params=["spark", "pressed"])
def either_session(request):
    """Run a test with both sessions to cover an operator's default and hot-key code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def make_source(spark, tmp_path_factory):
    """Return a factory that writes a source folder from lists of rows keyed by table name."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture(scope="session")
def odd_source(make_source):
    return make_source(**generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(make_source):
    return make_source()
