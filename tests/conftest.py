from contextlib import ExitStack

import pytest
from footfall.session import build_session
from tests import odd_rows
from tests.support import write_tables

# On tiny inputs the JVM's optimising compiler costs more time than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    with ExitStack() as cleanup:

        def override_conf(settings: dict[str, str]) -> None:
            for name, value in settings.items():
                cleanup.callback(spark.conf.set, name, spark.conf.get(name))
                spark.conf.set(name, value)

        yield override_conf
