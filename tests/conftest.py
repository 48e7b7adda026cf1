import uuid

import pytest

from tapewright.runtime import start_session
from tapewright.sources.database import Database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a session with a large UTC offset to expose any dependence on the session time zone."""
    session = start_session(
        "local[*]",
        {
            # Thousands of tiny jobs don't benefit from the slower, optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(overrides):
        for name, value in overrides.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def new_database(spark, tmp_path):
    """Return a factory that creates an empty database."""

    def create_database(**options):
        name = f"test_{uuid.uuid4().hex}"
        return Database(spark, name, str(tmp_path / name), **options)

    return create_database


@pytest.fixture
def database(new_database):
    return new_database()
