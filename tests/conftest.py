import os
from contextlib import contextmanager

import pytest

from quadrangle.session import build_session
from tests.support.odd_tables import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.support.compare")

# Force large-scale query plans on small tables: disable broadcast joins, split input files, and
# keep multiple shuffle partitions. Results must not depend on the session time zone.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Enlarge the JVM code cache, since one session compiles thousands of distinct plans.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four cores and allow two attempts per task.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(settings):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def large_scale(configured):
    with configured(LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def odd(odd_folder, large_scale):
    return odd_folder


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def data(request):
    """Return an input directory: sample data, edge cases with large-scale plans, or empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "store")
