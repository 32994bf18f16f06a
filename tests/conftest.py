import os
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from shoptally import build_session
from shoptally.settings import MAX_TASK_ROWS
from shoptally.sources.files import HadoopFileSystem
from tests.support.exports import write_export
from tests.support.messy import generate_messy_tables

pytest.register_assert_rewrite("tests.support.results")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC zone so that jobs that depend on the session time zone fail.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            # On a few hundred rows, compiling a stage takes longer than interpreting it.
            "spark.sql.codegen.wholeStage": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a realistic export with a few thousand orders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def export(tmp_path):
    """Return a function that writes the given tables as this test's export and returns its path."""
    return lambda **tables: write_export(tmp_path / "export", **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides a Spark session setting."""

    @contextmanager
    def override_conf(name: str, value):
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            (
                spark.conf.unset(name)
                if previous_value is None
                else spark.conf.set(name, previous_value)
            )

    return override_conf


@pytest.fixture
def no_broadcasts(setting):
    """Disable automatic broadcast joins so that Spark shuffles both sides, as on large data."""
    with setting("spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.fixture
def tiny_tasks(setting):
    """Lower the per-task row limit to exercise the code paths for oversized groups."""
    with setting(MAX_TASK_ROWS, 40):
        yield


@pytest.fixture
def stopped_before_publishing():
    """Return a context manager that injects and expects a failure between write and commit."""

    @contextmanager
    def fail_before_commit():
        with patch.object(
            HadoopFileSystem, "create_text", side_effect=OSError("stopped by the test")
        ):
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return fail_before_commit
