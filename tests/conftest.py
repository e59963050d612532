import os
from contextlib import contextmanager, suppress
from types import SimpleNamespace

import pytest

from cabstand.session import build_session, clone_session
from cabstand.sinks.table import Table
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.filesystem import FileSystem
from tests.support import open_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST to expose unintended timestamp conversions."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Each plan runs once on few rows, so the JVM's optimizing compiler costs more than it saves.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1",
        "spark.log.level": "ERROR",
    }
    return build_session("cabstand-tests", os.cpu_count(), settings)


@pytest.fixture(scope="session")
def data_dir():
    """Return the dataset path for end-to-end tests. TEST_DATASET selects the subdirectory of TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATASET", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    with open_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, "test")


@pytest.fixture
def unmerged(spark):
    """Create a session with AQE partition coalescing disabled, so small inputs still span many tasks."""
    return clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.fixture
def stopping(monkeypatch):
    """Simulate a crash: within ``stopping(n)``, a write aborts after n catalog changes or file moves."""

    @contextmanager
    def fail_after(steps):
        fault = SimpleNamespace(happened=False, steps=steps)

        def inject_fault(operation):
            def wrapper(*args):
                fault.happened, fault.steps = fault.steps <= 0, fault.steps - 1
                if fault.happened:
                    raise InterruptedError
                operation(*args)

            return wrapper

        with monkeypatch.context() as patch, suppress(InterruptedError):
            patch.setattr(Table, "_alter", inject_fault(Table._alter))
            patch.setattr(FileSystem, "move_files", inject_fault(FileSystem.move_files))
            yield fault

    return fail_after
