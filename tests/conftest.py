import os
from contextlib import contextmanager

import pytest

from stitchcast.session import get_session
from stitchcast.sources.store import Batch, Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose unintended time zone conversions.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stopping_after(monkeypatch):
    """Return a context manager that fails a job right after it writes the given table."""

    @contextmanager
    def inject_failure(last_table):
        original_write = Batch._write

        def write_then_fail(batch, table, *args):
            path = original_write(batch, table, *args)
            if table == last_table:
                raise InterruptedError("stopped by the test")
            return path

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Batch, "_write", write_then_fail)
            yield

    return inject_failure
