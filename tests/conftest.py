"""Fixtures for the shared Spark session and the test data directories."""

from __future__ import annotations

import io
import os
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

from chatterlens.operators import joins
from chatterlens.session import build_session
from chatterlens.sources import sizes
from tests.odd_tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "chatterlens tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # These three settings only reduce the overhead of running many small jobs locally.
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing."
                "FileSystemBasedCheckpointFileManager"
            ),
            # A half-hour offset with daylight saving exposes results that depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_table_joins(monkeypatch):
    """Force the large-table join strategy: disable broadcasts and salt skewed keys."""
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)


class _ImportCheckingUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "chatterlens"
        ), f"an executor would have to import {module}"
        # Unpickling a class in the process that defined it must not overwrite its methods.
        return (
            (lambda *_: None)
            if name == "_class_setstate"
            else super().find_class(module, name)
        )


@pytest.fixture(autouse=True)
def executors_lack_the_package(monkeypatch):
    """Fail any test whose tasks cannot be deserialized unless executors have the package."""
    original_dumps = CloudPickleSerializer.dumps

    def dumps_with_import_check(serializer, command):
        pickled = original_dumps(serializer, command)
        if not isinstance(command, Broadcast):
            _ImportCheckingUnpickler(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_with_import_check)
