"""Shared fixtures for the Spark session and sample data."""

from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quadlake.session import build_session
from quadlake.sinks.store import TableStore
from quadlake.sources.landed import SCHEMAS, stream_landed
from tests.campus import CampusDataBuilder, make_arrow_table


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Create a session with task retries and a DST time zone to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


@pytest.fixture
def campus() -> CampusDataBuilder:
    return CampusDataBuilder()


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def deliver(spark, campus, tmp_path, configure):
    """Return a function that writes selected campus rows to a new file and streams their table."""
    configure({"spark.sql.shuffle.partitions": "2"})
    file_ids = count()

    def write_and_stream(table: str, *row_indices: int):
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir(exist_ok=True)
        rows = [campus.rows[table][index] for index in row_indices]
        pq.write_table(
            make_arrow_table(SCHEMAS[table], rows), folder / f"{next(file_ids)}.parquet"
        )
        return stream_landed(spark, str(tmp_path), table)

    return write_and_stream
