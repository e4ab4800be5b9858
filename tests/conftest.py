from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests.support.messy_shop import generate_messy_tables
from tests.support.tables import (
    LARGE_SCALE_CONF,
    configured,
    write_data_dir,
    write_parquet,
)
from tillroll.model import EXPORT_SCHEMA
from tillroll.runtime.session import build_session
from tillroll.sources.store import TableStore
from tillroll.warehouse.catalog import create_warehouse

# Every Hypothesis example runs Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # Skip checksum sidecar files, which would double the cost of writing tiny tables.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(request, spark):
    """Run the test once with the default config, and once with every input treated as too large to broadcast."""
    if request.param == "large plans":
        request.getfixturevalue("large_plans")


@pytest.fixture
def large_plans(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def shared_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def frame(spark, tmp_path):
    """Return a factory that builds Parquet-backed DataFrames from dicts or tuples, using `EXPORT_SCHEMA` by default."""
    file_counter = count()

    def create_df(rows, schema=EXPORT_SCHEMA):
        path = tmp_path / f"frame-{next(file_counter)}.parquet"
        write_parquet(path, rows, schema)
        return spark.read.schema(schema).parquet(str(path))

    return create_df


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "the store"))


@pytest.fixture
def empty_warehouse(store):
    return create_warehouse(store)
