"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from squadledger.operators.joins import BROADCAST_LIMIT_SETTING
from squadledger.operators.quantiles import SLICE_ROWS_SETTING
from squadledger.runtime.scratch import application_scratch
from squadledger.runtime.session import local_session
from squadledger.sources.store import ParquetStore
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import get_physical_plan


def sample_tables_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = local_session(4, {"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    with application_scratch(session):
        yield session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for the duration of one test."""
    original_values = {}

    def set_conf(setting: str, value: object) -> None:
        original_values.setdefault(setting, spark.conf.get(setting, None))
        spark.conf.set(setting, value)

    yield set_conf
    for setting, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force the code paths for tables too large to broadcast or rank in a single slice."""
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure(SLICE_ROWS_SETTING, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Run a test once for the small-table code paths and once for the large-table ones."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def wide_shuffles(configure) -> None:
    """Use many uncoalesced shuffle partitions, as on a cluster, to expose data skew."""
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def root(tmp_path) -> str:
    """Return a store path that does not exist yet."""
    return str(tmp_path / "store")


@pytest.fixture
def remote_root(tmp_path, configure) -> str:
    """Return a ViewFS URI backed by ``tmp_path`` that only Hadoop file systems can open."""
    mount_id = uuid.uuid4().hex
    configure(f"fs.viewfs.mounttable.m{mount_id}.link./data", tmp_path.as_uri())
    return f"viewfs://m{mount_id}/data/remote"


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written as Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def store(spark, root) -> ParquetStore:
    return ParquetStore(spark, root, "continent")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return sample_tables_dir("sf0.1")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
