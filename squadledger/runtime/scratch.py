"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates the plan's lineage, protects against executor loss, and gives the
optimiser accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from squadledger.runtime.filesystem import FileSystem, OwnFolder, escape_glob
from squadledger.runtime.sizes import SizedTable, estimate_total_bytes

_application_folders: dict[str, OwnFolder] = {}
_scoped_folders: ContextVar[list[OwnFolder]] = ContextVar("made_in_block")


@dataclass(frozen=True)
class ScratchTable(SizedTable):
    """A table materialized to shared storage, with the metrics observed during the write."""

    row_count: int
    measures: dict[str, Any]
    folder: OwnFolder

    def release(self) -> None:
        """Delete the table's files. The rows cannot be read afterwards."""
        self.folder.remove()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. On one machine it may be left unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_get_process_temp_dir().name}"


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(
        prefix="squadledger-", ignore_cleanup_errors=True
    )


def new_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create an empty directory under the Spark application's scratch root on shared storage."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = _create_scratch_folder(
            spark, get_checkpoint_dir(spark), "squadledger"
        )
    folder = _create_scratch_folder(spark, _application_folders[app_id].path, prefix)
    _scoped_folders.get([]).append(folder)
    return folder


def _create_scratch_folder(
    spark: SparkSession, parent_dir: str, prefix: str
) -> OwnFolder:
    return FileSystem(spark, parent_dir).new_folder(
        f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def application_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the wrapped program's scratch directories on exit. Consume its results before then."""
    app_id = spark.sparkContext.applicationId
    outer_root = _application_folders.pop(app_id, None)
    try:
        yield
    finally:
        if current_root := _application_folders.pop(app_id, None):
            current_root.remove()
        if outer_root:
            _application_folders[app_id] = outer_root


@contextmanager
def released_afterwards() -> Iterator[None]:
    """Delete scratch directories created in this context on exit, as long-running jobs require."""
    created_folders: list[OwnFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame, /, **measures: Column) -> ScratchTable:
    """Write ``rows`` to a scratch table, computing the given aggregates in the same pass."""
    spark = rows.sparkSession
    folder = new_folder(spark, "table")
    observation = Observation()
    aggregates = {
        "row_count": F.count("*"),
        "byte_size": estimate_total_bytes(rows.schema),
        **measures,
    }
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    observed_df.write.parquet(f"{folder.path}/rows")
    metrics = dict(observation.get)
    materialized_df = spark.read.schema(rows.schema).parquet(
        f"{escape_glob(folder.path)}/rows"
    )
    row_count = metrics.pop("row_count")
    byte_size = metrics.pop("byte_size")
    return ScratchTable(materialized_df, byte_size, row_count, metrics, folder)


def materialize_steps(
    build_df: Callable[[], DataFrame], /, **measures: Column
) -> ScratchTable:
    """Materialize the result of ``build_df`` and release the intermediate tables it created."""
    with released_afterwards():
        table = materialize(build_df(), **measures)
        _scoped_folders.get().remove(table.folder)
    _scoped_folders.get([]).append(table.folder)
    return table
