"""Helpers for building test inputs, injecting failures and inspecting job output."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from squadledger.players import FEED_SCHEMA, PLAYER_SCHEMA, STORE_SCHEMA
from squadledger.sources.run_log import RunLog
from squadledger.sources.store import ParquetStore

# Plan nodes that run outside the JVM or join without a join key.
COSTLY_NODES = "Python|Pandas|Cartesian|NestedLoop"

CONTINENTS = {"Portugal": "Europe", "Côte d'Ivoire": "Africa", "Atlantis": None}

DEFAULT_PLAYER = {
    "player_id": 1,
    "player_name": "Ana",
    "age": 25,
    "nationality": "Portugal",
    "score": 80,
    "club": "A",
    "market_value": "€1M",
    "salary": "€10K",
}


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


def fail(*_args, **_kwargs) -> None:
    raise InjectedFailure("injected by the test")


@contextmanager
def stopping_appends(
    published: str, error: type[Exception] = InjectedFailure
) -> Iterator[None]:
    """Inject and expect a failure after appending only rows matching the ``published`` filter."""
    original_append = ParquetStore.append

    def append_and_fail(store, df, *args, **kwargs):
        original_append(store, df.where(published), *args, **kwargs)
        fail()

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        error, match="injected"
    ):
        monkeypatch.setattr(ParquetStore, "append", append_and_fail)
        yield


@contextmanager
def stopping_before(state: str):
    """Inject and expect a failure just before the job records ``state`` in the run log."""
    original_mark = RunLog.mark

    def mark_or_fail(log, run, new_state, details=None):
        (fail if new_state == state else original_mark)(log, run, new_state, details)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InjectedFailure):
        monkeypatch.setattr(RunLog, "mark", mark_or_fail)
        yield


def day(day_of_month: int) -> datetime:
    """Return midnight UTC on the given day of January 2025."""
    return datetime(2025, 1, day_of_month, tzinfo=UTC)


def make_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def mapping(spark: SparkSession, **overrides: str | None) -> DataFrame:
    return make_df(
        spark, "country string, continent string", (CONTINENTS | overrides).items()
    )


def players(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one raw player row per dict of overrides to ``DEFAULT_PLAYER``."""
    return make_df(
        spark, PLAYER_SCHEMA, [DEFAULT_PLAYER | override for override in overrides]
    )


def feed(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one feed row per dict of overrides to the default player's January snapshot."""
    base = DEFAULT_PLAYER | {"snapshot_date": date(2025, 1, 1), "received_at": day(1)}
    return make_df(spark, FEED_SCHEMA, [base | override for override in overrides])


def stored(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one stored row per dict of overrides to the default player's stored record."""
    base = DEFAULT_PLAYER | {
        "market_value": 1e6,
        "salary": 1e4,
        "continent": "Europe",
        "updated_at": day(1),
    }
    return make_df(spark, STORE_SCHEMA, [base | override for override in overrides])


def write_csv_files(folder: Path, *files: list[str], first_number: int = 1) -> str:
    """Write each list of lines to ``folder`` as ``1.csv``, ``2.csv`` and so on."""
    folder.mkdir(exist_ok=True)
    for file_number, lines in enumerate(files, start=first_number):
        (folder / f"{file_number}.csv").write_bytes("\n".join(lines).encode())
    return str(folder)


def write_unescaped_partitions(df: DataFrame, root: str, column: str) -> None:
    """Write partitions as other tools do: unescaped paths, partition column kept in the files."""
    for value in row_multiset(df, column):
        df.where(F.col(column) == value).write.parquet(
            f"{root}/{column}={value}", mode="append"
        )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with all columns materialized."""
    row_counts = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(row_counts.values()) / row_counts.total()


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, or of values if a single column is given."""
    table = (df.select(*columns) if columns else df).toArrow()
    column_values = [values.to_pylist() for values in table.columns]
    return Counter(column_values[0] if len(columns) == 1 else zip(*column_values))


def data_files(root: str | Path) -> dict[str, int]:
    """Map each non-hidden Parquet file under ``root`` to its modification time."""
    files = {path.relative_to(root): path for path in Path(root).rglob("*.parquet")}
    return {
        str(relative_path): path.stat().st_mtime_ns
        for relative_path, path in files.items()
        if not any(part.startswith(("_", ".")) for part in relative_path.parts)
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(df: DataFrame) -> int:
    """Execute a shuffle-free plan and return the number of rows read by its file scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def unreadable(folder: str | Path) -> Iterator[None]:
    """Temporarily corrupt the existing data files in ``folder`` so that reading them fails."""
    contents = {
        Path(folder, name): Path(folder, name).read_bytes()
        for name in data_files(folder)
    }
    assert contents
    for path, content in contents.items():
        path.write_bytes(b"?" * len(content))
    yield
    for path, content in contents.items():
        path.write_bytes(content)
