"""Parquet datasets partitioned by a single column.

A store is plain Parquet that any tool can read. Concurrent writers are not supported. Existing
rows are only ever replaced through Spark's overwrite mode.
"""

import secrets
import uuid
from collections import Counter
from collections.abc import Collection, Iterable
from datetime import UTC, datetime
from functools import reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from squadledger.functions.columns import column, columns
from squadledger.operators.partitions import (
    Partition,
    normalize_partition_column,
    collect_report,
)
from squadledger.runtime.filesystem import (
    VISIBLE_GLOB,
    FileSystem,
    base_name,
    escape_glob,
)
from squadledger.runtime.session import session_defaults
from squadledger.sources.partition_folders import (
    PartitionFolder,
    find_folders,
    folder_prefix,
    partition_of,
)
from squadledger.sources.run_log import RunLog, run_name

# (file count, total size in bytes)
Usage = tuple[int, int]

# Page row limit for sorted files. A point lookup reads about this many rows per value.
_SEARCHABLE_PAGE_ROWS = 2_000

# Reading counts from footers requires Spark's V2 Parquet source, which is disabled by default.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class StoreMismatchError(ValueError):
    """The store's schema or directory layout does not match the data being written."""


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def overwrite(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite the unpartitioned Parquet dataset at ``path`` (full refresh) and read it back.

    Rejects a directory with any other visible content, so a mistyped path cannot destroy it.
    """
    if not path.strip():
        raise ValueError("the target location is blank")
    for name in FileSystem(rows.sparkSession, path).visible_names(path):
        if not (name.startswith("part-") and name.endswith(".parquet")):
            raise StoreMismatchError(
                f"{path} is not one Parquet dataset: it holds {name}"
            )
    rows.write.options(**options).parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


class ParquetStore:
    """A partitioned Parquet dataset at ``root``, which need not exist yet.

    If ``sorted_by`` is set, writes are range-partitioned and sorted by that column, so filters
    on it can skip pages that cannot match.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_column: str,
        sorted_by: str | None = None,
    ):
        self.root = (root or "").strip().rstrip("/")
        if not self.root:
            raise ValueError("the target location is blank")
        self.spark = spark
        self.partition_column = partition_column
        self.sorted_by = sorted_by
        self.files = FileSystem(spark, self.root)
        self.log = RunLog(self.files, f"{self.root}/_runs")

    def partitions(self) -> set[Partition]:
        """Return the partition values that have a directory."""
        return {folder.value for _, folders in self._locate(None) for folder in folders}

    def usage(
        self, partitions: Iterable[object] | None = None
    ) -> dict[Partition, Usage]:
        """Return file count and bytes for each given partition that exists (default: all)."""
        totals: dict[Partition, Usage] = {}
        for _, folders in self._locate(partitions):
            for folder in folders:
                total_files, total_bytes = totals.get(folder.value, (0, 0))
                file_count, size_bytes = self.files.usage(folder.path)
                totals[folder.value] = (
                    total_files + file_count,
                    total_bytes + size_bytes,
                )
        return totals

    def has_files_of(self, file_prefix: str) -> bool:
        """Return whether any partition contains a file appended with this prefix."""
        return bool(
            self.files.find(self.root, f"{VISIBLE_GLOB}/{escape_glob(file_prefix)}-*")
        )

    def schema(self, partitions: Iterable[object] | None = None) -> StructType | None:
        """Return the merged schema of the given partitions (default: all), or None if no files.

        The partition column comes last, as a string. Only Parquet footers are read.
        """
        paths = [
            folder.path for _, folders in self._locate(partitions) for folder in folders
        ]
        if not paths:
            return None
        reader = self.spark.read.options(
            mergeSchema=True, recursiveFileLookup=True, ignoreCorruptFiles=False
        )
        try:
            merged_schema = reader.parquet(*map(escape_glob, paths)).schema
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise
        data_fields = [
            field for field in merged_schema if field.name != self.partition_column
        ]
        return StructType(
            [*data_fields, StructField(self.partition_column, StringType())]
        )

    def check_layout(self) -> None:
        """Raise if the root has visible entries other than this store's partition directories."""
        for name in self.files.visible_names(self.root):
            if not name.startswith(folder_prefix(self.partition_column)):
                raise StoreMismatchError(
                    f"{self.root} is not partitioned by {self.partition_column}: it holds {name}"
                )

    def check_accepts(
        self,
        schema: StructType,
        partitions: Collection[object],
        allow_new_columns: bool = False,
    ) -> None:
        """Raise unless rows with this schema can be appended to these partitions.

        If none of the partitions has files yet, validate against the rest of the store.
        """
        self.check_layout()
        if stored_schema := self.schema(partitions) or self.schema():
            self.check_types(self.data_types(stored_schema), schema, allow_new_columns)

    def check_types(
        self, existing: set[str], schema: StructType, allow_new_columns: bool
    ) -> None:
        """Raise unless ``schema`` is compatible with the ``existing`` :meth:`data_types`."""
        incoming = self.data_types(schema)
        if existing - incoming or (incoming - existing and not allow_new_columns):
            raise StoreMismatchError(
                f"columns differ from the store at {self.root}: "
                f"only stored {sorted(existing - incoming)}, only in the batch {sorted(incoming - existing)}"
            )

    def data_types(self, schema: StructType) -> set[str]:
        """Return a ``name:type`` string for each non-partition column in the schema."""
        return {
            field.simpleString()
            for field in schema
            if field.name != self.partition_column
        }

    def read(
        self,
        schema: StructType | None = None,
        partitions: Iterable[object] | None = None,
        file_name_as: str | None = None,
    ) -> DataFrame:
        """Read the given partitions (default: all).

        A missing partition yields no rows, as does a missing store if ``schema`` is given. An
        unreadable file is an error. ``file_name_as`` names an extra column that holds each row's
        source file name.
        """
        schema = schema or self.schema()
        if schema is None:
            raise FileNotFoundError(
                f"no Parquet files at {self.root}, and no schema was given"
            )
        projection = columns(schema.names)
        empty_df = empty_frame(self.spark, schema)
        if file_name_as:
            projection.append(F.col("_metadata.file_name").alias(file_name_as))
            empty_df = empty_df.withColumn(file_name_as, F.lit(""))
        scans = [
            scan.select(*projection)
            for base_path, folders in self._locate(partitions)
            for scan in self._scans(schema, base_path, folders)
        ]
        return reduce(DataFrame.union, scans) if scans else empty_df

    def row_counts(
        self,
        schema: StructType,
        partitions: Iterable[object],
        file_prefix: str | None = None,
    ) -> Counter[Partition]:
        """Count the rows in each given partition, optionally only in files with ``file_prefix``.

        Only Parquet footers are read.
        """
        column_name = self.partition_column
        counts = Counter()
        file_filter = (
            {"pathGlobFilter": f"{escape_glob(file_prefix)}-*"} if file_prefix else {}
        )
        with session_defaults(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
            # Group by the raw partition column; an expression would prevent aggregate pushdown.
            count_dfs = [
                scan.groupBy(column(column_name))
                .agg(F.count("*").alias("_rows"))
                .select(normalize_partition_column(column_name).cast("string"), "_rows")
                for base_path, folders in self._locate(partitions)
                for scan in self._scans(
                    StructType([schema[column_name]]), base_path, folders, **file_filter
                )
            ]
            if count_dfs:
                for partition, row_count in collect_report(
                    reduce(DataFrame.union, count_dfs)
                ):
                    counts[partition] += row_count
        return counts

    def append(
        self, rows: DataFrame, file_prefix: str = "part", rebalance: bool = True
    ) -> None:
        """Append ``rows`` to their partitions. Empty input writes no data files.

        Pass ``rebalance=False`` to avoid a shuffle when the input is already well partitioned.
        """
        self.finish_rewrites()
        # With the default attempt ID, Hadoop's committer would also commit any task output
        # that a killed job left in the store's temporary directory.
        attempt_id = 1 + secrets.randbelow(2**30)
        (
            self._writer(rows, rebalance)
            .option("mapreduce.job.application.attempt.id", attempt_id)
            .option("mapreduce.output.basename", file_prefix)
            .parquet(self.root, mode="append")
        )

    def rebuild(self, rows: DataFrame) -> None:
        """Overwrite the whole dataset, including its run log. Intended for derived tables."""
        self.check_layout()
        writer = self._writer(rows, rebalance=True).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.root, mode="overwrite")

    def overwrite_partitions(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Run a dynamic partition overwrite. Use only for rows that a rerun can recompute."""
        self.finish_rewrites()
        self._overwrite_partitions(rows, rebalance)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[object],
        run: str | None = None,
        rebalance: bool = True,
    ) -> None:
        """Replace the contents of the given partitions with ``rows``, leaving others unchanged.

        ``rows`` may be derived from this store. They are fully written to a staging directory
        before the partitions are overwritten. If the job is interrupted in between, :meth:`read`
        returns the staged rows and the next writer completes the swap, so no data is lost.
        ``run`` identifies the rewrite in the run log and must not have been staged before.
        """
        self.finish_rewrites()
        target_partitions = set(map(partition_of, partitions))
        if not target_partitions:
            return
        if not all(
            folder.standard for folder in self._folders(self.root, target_partitions)
        ):
            raise StoreMismatchError(
                f"{self.root} has nested or unescaped folders: migrate it first"
            )
        run = run or run_name("rewrite", datetime.now(UTC))
        staging = self.files.new_folder(f"{self.root}/_staging/{uuid.uuid4().hex}")
        try:
            self._writer(rows, rebalance).parquet(staging.path, mode="append")
            staged_partitions = {folder.value for folder in self._folders(staging.path)}
            if unexpected := staged_partitions - target_partitions:
                raise ValueError(
                    f"rows fall outside the partitions to replace: {unexpected}"
                )
        except Exception:
            staging.remove()
            raise
        plan = {
            "staging": base_name(staging.path),
            "partitions": list(target_partitions),
            "filled": list(staged_partitions),
            "schema": rows.schema.jsonValue(),
        }
        self.log.mark(run, "planned", plan)
        self.log.mark(run, "staged")
        self._swap_in(run)
        staging.remove()

    def finish_rewrites(self) -> None:
        """Complete any rewrites that were interrupted after staging."""
        for run in self._pending_rewrites():
            self._swap_in(run)

    def rebalanced(self, rows: DataFrame) -> DataFrame:
        """Coalesce small partitions into few tasks and files, and split large ones across many.

        A small partition that hashes to the same shuffle partition as a large one is split with
        it. Without adaptive query execution, the hint would send each partition to a single task.
        """
        partition_col = column(self.partition_column)
        conf = rows.sparkSession.conf
        if self.sorted_by:
            return rows.repartitionByRange(partition_col, column(self.sorted_by))
        if conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return rows.hint("rebalance", partition_col)
        return rows

    def _swap_in(self, run: str) -> None:
        plan = self.log.details(run, "planned")
        schema = StructType.fromJson(plan["schema"])
        staging_path = self._staging_folder(plan)
        for staged_df in self._scans(schema, staging_path, self._folders(staging_path)):
            self._overwrite_partitions(staged_df, rebalance=False)
        partitions_to_truncate = set(plan["partitions"]) - set(plan["filled"])
        empty_df = empty_frame(self.spark, schema).drop(self.partition_column)
        for folder in self._folders(self.root, partitions_to_truncate):
            empty_df.write.parquet(folder.path, mode="overwrite")
        self.log.mark(run, "swapped")

    def _staging_folder(self, plan: dict[str, Any]) -> str:
        path = f"{self.root}/_staging/{plan['staging']}"
        if {folder.value for folder in self._folders(path)} != set(plan["filled"]):
            raise FileNotFoundError(
                f"the staged rows of an unfinished rewrite are gone: {path}"
            )
        return path

    def _overwrite_partitions(self, rows: DataFrame, rebalance: bool) -> None:
        writer = self._writer(rows, rebalance).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.root, mode="overwrite")

    def _pending_rewrites(self) -> list[str]:
        staged_runs = self.log.runs("staged")
        return sorted(staged_runs - self.log.runs("swapped")) if staged_runs else []

    def _locate(
        self, partitions: Iterable[object] | None
    ) -> list[tuple[str, list[PartitionFolder]]]:
        """Return (base path, partition directories) pairs, using staging for pending rewrites."""
        requested = None if partitions is None else set(map(partition_of, partitions))
        committed = self._folders(self.root, requested)
        staged_locations = []
        for run in self._pending_rewrites():
            plan = self.log.details(run, "planned")
            staging_path = self._staging_folder(plan)
            staged_locations.append(
                (staging_path, self._folders(staging_path, requested))
            )
            committed = [
                folder for folder in committed if folder.value not in plan["partitions"]
            ]
        return [(self.root, committed), *staged_locations]

    def _folders(
        self, base_path: str, partitions: Collection[Partition] | None = None
    ) -> list[PartitionFolder]:
        return find_folders(self.files, base_path, self.partition_column, partitions)

    def _scans(
        self,
        schema: StructType,
        base_path: str,
        folders: list[PartitionFolder],
        **file_filter: str,
    ) -> list[DataFrame]:
        def scan(paths: list[str], **options: str) -> DataFrame:
            reader = self.spark.read.options(
                ignoreCorruptFiles=False, ignoreMissingFiles=False, **file_filter
            )
            return (
                reader.schema(schema)
                .options(**options)
                .parquet(*map(escape_glob, paths))
            )

        def scan_with_partition_value(folder: PartitionFolder) -> DataFrame:
            value = F.lit(folder.value).cast(schema[self.partition_column].dataType)
            return scan([folder.path]).withColumn(self.partition_column, value)

        scans = [
            scan_with_partition_value(folder)
            for folder in folders
            if not folder.standard
        ]
        standard_paths = [folder.path for folder in folders if folder.standard]
        return (
            [scan(standard_paths, basePath=base_path), *scans]
            if standard_paths
            else scans
        )

    def _writer(self, rows: DataFrame, rebalance: bool) -> DataFrameWriter:
        rows = self.rebalanced(rows) if rebalance else rows
        if self.sorted_by:
            sort_columns = (column(self.partition_column), column(self.sorted_by))
            sorted_df = rows.sortWithinPartitions(*sort_columns)
            writer = sorted_df.write.option(
                "parquet.page.row.count.limit", _SEARCHABLE_PAGE_ROWS
            )
        else:
            writer = rows.write
        return writer.partitionBy(self.partition_column)
