"""Backfill multiple snapshots in a single load instead of one load per snapshot."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadledger.functions.columns import column, columns, columns_except
from squadledger.functions.utc import day_of
from squadledger.plans.load import PendingLoad, open_batch, resolve_run_name
from squadledger.plans.prepare import is_matchable, clean, stamp_by_snapshot
from squadledger.plans.spec import LoadSpec
from squadledger.sources.store import ParquetStore


def backfill(
    rows: DataFrame,
    lookup: DataFrame,
    root: str,
    spec: LoadSpec,
    snapshot_column: str = "snapshot_date",
) -> DataFrame:
    """Backfill the store as if each snapshot had been loaded on its date, oldest first.

    Incremental loads store a version only when it first appears, so it is enough to keep each
    version's earliest snapshot and compare that with the store once. Rerunning with the same input
    resumes an interrupted run. Returns the ``appended`` row count per snapshot date and partition.
    """
    store = ParquetStore(rows.sparkSession, root, spec.partition_column)
    timestamped = stamp_by_snapshot(clean(rows, lookup, spec), spec, snapshot_column)
    with open_batch(timestamped, spec) as batch:
        earliest_versions = replace(
            batch, rows=_keep_earliest_versions(batch.rows, spec)
        )
        run = resolve_run_name(store, f"backfill-{batch.digest}")
        report = PendingLoad(store, earliest_versions, spec, run).commit()
    snapshot_date = day_of(column(spec.stamp_column)).alias(snapshot_column)
    by_snapshot = report.appended_rows.groupBy(
        snapshot_date, column(spec.partition_column)
    )
    return by_snapshot.agg(F.count("*").alias("appended"))


def _keep_earliest_versions(rows: DataFrame, spec: LoadSpec) -> DataFrame:
    """Keep each version's rows from its earliest snapshot, plus all unmatchable rows.

    The input is already deduplicated, so each window holds one row per snapshot and club.
    """
    window = Window.partitionBy(*columns(columns_except(rows, spec.not_compared)))
    loaded_at = column(spec.stamp_column)
    flagged = rows.withColumn("_is_first", loaded_at == F.min(loaded_at).over(window))
    return flagged.filter(F.col("_is_first") | ~is_matchable(rows, spec)).drop(
        "_is_first"
    )
