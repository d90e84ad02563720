"""Sync a store to a mirror whose partition directories can each be read independently.

Spark omits the partition column from data files, so the mirror is partitioned by a copy of it,
``<column>_folder``, which keeps the original column in every file.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squadledger.functions.columns import column, columns
from squadledger.functions.row_keys import compact_key
from squadledger.operators.partitions import collect_report, collect_partition_totals
from squadledger.runtime.scratch import materialize
from squadledger.sources.run_log import run_name
from squadledger.sources.store import ParquetStore, StoreMismatchError

logger = logging.getLogger(__name__)


def get_mirror_store(store: ParquetStore, root: str) -> ParquetStore:
    """Return the store's mirror at ``root``, which can be on any file system."""
    return ParquetStore(store.spark, root, f"{store.partition_column}_folder")


def sync_mirror(
    store: ParquetStore, root: str, schema: StructType | None = None
) -> DataFrame:
    """Sync the mirror with the store, preserving duplicates, and verify that they match.

    Returns ``rows_added`` and ``rows_removed`` for each partition on either side. Only changed
    partitions are rewritten, or all of them if the schema has changed. The next run completes an
    interrupted one. Without a ``schema``, a store with no files raises an error, so that a
    mistyped path does not empty the mirror.
    """
    mirror = get_mirror_store(store, root)
    mirror.check_layout()

    def read_source(partitions: set | None = None) -> DataFrame:
        rows = store.read(schema, partitions)
        return rows.withColumn(mirror.partition_column, column(store.partition_column))

    source = read_source()
    with mirror.log.running(run_name("mirror", datetime.now(UTC))):
        target = mirror.read(mirror.schema() or source.schema)
        target_partitions = mirror.partitions()
        existing_deltas = _compute_row_deltas(
            read_source(target_partitions), target, store.partition_column
        )
        # Partitions missing from the mirror need no comparison: all their rows are new.
        new_deltas = read_source(store.partitions() - target_partitions).withColumn(
            "_lacking", F.lit(1)
        )
        deltas = existing_deltas.union(
            new_deltas.select(*columns(existing_deltas.columns))
        )
        summary = materialize(_summarise_deltas(deltas, store.partition_column)).rows
        schema_changed = set(target.dtypes) != set(source.dtypes)
        changed = summary.filter(_has_changes() | schema_changed)
        stale_partitions = set(
            collect_partition_totals(changed, store.partition_column)
        )
        # Skip rebalancing: the store's files are already split by partition.
        mirror.replace(read_source(stale_partitions), stale_partitions, None, False)
        remaining_deltas = _compute_row_deltas(
            source, mirror.read(source.schema), store.partition_column
        )
        if mismatches := collect_report(
            _summarise_deltas(remaining_deltas, store.partition_column).filter(
                _has_changes()
            )
        ):
            raise StoreMismatchError(
                f"{mirror.root} still differs from {store.root}: {mismatches}"
            )
    logger.info("rewrote %s in %s", stale_partitions, mirror.root)
    return summary


def _has_changes() -> Column:
    return F.col("rows_added") + F.col("rows_removed") > 0


def _compute_row_deltas(
    source: DataFrame, target: DataFrame, partition_column: str
) -> DataFrame:
    """Return each distinct row's partition and its source count minus its target count.

    Duplicates are aggregated before the shuffle, which is keyed on the whole row to avoid skew.
    """
    combined = source.withColumn("_lacking", F.lit(1)).unionByName(
        target.withColumn("_lacking", F.lit(-1)), allowMissingColumns=True
    )
    key = compact_key(combined.drop(partition_column, "_lacking").schema)
    deltas = combined.groupBy(column(partition_column), *key).agg(
        F.sum("_lacking").alias("_lacking")
    )
    return deltas.select(column(partition_column), "_lacking")


def _summarise_deltas(deltas: DataFrame, partition_column: str) -> DataFrame:
    return deltas.groupBy(column(partition_column)).agg(
        F.sum(F.greatest("_lacking", F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-F.col("_lacking"), F.lit(0))).alias("rows_removed"),
    )
