"""Process right-to-erasure requests by deleting the players' rows from every table."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.operators.joins import join_many_to_one
from squadledger.operators.partitions import collect_partition_totals
from squadledger.plans.maintenance import rewritable_schema
from squadledger.runtime.filesystem import escape_glob
from squadledger.runtime.scratch import ScratchTable, materialize, released_afterwards
from squadledger.sources.run_log import run_name
from squadledger.sources.store import ParquetStore, overwrite

logger = logging.getLogger(__name__)

_KEY = "player_id"
_RECEIPT_SCHEMA = f"{_KEY} bigint, held_in string, rows_removed bigint"

# Directories where interrupted writes can leave data, relative to the table root.
_STAGING_GLOBS = (
    "_staging/*",
    ".spark-staging-*/*",
    "_temporary/*",
    "_temporary/*/_temporary/*",
)


class LeftoverStagingDataError(RuntimeError):
    """Staging directories of interrupted jobs contain erased rows and must be deleted manually."""


def erase_players(
    tables: Mapping[str, ParquetStore], requests: DataFrame, receipts_root: str
) -> DataFrame:
    """Delete each requested ``player_id`` by rewriting its partitions, and return the receipt.

    The receipt lists ``rows_removed`` per requested id and table (``held_in``), including zero
    counts. It is written before any row is deleted, and is reused when an interrupted run is
    retried with the same requests. Null ids are ignored and requests are deduplicated.
    """
    receipts = ParquetStore(requests.sparkSession, receipts_root, "run")
    non_empty_tables = {
        name: table for name, table in tables.items() if rewritable_schema(table)
    }
    with released_afterwards():
        requested_ids = (
            requests.select(_KEY).dropna().distinct().withColumn("_asked", F.lit(True))
        )
        ids = materialize(
            requested_ids, digest=F.zeroifnull(F.bit_xor(F.xxhash64(_KEY)))
        )
        run_kind = f"erasure-{ids.measures['digest'] % 2**64:016x}"
        run = receipts.log.stopped_run(run_kind) or run_name(
            run_kind, datetime.now(UTC)
        )
        receipt_path = f"{receipts.root}/run={run}"
        with receipts.log.running(run):
            counts = {
                name: _count_requested_rows(table, ids)
                for name, table in non_empty_tables.items()
            }
            if not receipts.log.has(run, "counted"):
                overwrite(_build_receipt(ids.rows, list(tables), counts), receipt_path)
                receipts.log.mark(run, "counted")
            for name, table in non_empty_tables.items():
                partitions = collect_partition_totals(
                    counts[name], table.partition_column
                )
                flagged = join_many_to_one(
                    table.read(table.schema(), partitions), ids, [_KEY]
                )
                table.replace(
                    flagged.filter(F.col("_asked").isNull()).drop("_asked"), partitions
                )
            _check_staging_leftovers(tables, ids)
    logger.info(
        "%s erased %d players; the receipt is at %s", run, ids.row_count, receipt_path
    )
    return requests.sparkSession.read.schema(_RECEIPT_SCHEMA).parquet(
        escape_glob(receipt_path)
    )


def _count_requested_rows(table: ParquetStore, ids: ScratchTable) -> DataFrame:
    """Count rows per requested id and partition."""
    matched = join_many_to_one(table.read(), ids, [_KEY]).filter("_asked")
    return materialize(matched.groupBy(_KEY, table.partition_column).count()).rows


def _build_receipt(
    ids: DataFrame, table_names: list[str], table_counts: Mapping[str, DataFrame]
) -> DataFrame:
    zero_counts = ids.select(
        _KEY, F.explode(F.lit(table_names)).alias("held_in"), F.lit(0).alias("count")
    )
    counts = (
        df.select(_KEY, F.lit(name), "count") for name, df in table_counts.items()
    )
    by_table = reduce(DataFrame.union, counts, zero_counts).groupBy(_KEY, "held_in")
    return by_table.agg(F.sum("count").alias("rows_removed"))


def _check_staging_leftovers(
    tables: Mapping[str, ParquetStore], ids: ScratchTable
) -> None:
    staging_dirs = [
        path
        for table in tables.values()
        for pattern in _STAGING_GLOBS
        for path in table.files.find(table.root, pattern)
    ]
    if not staging_dirs:
        return
    reader = ids.rows.sparkSession.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=True
    )
    staged_ids = reader.schema(f"{_KEY} bigint").parquet(
        *map(escape_glob, staging_dirs)
    )
    if not join_many_to_one(staged_ids, ids, [_KEY]).filter("_asked").isEmpty():
        raise LeftoverStagingDataError(
            f"delete what stopped jobs left, then run again: {staging_dirs}"
        )
