"""Maintenance commands that rewrite or copy a store."""

from datetime import date, timedelta

from pyspark.sql import SparkSession

from squadledger.cli.common import Outcome, open_store
from squadledger.operators.partitions import collect_report
from squadledger.plans import maintenance
from squadledger.plans.erasure import erase_players
from squadledger.plans.migration import migrate_store
from squadledger.plans.mirror import sync_mirror
from squadledger.plans.spec import HEADER_NAMED_PLAYER_LOAD
from squadledger.sources.lookups import read_mapping
from squadledger.sources.store import ParquetStore


def compact(
    spark: SparkSession, *, target: str, continents: list[str] | None = None
) -> Outcome:
    """Remove duplicates appended by reruns and compact small files."""
    store = open_store(spark, target)
    rows_before = store.read().count()
    maintenance.compact(store, continents)
    return {"rows_before": rows_before, "rows_after": store.read().count()}


def reassign(spark: SparkSession, *, target: str, mapping: str) -> Outcome:
    """Reassign stored rows to continent partitions using the current mapping."""
    store = open_store(spark, target)
    move_counts = maintenance.reassign_partitions(store, read_mapping(spark, mapping))
    return [
        {"from": old, "to": new, "moved": count}
        for (old, new), count in move_counts.items()
    ]


def roll_back(spark: SparkSession, *, target: str, day: date | None = None) -> Outcome:
    """Delete the rows loaded on a single day."""
    store = open_store(spark, target)
    removed_df = maintenance.roll_back(store, day=day)
    impact_df = maintenance.rollback_effects(removed_df, store.read(removed_df.schema))
    return [row.asDict() for row in collect_report(impact_df)]


def expire(
    spark: SparkSession,
    *,
    target: str,
    archive: str,
    keep_days: int = maintenance.DEFAULT_RETENTION.days,
) -> Outcome:
    """Archive superseded versions that are past the retention period."""
    retention = timedelta(days=keep_days)
    return {
        "archived": maintenance.archive_old_versions(
            open_store(spark, target), archive, retention
        )
    }


def migrate(spark: SparkSession, *, target: str, output: str) -> Outcome:
    """Copy a store that uses CSV headers as column names to one with the standard schema."""
    source_store = ParquetStore(
        spark, target, HEADER_NAMED_PLAYER_LOAD.partition_column
    )
    return migrate_store(source_store, output)


def erase(
    spark: SparkSession,
    *,
    target: str,
    requests: str,
    receipts: str,
    archive: str | None = None,
    quarantine: str | None = None,
) -> Outcome:
    """Delete all rows for players who requested erasure, and write an audit receipt."""
    run_partitioned_paths = {"archive": archive, "quarantine": quarantine}
    tables = {
        name: ParquetStore(spark, root, "run")
        for name, root in run_partitioned_paths.items()
        if root
    }
    tables["store"] = open_store(spark, target)
    if missing := [
        table.root for table in tables.values() if not table.files.exists(table.root)
    ]:
        raise FileNotFoundError(f"nothing to erase from at {missing}")
    receipt_df = erase_players(tables, spark.read.parquet(requests), receipts)
    return dict(collect_report(receipt_df.groupBy("held_in").sum("rows_removed")))


def mirror(spark: SparkSession, *, target: str, copy: str) -> Outcome:
    """Sync the store to a mirror whose directories can each be read independently."""
    changes_df = sync_mirror(open_store(spark, target), copy)
    return [row.asDict() for row in collect_report(changes_df)]


COMMANDS = (compact, reassign, roll_back, expire, migrate, erase, mirror)
