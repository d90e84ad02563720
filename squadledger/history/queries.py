"""History query entry points, run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.history.history_table import (
    update_history,
    read_history,
    rebuild_history,
)
from squadledger.history.mappings import enrich_as_of_arrival, mapping_changes
from squadledger.history.store_audit import (
    classify_changes,
    summarize_daily_loads,
    reconcile,
    totals_by_load_day,
)
from squadledger.history.timelines import (
    build_change_log,
    forward_fill,
    find_reversions,
)
from squadledger.history.versions import get_current_roster
from squadledger.history.warehouse import Warehouse
from squadledger.plans.working_copies import new_location
from squadledger.sources.tables import Tables


def current_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest version of each player in the append-only store."""
    return get_current_roster(Tables(spark, sf_dir).stored)


def player_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 table of player versions and their validity intervals."""
    root = new_location(spark, "history")
    rebuild_history(Tables(spark, sf_dir).feed, root)
    return read_history(spark, root)


def player_history_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the history from earlier snapshots, then apply the latest one incrementally."""
    feed = Tables(spark, sf_dir).feed
    root = new_location(spark, "history")
    latest_date = F.lit(feed.agg(F.max("snapshot_date")).first()[0])
    rebuild_history(feed.filter(F.col("snapshot_date") < latest_date), root)
    update_history(feed.filter(F.col("snapshot_date") == latest_date), root)
    return read_history(spark, root)


def snapshot_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    return build_change_log(Tables(spark, sf_dir).feed)


def snapshot_gap_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per player and snapshot, with missing values forward-filled per player."""
    return forward_fill(Tables(spark, sf_dir).feed)


def reverted_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return players who reverted to an earlier version, with the date of each reversion."""
    return find_reversions(Tables(spark, sf_dir).feed)


def change_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each distinct row by its outcome in a load of the full feed."""
    tables = Tables(spark, sf_dir)
    return classify_changes(tables.feed, tables.mapping, tables.stored)


def feed_store_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing players, stale players and control totals for latest snapshot vs. store."""
    tables = Tables(spark, sf_dir)
    return reconcile(tables.feed, tables.mapping, tables.stored)


def store_as_of_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return player counts and monetary totals per continent as of the end of each load day."""
    return totals_by_load_day(Tables(spark, sf_dir).stored)


def store_load_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count appended rows, duplicates and new players per load day and continent."""
    return summarize_daily_loads(Tables(spark, sf_dir).stored)


def asof_lookup_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each feed row's continent in the mapping in effect when the row was received."""
    tables = Tables(spark, sf_dir)
    feed = tables.feed.select(
        "player_id", "nationality", "snapshot_date", "received_at"
    )
    return enrich_as_of_arrival(feed, tables.responses)


def lookup_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mapping changes in each fetch, with the number of affected feed rows."""
    tables = Tables(spark, sf_dir)
    return mapping_changes(tables.responses, tables.feed)


def roster_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish earlier snapshots, then the latest, and return facts joined to their dimensions."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse(spark, new_location(spark, "warehouse"))
    is_latest = F.col("snapshot_date") == F.lit(
        tables.feed.agg(F.max("snapshot_date")).first()[0]
    )
    for batch_filter in (~is_latest, is_latest):
        warehouse.publish(tables.feed.filter(batch_filter), tables.mapping)
    return warehouse.read()
