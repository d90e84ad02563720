"""Source and sink queries that run against the input tables in a directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.operators.enrich import enrich
from squadledger.operators.partitions import collect_partition_totals
from squadledger.plans.working_copies import (
    restore_delivery,
    new_location,
    new_store,
    create_store_from_rows,
)
from squadledger.players import CSV_FIELDS, STORE_SCHEMA
from squadledger.sources.store import overwrite
from squadledger.sources.tables import Tables

_MIDYEAR = datetime(2023, 7, 1, tzinfo=UTC)


def partition_scan_optional(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read only the stored partitions for continents that appear in the feed."""
    tables = Tables(spark, sf_dir)
    enriched_df = enrich(tables.feed, tables.mapping, "nationality", "continent")
    affected_partitions = collect_partition_totals(
        enriched_df.filter(F.col("continent").isNotNull()), "continent"
    )
    return create_store_from_rows(tables.stored).read(STORE_SCHEMA, affected_partitions)


def partitioned_append_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a store in three appends: rows loaded before midyear, the rest, and an empty batch."""
    stored_df = Tables(spark, sf_dir).stored
    store = new_store(spark)
    is_before_midyear = F.col("updated_at") < F.lit(_MIDYEAR)
    for predicate in (is_before_midyear, ~is_before_midyear, F.lit(False)):
        store.append(stored_df.filter(predicate))
    return store.read(STORE_SCHEMA)


def parquet_overwrite_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the earliest snapshot, overwrite it with the latest, and return the result."""
    feed = Tables(spark, sf_dir).feed
    roster_path = new_location(spark, "roster")
    min_date, max_date = feed.agg(
        F.min("snapshot_date"), F.max("snapshot_date")
    ).first()
    overwrite(feed.filter(F.col("snapshot_date") == min_date), roster_path)
    return overwrite(feed.filter(F.col("snapshot_date") == max_date), roster_path)
