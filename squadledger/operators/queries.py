"""Standalone queries that each run one load step on the tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.lookup import UNKNOWN, map_lookup
from squadledger.functions.utc import start_of_day
from squadledger.operators.clean import deduplicate, normalize_money, stamp
from squadledger.operators.enrich import enrich
from squadledger.operators.partitions import in_partitions, partition_values
from squadledger.players import MONEY_COLUMNS
from squadledger.sources.tables import Tables

_IDENTIFYING_COLUMNS = ("player_id", "player_name", "nationality", "snapshot_date")

# Placeholder club values in the source feed, mapped to the contract status they imply.
CLUB_PLACEHOLDERS = {"Unattached": "free_agent", "": None}


def lookup_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feed row's continent, joined from the country mapping."""
    tables = Tables(spark, sf_dir)
    return enrich(
        tables.feed.select(*_IDENTIFYING_COLUMNS),
        tables.mapping,
        "nationality",
        "continent",
    )


def lookup_map_expr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each feed row's contract status from a static mapping, without a join."""
    status = map_lookup(
        F.coalesce("club", F.lit("")), CLUB_PLACEHOLDERS, default="contracted"
    )
    feed = Tables(spark, sf_dir).feed
    return feed.select("player_id", "snapshot_date", "club", status.alias("status"))


def money_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feed row's raw money strings alongside the parsed amounts."""
    raw_df = Tables(spark, sf_dir).feed.select(
        "player_id",
        "snapshot_date",
        F.col("market_value").alias("value_text"),
        F.col("salary").alias("salary_text"),
        *MONEY_COLUMNS,
    )
    return normalize_money(raw_df, MONEY_COLUMNS)


def audit_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed with ``updated_at`` set to the start of each snapshot date."""
    return stamp(Tables(spark, sf_dir).feed, at=start_of_day(F.col("snapshot_date")))


def dedup_ignoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate raw player rows, keeping the latest delivery and counting occurrences."""
    feed = Tables(spark, sf_dir).feed
    return deduplicate(feed, ignore=("snapshot_date", "received_at"), count_as="copies")


def distinct_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct continents in the feed, including null."""
    return partition_values(lookup_enrich(spark, sf_dir), "continent")


def partition_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed rows whose continent is ``Unknown`` or null."""
    return in_partitions(lookup_enrich(spark, sf_dir), "continent", [UNKNOWN, None])
