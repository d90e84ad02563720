"""Query entry points that run the approximations on the tables in a directory."""

from pyspark.sql import DataFrame, SparkSession

from squadledger.plans.working_copies import new_location
from squadledger.players import PLAYER_COLUMNS
from squadledger.sketches.change_screen import save_store_bloom_filter, screen_versions
from squadledger.sketches.distinct_players import estimate_players, save_sketches
from squadledger.sketches.distributions import frequent_values, money_percentiles
from squadledger.sources.tables import Tables


def approx_distinct_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct players per snapshot and continent, with totals, from saved sketches."""
    tables = Tables(spark, sf_dir)
    sketches = save_sketches(
        tables.feed, tables.mapping, new_location(spark, "sketches")
    )
    return estimate_players(sketches)


def approx_money_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of market value and salary per snapshot and continent."""
    tables = Tables(spark, sf_dir)
    return money_percentiles(tables.feed, tables.mapping)


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find values that make up about 1% or more of a feed column and may cause data skew."""
    return frequent_values(Tables(spark, sf_dir).feed, PLAYER_COLUMNS)


def approx_change_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the feed's versions against a saved Bloom filter of the store."""
    tables = Tables(spark, sf_dir)
    bloom_filter = save_store_bloom_filter(
        tables.stored, new_location(spark, "summary")
    )
    return screen_versions(tables.feed, tables.mapping, bloom_filter)
