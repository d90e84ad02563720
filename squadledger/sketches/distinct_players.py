"""Distinct player counts from HyperLogLog sketches, which merge without rescanning the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import all_not_null
from squadledger.operators.enrich import enrich
from squadledger.sources.store import ParquetStore

# 2^14 buckets: about 8 KB per sketch and a standard error of 0.8%.
_LOG_BUCKETS = 14


def sketch_players(feed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute a row count and an HLL sketch of player ids per snapshot and non-null continent."""
    enriched = enrich(feed, mapping, "nationality", "continent")
    return (
        enriched.filter(all_not_null(["player_id", "continent"]))
        .groupBy("snapshot_date", "continent")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("player_id", _LOG_BUCKETS).alias("sketch"),
        )
    )


def save_sketches(feed: DataFrame, mapping: DataFrame, root: str) -> DataFrame:
    """Overwrite the sketch partitions for the feed's snapshots and return all stored sketches."""
    sketches = sketch_players(feed, mapping)
    store = ParquetStore(feed.sparkSession, root, "snapshot_date")
    store.overwrite_partitions(sketches)
    return store.read(sketches.schema)


def estimate_players(sketches: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct players by snapshot and continent.

    A null in either grouping column marks a total across that column.
    """
    group_cols = ["snapshot_date", "continent"]
    measures = (
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
    )
    subtotals = sketches.groupingSets(
        [group_cols, group_cols[:1], group_cols[1:]], *group_cols
    ).agg(*measures)
    # Unlike a cube, a global aggregate returns the grand total row even for empty input.
    return subtotals.unionByName(sketches.agg(*measures), allowMissingColumns=True)
