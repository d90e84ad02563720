"""Club transfer graph reports, built from snapshots because the store misses most transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.history.timelines import find_club_moves
from squadledger.operators.graph import page_rank


def summarise_transfer_flows(feed: DataFrame) -> DataFrame:
    """Return the transfer count, total value and latest date per source and destination club."""
    by_club_pair = find_club_moves(feed).groupBy("from_club", "to_club")
    return by_club_pair.agg(
        F.count("*").alias("moves"),
        F.count_distinct("player_id").alias("players"),
        F.sum("market_value").alias("total_value"),
        F.max("snapshot_date").alias("last_move"),
    )


def compute_transfer_page_rank(
    feed: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each club's PageRank, so transfers from higher-ranked clubs carry more weight."""
    clubs = feed.select("club").filter(F.col("club").isNotNull())
    flows = summarise_transfer_flows(feed).select("from_club", "to_club", "moves")
    ranked = page_rank(clubs, flows, iterations, damping)
    return ranked.toDF("club", "pull", "moves_in", "moves_out")
