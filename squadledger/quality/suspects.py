"""Data quality checks for values that load successfully but are probably wrong."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.history.timelines import find_club_moves
from squadledger.operators.joins import broadcast_if_small, join_many_to_one
from squadledger.operators.quantiles import nearest_rank, rank_histogram
from squadledger.operators.similarity import find_similar_texts
from squadledger.runtime.scratch import materialize


def find_unmapped_nationalities(
    feed: DataFrame, mapping: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return nationalities that default to ``Unknown``, with counts and a suggested country.

    The suggestion is the closest mapped country within ``max_distance`` edits, ignoring case and
    surrounding spaces. Ties are broken by name, ascending.
    """
    is_mapped = F.col("nationality") == F.col("country")
    unmatched = feed.filter(F.col("nationality").isNotNull()).join(
        broadcast_if_small(mapping.select("country")), is_mapped, "left_anti"
    )
    counts = unmatched.groupBy("nationality").agg(
        F.count("*").alias("row_count"), F.count_distinct("player_id").alias("players")
    )
    unmapped = materialize(
        counts.withColumn("plain", _normalize_name("nationality"))
    ).rows
    countries = mapping.withColumn("plain", _normalize_name("country"))
    suggestions = (
        find_similar_texts(countries, unmapped, "plain", max_distance=max_distance)
        .join(countries.withColumnRenamed("plain", "text_a"), "text_a")
        .groupBy(F.col("text_b").alias("plain"))
        .agg(F.min(F.struct("distance", "country", "continent")).alias("nearest"))
    )
    return unmapped.join(suggestions, "plain", "left").select(
        *counts.columns,
        F.col("nearest.country").alias("suggested_country"),
        F.col("nearest.continent").alias("suggested_continent"),
        F.col("nearest.distance").alias("distance"),
    )


def find_misspelt_clubs(
    feed: DataFrame, max_distance: int = 2, min_row_ratio: int = 5
) -> DataFrame:
    """Return club names that are probably typos, each with a suggested correction.

    A typo appears as moves to and from a club whose name is within ``max_distance`` edits and has
    at least ``min_row_ratio`` times as many rows. ``false_moves`` counts those moves. The
    candidate with the most moves is suggested, with ties broken by name, ascending.
    """
    club_counts = materialize(feed.groupBy("club").agg(F.count("*").alias("row_count")))
    distance = F.levenshtein("from_club", "to_club", max_distance).alias("distance")
    both_directions = F.array(
        F.struct(F.col("from_club").alias("club"), F.col("to_club").alias("other")),
        F.struct(F.col("to_club").alias("club"), F.col("from_club").alias("other")),
    )
    fuzzy_matches = (
        find_club_moves(feed)
        .select(distance, F.inline(both_directions))
        .filter(F.col("distance") >= 0)
    )
    pairs = materialize(fuzzy_matches.groupBy("club", "other", "distance").count()).rows
    candidates = join_many_to_one(pairs, club_counts, ["club"]).toDF(
        "suggested_club", "club", "distance", "false_moves", "suggested_rows"
    )
    best_match = F.min(
        F.struct(-F.col("false_moves"), "suggested_club", "distance", "false_moves")
    )
    return (
        join_many_to_one(candidates, club_counts, ["club"])
        .filter(F.col("suggested_rows") >= min_row_ratio * F.col("row_count"))
        .groupBy("club", "row_count")
        .agg(
            *(
                best_match[name].alias(name)
                for name in ("suggested_club", "distance", "false_moves")
            )
        )
    )


def find_wrong_unit_values(stored: DataFrame, factor: float = 100) -> DataFrame:
    """Return stored rows whose market value is over ``factor`` times above or below the baseline.

    The baseline is the exact lower median of the positive values stored with the same score.
    """
    value = F.col("market_value")
    median = F.col("peer_median")
    rows = stored.filter(F.col("score").isNotNull() & (value > 0)).select(
        "player_id", "score", "market_value", "updated_at"
    )
    histogram = rows.groupBy("score", "market_value").count()
    ranked = rank_histogram(histogram, ["score"], "market_value")
    peer_stats = ranked.groupBy("score").agg(
        F.sum("count").alias("peer_rows"),
        nearest_rank("market_value", 50).alias("peer_median"),
    )
    direction = F.when(value > factor * median, "high").when(
        value * factor < median, "low"
    )
    return (
        join_many_to_one(rows, materialize(peer_stats), ["score"])
        .select(*rows.columns, "peer_rows", median, direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )


def _normalize_name(column_name: str) -> Column:
    return F.lower(F.trim(column_name))
