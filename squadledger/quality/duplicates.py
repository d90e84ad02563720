"""Duplicate player detection and entity resolution, for cases that exact deduplication misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import all_not_null, concat_matching_labels
from squadledger.history.versions import filter_with_player_id
from squadledger.operators.clean import normalize_money
from squadledger.operators.graph import connected_components
from squadledger.operators.joins import (
    filter_groups_having,
    join_many_to_many,
    join_many_to_one,
)
from squadledger.operators.similarity import find_similar_texts
from squadledger.players import MONEY_COLUMNS, PLAYER_ATTRIBUTES, PLAYER_COLUMNS
from squadledger.runtime.scratch import materialize, materialize_steps


def find_duplicate_players(feed: DataFrame) -> DataFrame:
    """Find player ids with multiple rows in a snapshot, and the columns where those rows differ.

    ``kind`` is ``duplicate`` if deduplication leaves one row, ``club_only`` if only the club
    differs, and ``conflict`` otherwise.
    """

    def has_multiple_values(column: str) -> Column:
        return (F.min(column) != F.max(column)) | F.count(column).between(
            1, F.count("*") - 1
        )

    group_keys = ["snapshot_date", "player_id"]
    duplicates = filter_groups_having(
        filter_with_player_id(feed), group_keys, F.count("*") > 1
    )
    parsed = normalize_money(duplicates, MONEY_COLUMNS)
    variant_counts = parsed.groupBy("snapshot_date", *PLAYER_COLUMNS).count()
    player_stats = variant_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("variants"),
        concat_matching_labels(
            {name: has_multiple_values(name) for name in PLAYER_ATTRIBUTES}
        ).alias("differing"),
    )
    kind = (
        F.when(F.col("variants") == 1, "duplicate")
        .when(F.col("differing") == "club", "club_only")
        .otherwise("conflict")
    )
    return player_stats.withColumn("kind", kind)


def find_duplicate_registrations(feed: DataFrame, max_distance: int = 2) -> DataFrame:
    """Find id pairs with similar names and the same nationality, club and age in a snapshot.

    Names are fuzzy-matched once per block rather than per snapshot and id. ``distance`` is the
    pair's minimum edit distance, and ``snapshots`` is the number of snapshots in which they match.
    """
    blocking_keys = ["nationality", "club", "age"]
    eligible_rows = feed.filter(
        all_not_null(["player_id", *blocking_keys]) & (F.col("player_name") != "")
    )
    hashed_rows = eligible_rows.withColumn("block_hash", F.xxhash64(*blocking_keys))

    def build_candidates() -> DataFrame:
        # Most players are the only id in their block and need no comparison.
        candidate_rows = filter_groups_having(
            hashed_rows, ["block_hash"], F.min("player_id") < F.max("player_id")
        )
        grouped = candidate_rows.groupBy(*blocking_keys, "player_name", "player_id")
        # The set is bounded by the number of snapshots, regardless of the group's row count.
        return grouped.agg(F.collect_set("snapshot_date").alias("dates"))

    candidates = materialize_steps(build_candidates).rows

    def alias_candidates(suffix: str) -> DataFrame:
        return candidates.toDF(
            *blocking_keys, f"text_{suffix}", f"id_{suffix}", f"dates_{suffix}"
        )

    id_a, id_b = F.col("id_a"), F.col("id_b")
    similar_names = find_similar_texts(
        candidates, None, "player_name", blocking_keys, max_distance
    )
    with_first_id = join_many_to_many(
        similar_names, alias_candidates("a"), [*blocking_keys, "text_a"]
    )
    matches = (
        join_many_to_many(
            with_first_id, alias_candidates("b"), [*blocking_keys, "text_b"]
        )
        .filter(F.when(F.col("distance") == 0, id_a < id_b).otherwise(id_a != id_b))
        .withColumn("snapshot_date", F.explode(F.array_intersect("dates_a", "dates_b")))
    )
    pairs = matches.groupBy(
        F.least(id_a, id_b).alias("player_id_a"),
        F.greatest(id_a, id_b).alias("player_id_b"),
    )
    return pairs.agg(
        F.min("distance").alias("distance"),
        F.count_distinct("snapshot_date").alias("snapshots"),
    )


def resolve_identities(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Map each id to a canonical ``person_id``, the smallest id in its group, and the group size.

    Ids belong to the same person if they ever share name, nationality and age, directly or
    transitively. Each id is linked only to the smallest id with the same match keys, not pairwise.
    """
    match_keys = ["player_name", "nationality", "age"]
    all_rows = filter_with_player_id(
        feed.select("player_id", *match_keys).union(
            stored.select("player_id", *match_keys)
        )
    )
    distinct_rows = materialize(all_rows.distinct()).rows
    eligible_rows = distinct_rows.filter(
        (F.col("player_name") != "")
        & (F.col("nationality") != "")
        & F.col("age").isNotNull()
    )
    shared_keys = (
        eligible_rows.groupBy(*match_keys)
        .agg(F.min("player_id").alias("lowest"), F.max("player_id").alias("highest"))
        .filter(F.col("lowest") < F.col("highest"))
        .drop("highest")
    )
    edges = join_many_to_one(
        eligible_rows, materialize(shared_keys), match_keys
    ).select("player_id", "lowest")
    components = connected_components(edges).toDF("player_id", "person_id")
    group_sizes = components.groupBy("person_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = group_sizes.withColumn("player_id", F.col("person_id"))
    group_members = join_many_to_one(
        components, group_sizes, ["person_id"]
    ).unionByName(roots)
    player_ids = distinct_rows.select("player_id").distinct()
    return player_ids.join(group_members, "player_id", "left").select(
        "player_id",
        F.coalesce("person_id", "player_id").alias("person_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
