"""Upserts into a table with one row per player, as an alternative to the append-only store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.history.versions import filter_with_player_id, get_latest_feed_rows
from squadledger.operators.clean import as_utc
from squadledger.operators.partitions import (
    normalize_partition_column,
    in_partitions,
    collect_partition_totals,
)
from squadledger.plans.prepare import clean
from squadledger.plans.spec import RERUNNABLE_PLAYER_LOAD
from squadledger.players import PLAYER_ATTRIBUTES, STORE_SCHEMA
from squadledger.runtime.scratch import materialize
from squadledger.sources.store import ParquetStore, StoreMismatchError


def merge_players(
    roster: DataFrame, incoming: DataFrame, load_time: datetime
) -> DataFrame:
    """Merge two tables that each have one row per player.

    Returns the stored columns plus ``merge_action`` (inserted, updated, unchanged or kept) and
    ``old_continent``. Only inserted and updated rows have ``updated_at`` set to ``load_time``.
    """
    attributes = F.struct(*PLAYER_ATTRIBUTES, "continent")
    joined = roster.select("player_id", attributes.alias("old"), "updated_at").join(
        incoming.select("player_id", attributes.alias("new")), "player_id", "full"
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    keep_existing = action.isin("kept", "unchanged")
    merged = joined.select(
        "player_id",
        F.when(keep_existing, old).otherwise(new).alias("values"),
        F.when(keep_existing, F.col("updated_at"))
        .otherwise(F.lit(as_utc(load_time)))
        .alias("updated_at"),
        action.alias("merge_action"),
        old.continent.alias("old_continent"),
    )
    return merged.select(
        "player_id", "values.*", "updated_at", "merge_action", "old_continent"
    )


def upsert_players(
    store: ParquetStore,
    feed: DataFrame,
    mapping: DataFrame,
    load_time: datetime | None = None,
) -> DataFrame:
    """Upsert each player's latest feed row into ``store``, which has one row per player.

    Only continent partitions that gain, lose or update a player are rewritten, so rerunning with
    the same feed writes nothing. Returns the ``merge_action`` for each ``player_id``.
    """
    roster = _read_roster(store)
    incoming = clean(get_latest_feed_rows(feed), mapping, RERUNNABLE_PLAYER_LOAD)
    incoming = incoming.withColumn("continent", normalize_partition_column("continent"))
    merged = materialize(
        merge_players(roster, incoming, load_time or datetime.now(UTC))
    ).rows
    action = F.col("merge_action")
    affected_continents = F.when(action == "inserted", F.array("continent")).when(
        action == "updated", F.array("continent", "old_continent")
    )
    changed_partitions = collect_partition_totals(
        merged.select(F.explode(affected_continents).alias("continent")), "continent"
    )
    store.replace(
        in_partitions(merged, "continent", changed_partitions).select(
            STORE_SCHEMA.names
        ),
        changed_partitions,
    )
    return merged.select("player_id", "merge_action")


def _read_roster(store: ParquetStore) -> DataFrame:
    """Read the store, raising if a merge would drop any of its columns or overwrite its history."""
    store.check_accepts(STORE_SCHEMA, store.partitions())
    roster = store.read(STORE_SCHEMA)
    if (
        not filter_with_player_id(roster)
        .groupBy("player_id")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        raise StoreMismatchError(f"{store.root} has several rows for a player")
    return roster
