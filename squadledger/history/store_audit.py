"""Reconcile the append-only store with the feed and compute its historical metrics."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadledger.functions.columns import all_not_null, columns_except
from squadledger.functions.utc import day_of
from squadledger.history.versions import (
    filter_with_player_id,
    get_latest_feed_rows,
    get_latest_stored_rows,
)
from squadledger.operators.changes import flag_existing_rows
from squadledger.operators.joins import join_many_to_one
from squadledger.operators.latest import max_row_per_key
from squadledger.operators.ordering import build_calendar
from squadledger.operators.partitions import normalize_partition_column
from squadledger.plans.prepare import clean
from squadledger.plans.spec import PLAYER_LOAD
from squadledger.players import PLAYER_ATTRIBUTES, PLAYER_COLUMNS
from squadledger.runtime.scratch import materialize


def classify_changes(
    feed: DataFrame, mapping: DataFrame, stored: DataFrame
) -> DataFrame:
    """Label each distinct batch row with its load ``outcome``.

    ``new``, ``updated`` and ``null_repeat`` rows are appended, the last only because the load's
    comparison is not null-safe. ``unchanged`` rows are already stored, ``club_only`` rows are club
    changes that the load misses, and ``dropped`` rows have a null continent.
    """
    batch = clean(feed.select(*PLAYER_COLUMNS), mapping, PLAYER_LOAD)
    compared_columns = columns_except(batch, PLAYER_LOAD.not_compared)
    combined = batch.withColumn("is_stored", F.lit(False)).union(
        stored.select(*batch.columns, F.lit(True))
    )
    deduplicated = combined.groupBy(*batch.columns).agg(
        F.bool_or("is_stored").alias("has_copy"),
        F.bool_and("is_stored").alias("only_stored"),
    )
    existing_ids = (
        filter_with_player_id(stored)
        .select("player_id", F.lit(True).alias("is_known"))
        .distinct()
    )
    flagged = deduplicated.filter(~F.col("only_stored"))
    flagged = join_many_to_one(
        flagged, materialize(existing_ids), ["player_id"], key_source=feed
    )
    flagged = flag_existing_rows(flagged, stored, compared_columns, into="has_twin")
    outcome = (
        F.when(F.col("continent").isNull(), "dropped")
        .when(F.col("has_twin") & ~all_not_null(compared_columns), "null_repeat")
        .when(F.col("has_copy"), "unchanged")
        .when(F.col("has_twin"), "club_only")
        .when(F.col("is_known"), "updated")
        .otherwise("new")
    )
    return flagged.select(*batch.columns, outcome.alias("outcome"))


def reconcile(feed: DataFrame, mapping: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile the latest snapshot with the store's current roster, per continent.

    Counts feed-only, store-only, matching and stale players, and sums the market value on each
    side. Players present in the feed are grouped under the feed's continent.
    """
    latest_snapshot = feed.filter(
        F.col("snapshot_date") == feed.agg(F.max("snapshot_date")).scalar()
    )
    attributes = F.struct(*PLAYER_ATTRIBUTES)
    feed_players = clean(
        get_latest_feed_rows(latest_snapshot), mapping, PLAYER_LOAD
    ).select(
        "player_id", attributes.alias("fed"), F.col("continent").alias("fed_continent")
    )
    stored_players = get_latest_stored_rows(stored).select(
        "player_id", attributes.alias("kept"), "continent"
    )
    feed_attrs = F.col("fed")
    stored_attrs = F.col("kept")
    continent = F.when(feed_attrs.isNull(), F.col("continent")).otherwise(
        F.col("fed_continent")
    )
    return (
        feed_players.join(stored_players, "player_id", "full")
        .groupBy(continent.alias("continent"))
        .agg(
            F.count_if(stored_attrs.isNull()).alias("only_feed"),
            F.count_if(feed_attrs.isNull()).alias("only_store"),
            F.count_if(feed_attrs == stored_attrs).alias("same"),
            F.count_if(feed_attrs != stored_attrs).alias("stale"),
            F.zeroifnull(F.sum(feed_attrs.market_value)).alias("feed_value"),
            F.zeroifnull(F.sum(stored_attrs.market_value)).alias("store_value"),
        )
    )


def totals_by_load_day(stored: DataFrame) -> DataFrame:
    """Return player counts and monetary totals per continent as of the end of each UTC load day.

    A player's state is valid from its load day until their next state. States with the same
    interval are aggregated before exploding into load days, avoiding a players-by-days cross
    product. Totals use addition only, so an outlier cannot leave rounding error in later days.
    """
    with_load_day = stored.withColumn("load_day", day_of(F.col("updated_at")))
    load_days = materialize(with_load_day.select("load_day").distinct())
    calendar = build_calendar(load_days.rows).select("load_day", "day_no")
    daily_states = max_row_per_key(
        filter_with_player_id(with_load_day), ["player_id", "load_day"], ["updated_at"]
    )
    player_window = Window.partitionBy("player_id").orderBy("day_no")
    measures = {
        "players": F.count("*"),
        "valued_players": F.count("market_value"),
        "total_value": F.sum("market_value"),
        "total_salary": F.sum("salary"),
    }
    interval_totals = (
        daily_states.join(calendar, "load_day")
        .withColumn(
            "until", F.lead("day_no", default=load_days.row_count).over(player_window)
        )
        .groupBy("continent", "until", "day_no")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    # Accumulate intervals with the same end; each total applies until the next interval starts.
    interval_end_window = Window.partitionBy("continent", "until").orderBy("day_no")
    running_totals = interval_totals.select(
        "continent",
        "day_no",
        F.coalesce(F.lead("day_no").over(interval_end_window), "until").alias(
            "step_end"
        ),
        *(F.sum(name).over(interval_end_window).alias(name) for name in measures),
    )
    return (
        running_totals.withColumn(
            "day_no", F.explode(F.sequence("day_no", F.col("step_end") - 1))
        )
        .join(calendar, "day_no")
        .groupBy("load_day", "continent")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def summarize_daily_loads(stored: DataFrame) -> DataFrame:
    """Count appended rows, duplicates and new players per UTC load day and continent.

    ``repeated_rows`` counts duplicates of a row from the same or an earlier load, ignoring load
    time; compaction removes the same number. ``new_players`` counts IDs stored for the first time.
    """
    group_keys = ["load_day", "continent"]
    with_load_day = stored.withColumn("load_day", day_of(F.col("updated_at")))
    deduplicated = with_load_day.groupBy(*PLAYER_COLUMNS, "continent").agg(
        F.min("load_day").alias("load_day")
    )
    first_load = F.min(F.struct("updated_at", *group_keys)).alias("debut")
    new_players = (
        filter_with_player_id(with_load_day)
        .groupBy("player_id")
        .agg(first_load)
        .select("debut.*")
    )
    dfs_by_kind = {"row": with_load_day, "original": deduplicated, "debut": new_players}
    events = (
        df.select(*group_keys, F.lit(kind).alias("kind"))
        for kind, df in dfs_by_kind.items()
    )
    counts = {kind: F.count_if(F.col("kind") == kind) for kind in dfs_by_kind}
    return (
        reduce(DataFrame.union, events)
        .groupBy(*group_keys)
        .agg(
            counts["row"].alias("rows_appended"),
            (counts["row"] - counts["original"]).alias("repeated_rows"),
            counts["debut"].alias("new_players"),
        )
    )


def store_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the store's row counts per continent before and after a load.

    ``null_rows_after`` counts rows with a null in any column other than ``club``. Accidentally
    rerunning a load would append those rows twice.
    """
    has_null = ~all_not_null(columns_except(after, ["club"]))
    pre_load = before.select(normalize_partition_column("continent").alias("continent"))
    post_load = after.select("continent", has_null.alias("has_null"))
    count_after = F.count("has_null")
    count_before = F.count("*") - count_after
    combined = post_load.unionByName(pre_load, allowMissingColumns=True)
    return combined.groupBy("continent").agg(
        count_before.alias("rows_before"),
        (count_after - count_before).alias("rows_appended"),
        count_after.alias("rows_after"),
        F.count_if("has_null").alias("null_rows_after"),
    )
