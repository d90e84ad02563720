"""Point-in-time lookups and change tracking for the country mapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import is_distinct_from
from squadledger.functions.lookup import UNKNOWN
from squadledger.operators.asof import join_as_of
from squadledger.operators.joins import join_many_to_one
from squadledger.operators.ordering import with_successor
from squadledger.runtime.scratch import materialize
from squadledger.sources.lookups import response_mappings, usable_responses


def enrich_as_of_arrival(feed: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``fetch_id`` and ``continent`` from the mapping in effect at ``received_at``.

    Countries missing from that mapping get ``Unknown``, with no fallback to older mappings.
    """
    with_fetch_id = join_as_of(
        feed, "received_at", usable_responses(responses), "fetch_id", "fetched_at"
    )
    entries = response_mappings(responses).select(
        "fetch_id",
        F.col("country").alias("nationality"),
        "continent",
        F.lit(True).alias("listed"),
    )
    joined = join_many_to_one(
        with_fetch_id, materialize(entries), ["fetch_id", "nationality"]
    )
    continent = F.when(F.col("listed"), F.col("continent")).otherwise(UNKNOWN)
    return joined.select(*with_fetch_id.columns, continent.alias("continent"))


def mapping_changes(responses: DataFrame, feed: DataFrame) -> DataFrame:
    """Return countries added, removed or remapped by each usable fetch, with feed row counts."""
    fetch_pairs = with_successor(
        usable_responses(responses), "fetched_at", "fetch_id"
    ).dropna()
    exploded_pairs = fetch_pairs.select(
        F.col("successor.fetch_id").alias("later"),
        F.explode(F.array("fetch_id", "successor.fetch_id")).alias("fetch_id"),
    )
    entry = F.struct("continent")
    is_later_fetch = F.col("fetch_id") == F.col("later")
    compared = (
        response_mappings(responses)
        .join(exploded_pairs, "fetch_id")
        .groupBy("later", "country")
        .agg(
            F.max(F.when(~is_later_fetch, entry)).alias("old"),
            F.max(F.when(is_later_fetch, entry)).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("remapped")
    )
    feed_counts = feed.groupBy(F.col("nationality").alias("country")).count()
    return (
        compared.filter(is_distinct_from(old, new))
        .join(feed_counts, "country", "left")
        .select(
            F.col("later").alias("fetch_id"),
            "country",
            change_type.alias("change_type"),
            old.continent.alias("old_continent"),
            new.continent.alias("new_continent"),
            F.zeroifnull("count").alias("feed_rows"),
        )
    )
