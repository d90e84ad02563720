"""Bloom filter screening to identify definitely new batch rows without scanning the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import all_not_null
from squadledger.operators.bloom import build_bloom_filter, probe_bloom_filter
from squadledger.plans.prepare import clean
from squadledger.plans.spec import PLAYER_LOAD
from squadledger.players import STORE_SCHEMA
from squadledger.sources.store import overwrite

VERSION_COLUMNS = tuple(
    name for name in STORE_SCHEMA.names if name not in PLAYER_LOAD.not_compared
)

# Parquet v2 delta-encodes the sorted word indexes, using only a few bits for each.
_COMPACT_PARQUET = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def save_store_bloom_filter(stored: DataFrame, path: str) -> DataFrame:
    """Write and return a Bloom filter of the stored versions, using about two bytes per version.

    The filter only reflects the current state of the store, so rebuild it after each load.
    """
    bloom_filter = build_bloom_filter(
        stored.filter(all_not_null(VERSION_COLUMNS)), VERSION_COLUMNS
    )
    return overwrite(
        bloom_filter.sortWithinPartitions("word_no"), path, **_COMPACT_PARQUET
    )


def screen_versions(
    feed: DataFrame, mapping: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Return the feed's distinct versions with ``maybe_stored``, which is false only for new ones.

    A version containing a null is always new, because the load never matches it to a stored row.
    """
    cleaned = clean(feed, mapping, PLAYER_LOAD).filter(F.col("continent").isNotNull())
    versions = cleaned.select(*VERSION_COLUMNS).distinct()
    probed = probe_bloom_filter(
        versions, bloom_filter, VERSION_COLUMNS, into="maybe_stored"
    )
    return probed.withColumn(
        "maybe_stored", F.col("maybe_stored") & all_not_null(VERSION_COLUMNS)
    )
