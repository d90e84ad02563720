"""Join strategies for large lookup tables and skewed keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import columns
from squadledger.operators.frequent import frequent_items
from squadledger.runtime.caching import cached
from squadledger.runtime.scratch import materialize
from squadledger.runtime.session import get_shuffle_partitions
from squadledger.runtime.sizes import SizedTable, measure

BROADCAST_LIMIT_SETTING = "spark.squadledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# A key is hot if it accounts for at least 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1_000
_TRACKED_KEYS = 10 * MAX_HOT_KEYS

# Target number of right-side rows per salted key in a many-to-many join.
_ROWS_PER_SLICE = 100


def fits_broadcast(table: SizedTable) -> bool:
    """Return whether a table is within the session's broadcast limit."""
    conf = table.rows.sparkSession.conf
    max_bytes = int(conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    return table.byte_size <= max_bytes


def broadcast_if_small(table: DataFrame | SizedTable) -> DataFrame:
    """Return the table's rows, with a broadcast hint if they are within the broadcast limit."""
    table = measure(table)
    return F.broadcast(table.rows) if fits_broadcast(table) else table.rows


def join_many_to_one(
    rows: DataFrame,
    lookup: DataFrame | SizedTable,
    on: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a ``lookup`` that has at most one row per key.

    A small lookup is broadcast. With a large one, rows with hot keys are broadcast-joined to
    their few lookup rows, and only the non-skewed remainder is shuffled. Routing depends only
    on the key, so it is deterministic across task retries.

    Pass an aggregated lookup as a scratch table: its size is known, and Spark can split a skewed
    join partition only if no aggregate feeds it directly. If ``rows`` is expensive to compute,
    pass a cheaper DataFrame with the same hot keys as ``key_source``.
    """
    on, lookup = list(on), measure(lookup)
    if any(
        rows.schema[name].dataType != lookup.rows.schema[name].dataType for name in on
    ):
        raise TypeError(f"the join keys {on} must have the same types on both sides")
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup.rows), on, "left")
    if rows.isStreaming:
        return rows.join(lookup.rows, on, "left")
    is_hot = _build_hot_key_condition(rows if key_source is None else key_source, on)
    return _skew_join(
        rows.filter(is_hot), rows.filter(~is_hot), lookup.rows, on, is_hot
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join two tables that may both be heavily skewed on the same key.

    Spark detects skew in a task's input, but not in its output. Skewed keys are therefore salted
    on the right side, and their left rows are replicated for every salt value.
    """
    on = list(on)
    salt_counts = right.groupBy(*columns(on)).agg(
        F.ceil(F.count("*") / _ROWS_PER_SLICE).alias("_slices")
    )
    skewed_keys = materialize(salt_counts.filter(F.col("_slices") > 1))
    if skewed_keys.row_count == 0:
        skewed_keys.release()
        return left.join(right, on)

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            join_many_to_one(rows, skewed_keys, on)
            .withColumn("_slice", salt)
            .drop("_slices")
        )

    num_salts = F.coalesce("_slices", F.lit(1))
    salted_key = [*on, "_slice"]
    replicated = add_salt(left, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted = add_salt(right, F.pmod(F.xxhash64(*columns(right.columns)), num_salts))
    # An explicit partition count stops AQE from coalescing partitions with little input.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    return (
        replicated.repartition(num_partitions, *columns(salted_key))
        .join(salted, salted_key)
        .drop("_slice")
    )


def filter_groups_having(
    rows: DataFrame, key: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows with non-null keys whose group satisfies an aggregate condition.

    Unlike a window, this never moves a whole group into one task, and when few groups qualify
    only the keys are shuffled.
    """
    group_flags = rows.groupBy(*columns(key)).agg(condition.alias("_qualifies"))
    joined = join_many_to_one(rows, materialize(group_flags.filter("_qualifies")), key)
    return joined.filter("_qualifies").select(*columns(rows.columns))


@contextmanager
def repeated_join(
    rows: DataFrame, on: Sequence[str], largest_lookup: SizedTable
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`join_many_to_one` for successive lookups, shuffling ``rows`` at most once."""
    on = list(on)
    if fits_broadcast(largest_lookup):
        yield lambda lookup: rows.join(F.broadcast(lookup), on, "left")
        return
    is_hot = _build_hot_key_condition(rows, on)
    cold_df = (
        rows.filter(~is_hot)
        .repartition(*columns(on))
        .sortWithinPartitions(*columns(on))
    )
    with cached(cold_df, keep_partitioning=True):
        yield lambda lookup: _skew_join(
            rows.filter(is_hot), cold_df, lookup, on, is_hot
        )


def _skew_join(
    hot_df: DataFrame,
    cold_df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    is_hot: Column,
) -> DataFrame:
    # Safe to broadcast: one lookup row for each of at most MAX_HOT_KEYS keys.
    hot_joined = hot_df.join(F.broadcast(lookup.filter(is_hot)), on, "left")
    return hot_joined.union(cold_df.join(lookup, on, "left"))


def _build_hot_key_condition(rows: DataFrame, on: Sequence[str]) -> Column:
    """Build a predicate matching the hot keys, found with a fixed-size sketch of key hashes."""
    key_hash = F.xxhash64(*columns(on))
    summary = frequent_items(
        rows, {"hashes": key_hash}, MAX_HOT_KEYS, _TRACKED_KEYS
    ).first()
    row_count, candidates = summary or (0, [])
    hot_hashes = [
        item for item, count in candidates if count * MAX_HOT_KEYS >= row_count
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else F.lit(False)
