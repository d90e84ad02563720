"""Enrichment from a key-value lookup table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from squadledger.functions.columns import column, columns
from squadledger.functions.lookup import UNKNOWN
from squadledger.operators.joins import fits_broadcast, join_many_to_one
from squadledger.runtime.scratch import materialize
from squadledger.runtime.sizes import measure

_KEY = "_lookup_key"
_VALUE = "_lookup_value"
_LISTED = "_lookup_listed"


def enrich(
    df: DataFrame, lookup: DataFrame, on: str, into: str, default: object = UNKNOWN
) -> DataFrame:
    """Add or replace the column ``into`` with the lookup value for the join key ``on``.

    ``lookup`` has two columns, key and value. Keys must match exactly. A null or unmatched key
    gives ``default``, while a key mapped to null gives null. The row count never changes:
    duplicate pairs are allowed, but a key with conflicting values fails the job.
    """
    if len(lookup.columns) != 2:
        raise ValueError(f"a lookup has a key and a value column, not {lookup.columns}")
    pairs = _cast_keys(lookup.toDF(_KEY, _VALUE), df.schema[on].dataType)
    # The raw pairs give an upper bound on the deduplicated size and need no shuffle to measure.
    unique_lookup = replace(measure(pairs), rows=_deduplicate_keys(pairs))
    if not fits_broadcast(unique_lookup):
        unique_lookup = materialize(unique_lookup.rows)
    joined = join_many_to_one(df.withColumn(_KEY, column(on)), unique_lookup, [_KEY])
    value = F.when(F.col(_LISTED), F.col(_VALUE)).otherwise(F.lit(default))
    output_cols = df.columns if into in df.columns else [*df.columns, into]
    return joined.withColumn(into, value).select(*columns(output_cols))


def _cast_keys(pairs: DataFrame, key_type: DataType) -> DataFrame:
    """Cast keys to ``key_type``, dropping those that do not round-trip, such as 1.7 or '019'."""
    source_type = pairs.schema[_KEY].dataType
    cast_key = F.col(_KEY).try_cast(key_type)
    if source_type == key_type:
        return pairs
    return pairs.filter(cast_key.try_cast(source_type) == F.col(_KEY)).withColumn(
        _KEY, cast_key
    )


def _deduplicate_keys(pairs: DataFrame) -> DataFrame:
    non_null_count = F.count(_VALUE)
    is_consistent = (non_null_count == 0) | (
        (non_null_count == F.count("*")) & (F.min(_VALUE) == F.max(_VALUE))
    )
    message = F.concat(
        F.lit("the lookup has conflicting values for "), F.col(_KEY).cast("string")
    )
    return (
        pairs.filter(F.col(_KEY).isNotNull())
        .groupBy(_KEY)
        .agg(
            F.when(is_consistent, F.max(_VALUE))
            .otherwise(F.raise_error(message))
            .alias(_VALUE)
        )
        .withColumn(_LISTED, F.lit(True))
    )
