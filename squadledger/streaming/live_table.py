"""A merge-on-read Parquet table with one row per key, for efficient streaming upserts."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from squadledger.functions.columns import columns, columns_except, quote
from squadledger.operators.changes import find_candidate_matches, unseen_rows
from squadledger.operators.latest import max_row_per_key
from squadledger.sources.store import ParquetStore
from squadledger.streaming.runner import bind_to_checkpoint

_METADATA_FIELDS = (
    StructField("batch_id", LongType()),
    StructField("is_removed", BooleanType()),
    StructField("layer", StringType()),
)
_SMALL_FILE_BYTES = 8 * 1024 * 1024

# Maximum number of lookup values to push down. Beyond this, few pages would be skipped.
MAX_SEARCHED_VALUES = 1_000
# Spark pushes IN lists up to this length to Parquet as single values, and longer ones as a range.
_VALUES_PER_LIST = 10


class LiveTable:
    """A table at ``root`` made of a ``base`` layer and a ``recent`` layer of later updates.

    Updates only append to the recent layer, so their cost is independent of table size. The
    layers are compacted once the recent layer outgrows the base, which keeps rewrite cost
    proportional to the data appended. A table is bound to one stream's checkpoint, because
    updates are ordered by that stream's batch IDs. Files are sorted by the integer column
    ``lookup_by``, if given.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        tidy_after_files: int = 100,
        lookup_by: str | None = None,
    ):
        self._store = ParquetStore(spark, root, "layer", sorted_by=lookup_by)
        self.log = self._store.log
        self._names = schema.names
        self._stored_schema = StructType([*schema, *_METADATA_FIELDS])
        self._key = list(key)
        self._tidy_after_files = tidy_after_files

    def update(
        self, df: DataFrame, batch_id: int, removed: Column | bool = False
    ) -> None:
        """Upsert rows by key, deleting keys where ``removed`` is true. Replays are idempotent."""
        bind_to_checkpoint(self._store)
        self._store.append(self._in_layer(df, "recent", batch_id, removed))
        self._tidy()

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the table, using ``df`` as the new base layer."""
        self._store.rebuild(self._in_layer(df, "base", batch_id=-1))

    def is_empty(self) -> bool:
        """Return True if no rows have been written to the table."""
        return not self._store.partitions()

    def versions_of(self, batch_df: DataFrame) -> DataFrame:
        """Return all rows, including superseded versions, that match the batch on ``lookup_by``.

        For a small batch, only the pages containing its lookup values are read.
        """
        lookup_key = self._store.sorted_by
        stored_df = self._store.read(self._stored_schema).select(*columns(self._names))
        if self.is_empty():
            return stored_df
        if (row_count := batch_df.count()) > MAX_SEARCHED_VALUES:
            return find_candidate_matches(stored_df, batch_df, [lookup_key], row_count)
        values = {
            str(value)
            for (value,) in batch_df.select(*columns([lookup_key])).dropna().collect()
        }
        in_lists = (
            ", ".join(chunk) for chunk in batched(sorted(values), _VALUES_PER_LIST)
        )
        return stored_df.filter(
            " OR ".join(f"{quote(lookup_key)} IN ({in_list})" for in_list in in_lists)
            or "false"
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current().select(*columns(self._names))

    def merge_layers(self) -> None:
        """Compact all updates into the base layer, which then holds the table as plain Parquet."""
        self._store.replace(
            self._current().withColumn("layer", F.lit("base")), ["base", "recent"]
        )

    def _in_layer(
        self, df: DataFrame, layer: str, batch_id: int, removed: Column | bool = False
    ) -> DataFrame:
        return df.select(
            *columns(self._names),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.lit(removed).alias("is_removed"),
            F.lit(layer).alias("layer"),
        )

    def _tidy(self) -> None:
        file_count, recent_bytes = self._usage("recent")
        if file_count < self._tidy_after_files:
            return
        if recent_bytes >= self._usage("base")[1]:
            self.merge_layers()
        elif recent_bytes < file_count * _SMALL_FILE_BYTES:
            self._store.replace(self._updates(), ["recent"])

    def _usage(self, layer: str) -> tuple[int, int]:
        return self._store.files.usage(f"{self._store.root}/layer={layer}")

    def _updates(self) -> DataFrame:
        recent_df = self._store.read(self._stored_schema, ["recent"])
        return max_row_per_key(recent_df, self._key, ["batch_id"])

    def _current(self) -> DataFrame:
        base_df = self._store.read(self._stored_schema, ["base"])
        updates_df = self._updates()
        unchanged_df = unseen_rows(
            base_df, updates_df, ignore=columns_except(base_df, self._key)
        )
        return unchanged_df.union(updates_df.filter(~F.col("is_removed")))
