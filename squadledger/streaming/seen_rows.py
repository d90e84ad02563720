"""A row digest index for deduplicating micro-batches against a store without scanning it."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from squadledger.functions.columns import column, columns
from squadledger.runtime.caching import cached
from squadledger.sources.store import ParquetStore
from squadledger.streaming.live_table import LiveTable

_DIGEST_SCHEMA = StructType().add("_lookup", "long").add("_digest", "binary")
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_INDEX_MARKER = ("store", "indexed")


class RowDigestIndex:
    """SHA-256 digests of each stored row's ``dedup_cols``, persisted in a table at ``root``.

    The index records the store's size after each batch. A different size at the next batch means
    that a batch failed midway or another job wrote to the store, so the index is rebuilt.
    """

    def __init__(
        self,
        store: ParquetStore,
        root: str,
        schema: StructType,
        dedup_cols: Sequence[str],
    ):
        self._store = store
        self._schema = schema
        self._compared = dedup_cols
        self._index = LiveTable(
            store.spark, root, _DIGEST_SCHEMA, _DIGEST_SCHEMA.names, lookup_by="_lookup"
        )

    def catch_up(self) -> None:
        """Rebuild the index if it is missing or out of sync with the store."""
        log = self._index.log
        if (
            log.has(*_INDEX_MARKER)
            and log.details(*_INDEX_MARKER) == self._store_size()
        ):
            return
        self._store.check_accepts(self._schema, self._store.partitions())
        distinct_df = (
            self._store.read(self._schema).select(*columns(self._compared)).distinct()
        )
        self._index.rebuild(self._with_digest(distinct_df))
        log.mark(*_INDEX_MARKER, self._store_size())

    @contextmanager
    def unseen(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows not yet in the store, cached for the duration of the block.

        The comparison is null-safe. Digests are kept as extra columns for :meth:`note` to reuse.
        """
        # An index lookup scans the batch several times, so cache it. An empty index is skipped.
        with nullcontext() if self._index.is_empty() else cached(batch_df):
            hashed_df = self._with_digest(batch_df)
            seen_digests = self._index.versions_of(hashed_df).select("_digest")
            # The lookup hash is cheaper to recompute than to shuffle.
            new_df = hashed_df.drop("_lookup").join(
                seen_digests, "_digest", "left_anti"
            )
            with cached(new_df.withColumn("_lookup", self._lookup())) as cached_df:
                yield cached_df

    def note(self, appended_df: DataFrame, batch_id: int) -> None:
        """Index the rows from :meth:`unseen` after they have been appended to the store."""
        self._index.update(appended_df, batch_id)
        self._index.log.mark(*_INDEX_MARKER, self._store_size())

    def _store_size(self) -> dict[str, list[int]]:
        return {name or "": list(usage) for name, usage in self._store.usage().items()}

    def _with_digest(self, df: DataFrame) -> DataFrame:
        digest = F.unhex(F.sha2(F.to_json(self._values(), _TIMESTAMP_OPTIONS), 256))
        return df.withColumns({"_lookup": self._lookup(), "_digest": digest})

    def _lookup(self) -> Column:
        return F.xxhash64(self._values())

    def _values(self) -> Column:
        def normalize_column(name: str) -> Column:
            is_float = isinstance(self._schema[name].dataType, (DoubleType, FloatType))
            # Adding zero normalizes -0.0 to 0.0, so that equal values get the same hash.
            return (column(name) + 0 if is_float else column(name)).alias(name)

        return F.struct(*map(normalize_column, sorted(self._compared)))
