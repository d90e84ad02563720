"""Streaming jobs that deduplicate rows and append the first occurrence of each to a table.

Duplicates can arrive at any time, so deduplication state can never expire. Instead of copying
every row into a state store, these jobs keep a sorted index of row digests alongside their
checkpoint. A small micro-batch reads a few index pages and does not scan the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from squadledger.functions.columns import columns, columns_except
from squadledger.operators.changes import unseen_rows
from squadledger.operators.clean import deduplicate, normalize_money, stamp
from squadledger.operators.joins import broadcast_if_small
from squadledger.operators.partitions import (
    normalize_partition_column,
    collect_partition_totals,
)
from squadledger.plans.prepare import clean, is_dropped
from squadledger.plans.spec import PLAYER_LOAD, LoadSpec
from squadledger.players import (
    CSV_FIELDS,
    CSV_HEADER,
    FEED_SCHEMA,
    MONEY_COLUMNS,
    PARSED_PLAYER_SCHEMA,
)
from squadledger.runtime.scratch import released_afterwards
from squadledger.sources.csv_files import (
    CsvFiles,
    has_exactly,
    is_part_of_delivery,
    with_file_path,
)
from squadledger.sources.store import ParquetStore
from squadledger.streaming.runner import (
    StreamSettings,
    build_file_stream_reader,
    bind_to_checkpoint,
    list_batch_files,
    start,
)
from squadledger.streaming.seen_rows import RowDigestIndex

STREAM_FILE_PREFIX = "stream"

INGESTED_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        *PARSED_PLAYER_SCHEMA,
        StructField("continent", StringType()),
    ]
)
DEDUPLICATED_SCHEMA = StructType(
    [*PARSED_PLAYER_SCHEMA, FEED_SCHEMA["snapshot_date"], FEED_SCHEMA["received_at"]]
)


def start_incremental_load(
    stream_df: DataFrame,
    lookup_df: DataFrame,
    root: str,
    settings: StreamSettings,
    spec: LoadSpec = PLAYER_LOAD,
) -> StreamingQuery:
    """Append each new version to the store at ``root`` exactly once, timestamped at write time.

    Unlike a batch load, this always uses null-safe equality and keeps one row per version.
    Otherwise the result would depend on micro-batch boundaries.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = ParquetStore(batch_df.sparkSession, root, spec.partition_column)
        _append_new_rows(
            stamp(batch_df, spec.stamp_column),
            store,
            spec.not_compared,
            settings,
            batch_id,
        )

    return start(
        clean(stream_df, lookup_df, spec).filter(~is_dropped(spec)),
        write_batch,
        settings,
    )


def start_deduplication(
    feed: DataFrame, root: str, settings: StreamSettings
) -> StreamingQuery:
    """Parse amounts, deduplicate each snapshot, and append to a table partitioned by snapshot."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = ParquetStore(batch_df.sparkSession, root, "snapshot_date")
        _append_new_rows(batch_df, store, ["received_at"], settings, batch_id)

    return start(normalize_money(feed, MONEY_COLUMNS), write_batch, settings)


def read_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Read the table written by :func:`start_deduplication`."""
    return ParquetStore(spark, root, "snapshot_date").read(DEDUPLICATED_SCHEMA)


def start_csv_ingest(
    landing_dir: str,
    mapping: DataFrame,
    root: str,
    rejected_root: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Ingest roster files from a landing directory, cleaning and deduplicating each file's rows.

    Empty files and files with a non-standard header are instead recorded once at
    ``rejected_root``. Both tables are partitioned by batch ID, so a replay overwrites its own
    partition. A multipart delivery may span several batches. Their IDs are tracked so that a
    later part is deduplicated against only the earlier parts of the same delivery.
    """

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        spark = lines_df.sparkSession
        ingested_store, rejected_store, parts_store = (
            ParquetStore(spark, path, "batch_id")
            for path in (root, rejected_root, f"{root}/_parts")
        )
        with released_afterwards():
            csv_files = CsvFiles.from_text(
                lines_df, list_batch_files(spark, settings, batch_id), landing_dir
            )
            has_valid_header = has_exactly(CSV_HEADER)
            players_df = clean(
                csv_files.only(has_valid_header).rows(CSV_FIELDS), mapping, PLAYER_LOAD
            )
            multipart_ids = (
                csv_files.files.filter(is_part_of_delivery())
                .select("file_id")
                .distinct()
            )
            earlier_batches = _find_earlier_batches(
                parts_store, multipart_ids, batch_id
            )
            for store, df, ignored_columns in (
                (ingested_store, players_df.distinct(), ()),
                (
                    rejected_store,
                    csv_files.only(~has_valid_header).deliveries(),
                    ("file", "header_text"),
                ),
            ):
                if earlier_batches:
                    existing_df = store.read(
                        _with_batch_id(df, batch_id).schema, earlier_batches
                    )
                    earlier_parts_df = existing_df.join(
                        broadcast_if_small(multipart_ids), "file_id", "left_semi"
                    )
                    df = unseen_rows(df, earlier_parts_df, ignored_columns)
                bind_to_checkpoint(store)
                store.overwrite_partitions(
                    _with_batch_id(df, batch_id), rebalance=False
                )
            parts_store.overwrite_partitions(
                _with_batch_id(multipart_ids, batch_id), rebalance=False
            )

    text_df = build_file_stream_reader(mapping.sparkSession, settings).text(
        landing_dir, recursiveFileLookup=True
    )
    return start(with_file_path(text_df), write_batch, settings)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Read the cleaned rows written by :func:`start_csv_ingest`."""
    schema = StructType([*INGESTED_SCHEMA, StructField("batch_id", LongType())])
    return ParquetStore(spark, root, "batch_id").read(schema).drop("batch_id")


def _append_new_rows(
    df: DataFrame,
    store: ParquetStore,
    ignored_columns: Sequence[str],
    settings: StreamSettings,
    batch_id: int,
) -> None:
    """Deduplicate the batch and append the rows that are not already in the store.

    Row comparison is null-safe and excludes ``ignored_columns``.
    """
    index = RowDigestIndex(
        store,
        f"{settings.checkpoint}/seen",
        df.schema,
        columns_except(df, ignored_columns),
    )
    index.catch_up()
    normalized_df = df.withColumn(
        store.partition_column, normalize_partition_column(store.partition_column)
    )
    with index.unseen(deduplicate(normalized_df, ignored_columns)) as new_df:
        store.append(new_df.select(*columns(df.columns)), STREAM_FILE_PREFIX)
        index.note(new_df, batch_id)


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def _find_earlier_batches(
    parts_store: ParquetStore, file_ids: DataFrame, batch_id: int
) -> list[str]:
    """Return the IDs of earlier batches that contained a part of any of these deliveries."""
    if batch_id == 0:
        return []
    parts_df = parts_store.read(_with_batch_id(file_ids, batch_id).schema).filter(
        F.col("batch_id") < batch_id
    )
    return list(
        collect_partition_totals(
            parts_df.join(file_ids, "file_id", "left_semi"), "batch_id"
        )
    )
