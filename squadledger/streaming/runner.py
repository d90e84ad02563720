"""Helpers for reading file streams and running Structured Streaming jobs."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from squadledger.players import FEED_SCHEMA
from squadledger.runtime.filesystem import FileSystem, escape_glob
from squadledger.runtime.session import session_defaults
from squadledger.sources.store import ParquetStore, StoreMismatchError

# For state that grows with the number of players: store it off-heap and checkpoint only changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted disk a plain rename is atomic, and Spark's default manager spawns several processes.
_CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    Attributes:
        checkpoint: Checkpoint directory on shared storage.
        interval: Trigger interval, such as ``"5 minutes"``. If unset, the job processes all
            available data and stops.
        max_batch_bytes: Approximate size limit for each micro-batch when processing a backlog.
    """

    checkpoint: str
    interval: str | None = None
    max_batch_bytes: int = 512 * 1024**3


def build_file_stream_reader(
    spark: SparkSession, settings: StreamSettings
) -> DataStreamReader:
    """Build a stream reader that picks up new files, even those with an old modification time."""
    reader = spark.readStream.option("maxBytesPerTrigger", settings.max_batch_bytes)
    return reader.option("maxFileAge", "36500d")


def read_feed_stream(
    spark: SparkSession, path: str, settings: StreamSettings
) -> DataFrame:
    """Stream feed rows from the Parquet files in a directory or matching a glob."""
    return build_file_stream_reader(spark, settings).schema(FEED_SCHEMA).parquet(path)


def list_batch_files(
    spark: SparkSession, settings: StreamSettings, batch_id: int
) -> DataFrame:
    """Read the URIs of a micro-batch's files from the checkpoint, including empty files."""
    fs = FileSystem(spark, settings.checkpoint)
    offsets = fs.read_text(f"{settings.checkpoint}/offsets/{batch_id}")
    log_offset = json.loads(offsets.splitlines()[-1])["logOffset"]
    log_glob = f"{escape_glob(settings.checkpoint)}/sources/0/{{{log_offset},{log_offset}.compact}}"
    entry = F.from_json("value", "path string, batchId bigint")
    return (
        spark.read.text(log_glob)
        .filter(entry["batchId"] == log_offset)
        .select(entry["path"])
    )


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each batch's new or updated rows and its ID."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", settings.checkpoint)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    is_mounted = FileSystem(stream.sparkSession, settings.checkpoint).scheme == "file"
    with session_defaults(
        stream.sparkSession, _CHECKPOINT_MANAGER_SETTINGS if is_mounted else {}
    ):
        return writer.start()


def bind_to_checkpoint(table: ParquetStore) -> None:
    """Bind a table that relies on batch IDs to the current stream's checkpoint.

    Call this from within a micro-batch. Batch IDs restart at zero with a new checkpoint, so its
    batches would be mistaken for ones already processed.
    """
    query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None or table.log.has(f"stream-{query_id}", "claimed"):
        return
    if table.log.runs("claimed"):
        raise StoreMismatchError(
            f"{table.root} belongs to a stream with another checkpoint"
        )
    table.log.mark(f"stream-{query_id}", "claimed")
