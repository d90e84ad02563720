"""Spark session setup for the CLI and tests. Library functions use the caller's session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    # Each sort and aggregate in each task first zeroes a memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Without its native library, Hadoop forks a process per local file, including checksum files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Allows row groups to be read in parallel even in files of only a few megabytes.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and credentials come from the launcher."""
    settings = {**SETTINGS, **(overrides or {})}
    return (
        SparkSession.builder.appName("squadledger").config(map=settings).getOrCreate()
    )


def local_session(
    threads: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session tuned for many small jobs."""
    parallelism_settings = {
        "spark.master": f"local[{threads}]",
        "spark.sql.shuffle.partitions": str(threads),
    }
    return build_session(
        {**LOCAL_SETTINGS, **parallelism_settings, **(overrides or {})}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
