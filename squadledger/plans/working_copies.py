"""Working copies on shared storage, for testing write jobs against exported tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.functions.utc import day_of
from squadledger.operators.ordering import build_calendar
from squadledger.runtime.scratch import new_folder
from squadledger.sources.csv_archive import restore_files
from squadledger.sources.store import ParquetStore

_ROWS_PER_TASK = 5_000_000


def new_location(spark: SparkSession, name: str) -> str:
    """Return a scratch path that does not exist yet."""
    return f"{new_folder(spark, 'work').path}/{name}"


def new_store(spark: SparkSession, partition_column: str = "continent") -> ParquetStore:
    """Return an empty store at a new scratch path."""
    return ParquetStore(spark, new_location(spark, "store"), partition_column)


def create_store_from_rows(
    df: DataFrame, partition_column: str = "continent"
) -> ParquetStore:
    """Create a store seeded with the rows of ``df``."""
    store = new_store(df.sparkSession, partition_column)
    store.append(df, rebalance=False)
    return store


def create_store_with_load_layout(stored: DataFrame) -> ParquetStore:
    """Copy exported rows to a store with the layout loads produce: one file per day and continent.

    If any day has many millions of rows, every day is split into the same number of hash buckets,
    each written to its own files.
    """
    with_day = stored.withColumn("day", day_of(F.col("updated_at")))
    daily_counts = with_day.groupBy("day").count()
    num_days, max_daily_rows = daily_counts.agg(
        F.count("*"), F.zeroifnull(F.max("count"))
    ).first()
    num_buckets = 1 + max_daily_rows // _ROWS_PER_TASK
    partition_id = F.col("day_no") * num_buckets + F.pmod(
        F.hash(*stored.columns), F.lit(num_buckets)
    )
    repartitioned = with_day.join(build_calendar(daily_counts), "day").repartitionById(
        max(num_days * num_buckets, 1), partition_id
    )
    store = new_store(stored.sparkSession)
    writer = repartitioned.select(*stored.columns).write.option("maxRecordsPerFile", 0)
    writer.partitionBy(store.partition_column).parquet(store.root)
    return store


def restore_delivery(archive: DataFrame) -> str:
    """Restore archived CSV deliveries as files in a new directory and return its path."""
    delivery_dir = new_location(archive.sparkSession, "delivery")
    restore_files(archive, delivery_dir)
    return delivery_dir
