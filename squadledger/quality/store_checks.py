"""A read-only store health check that reports which maintenance jobs are due."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import is_distinct_from, concat_matching_labels
from squadledger.plans.maintenance import with_due_partition
from squadledger.players import PLAYER_COLUMNS, STORE_SCHEMA
from squadledger.sources.store import ParquetStore


def check_store(
    store: ParquetStore,
    mapping: DataFrame,
    max_duplicate_ratio: float = 0.01,
    min_rows_per_file: int = 100_000,
) -> DataFrame:
    """Report file, row, duplicate and misplaced row counts and the jobs due per continent.

    ``compact`` is due when the fraction of duplicate rows exceeds ``max_duplicate_ratio``, or when
    multiple files average fewer than ``min_rows_per_file`` rows. ``reassign`` is due when the
    current mapping assigns any row to a different partition.
    """
    stored = store.read(STORE_SCHEMA, file_name_as="file")
    file_counts = stored.groupBy("continent").agg(
        F.count_distinct("file").alias("files")
    )
    record_counts = stored.groupBy(*PLAYER_COLUMNS, "continent").count()
    with_target_partition = with_due_partition(
        record_counts, mapping, "nationality", "continent", "due"
    )
    misplaced_count = F.when(
        is_distinct_from(F.col("continent"), F.col("due")), F.col("count")
    )
    partition_stats = (
        with_target_partition.unionByName(file_counts, allowMissingColumns=True)
        .groupBy("continent")
        .agg(
            F.sum("files").alias("files"),
            F.sum("count").alias("row_count"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            F.zeroifnull(F.sum(misplaced_count)).alias("misplaced_rows"),
        )
    )
    has_excess_duplicates = F.col("repeated_rows") > max_duplicate_ratio * F.col(
        "row_count"
    )
    has_small_files = (F.col("files") > 1) & (
        F.col("row_count") < min_rows_per_file * F.col("files")
    )
    job_conditions = {
        "compact": has_excess_duplicates | has_small_files,
        "reassign": F.col("misplaced_rows") > 0,
    }
    return partition_stats.withColumn(
        "jobs_due", concat_matching_labels(job_conditions)
    )
