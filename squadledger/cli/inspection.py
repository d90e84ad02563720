"""Commands that inspect source files, stores and tables without modifying them."""

from pyspark.sql import SparkSession

from squadledger.catalog import get_table_jobs
from squadledger.cli.common import Outcome, open_store, count_by_value
from squadledger.operators.partitions import collect_report
from squadledger.plans.load import find_partial_loads
from squadledger.quality import csv_checks, store_checks
from squadledger.sources.csv_archive import archive_files
from squadledger.sources.csv_files import CsvFiles, write_csv
from squadledger.sources.lookups import read_mapping


def check_csv(spark: SparkSession, *, source: str, output: str) -> Outcome:
    """Write each file's validation status, malformed lines and inferred types; count by status."""
    csv_files = CsvFiles.from_archive(archive_files(spark, source))
    csv_checks.check_files(csv_files).write.parquet(f"{output}/verdicts")
    csv_checks.find_malformed_lines(csv_files).write.parquet(f"{output}/faulty_lines")
    csv_checks.infer_types(csv_files).write.parquet(f"{output}/types")
    return count_by_value(spark.read.parquet(f"{output}/verdicts"), "verdict")


def check_store(spark: SparkSession, *, target: str, mapping: str) -> Outcome:
    """Report the maintenance that each continent partition needs."""
    findings_df = store_checks.check_store(
        open_store(spark, target), read_mapping(spark, mapping)
    )
    return [row.asDict() for row in collect_report(findings_df)]


def runs(spark: SparkSession, *, target: str) -> Outcome:
    """List the runs that wrote to a store and any partial loads that need to be completed."""
    store = open_store(spark, target)
    return {"outcomes": store.log.outcomes(), "half_stored": find_partial_loads(store)}


def report(
    spark: SparkSession,
    *,
    job: str,
    tables: str,
    output: str,
    file_format: str = "parquet",
) -> Outcome:
    """Run a report, check, model or trial load on a directory of tables and write the result."""
    result_df = get_table_jobs()[job](spark, tables)
    if file_format == "csv":
        write_csv(result_df, output)
    else:
        result_df.write.parquet(output)
    return {"output": output, "columns": result_df.columns}


COMMANDS = (check_csv, check_store, runs, report)
