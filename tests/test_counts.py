"""Tests for exact value counts with bounded task size, regardless of table size."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.operators.counts import SLICE_BYTES_SETTING, count_column_values
from squadledger.quality import queries as quality
from squadledger.quality.profiles import audit_money, profile_columns
from tests.compare import assert_matches_sql
from tests.helpers import row_multiset, feed, get_physical_plan
from tests.test_results_match_sql import SQL_BY_JOB


def create_distinct_players(spark, count: int) -> DataFrame:
    df = feed(spark, {}).withColumn(
        "player_id", F.explode(F.sequence(F.lit(1), F.lit(count)))
    )
    return df.withColumn("salary", F.concat(F.lit("€"), "player_id"))


@pytest.mark.parametrize("report", [profile_columns, audit_money])
def test_partition_count_scales_with_cardinality(spark, configure, report):
    configure(SLICE_BYTES_SETTING, 10_000)

    def count_partitions(num_players: int) -> int:
        plan = get_physical_plan(report(create_distinct_players(spark, num_players)))
        return max(map(int, re.findall(r"hashpartitioning\(.*text#\d+, (\d+)\)", plan)))

    assert count_partitions(20_000) >= 8 * count_partitions(2_000)


@pytest.mark.parametrize("players", [1_000, 10_000])
def test_values_per_task_are_bounded(spark, configure, players):
    configure(SLICE_BYTES_SETTING, 10_000)
    counts_df = count_column_values(
        create_distinct_players(spark, players), "snapshot_date", ["player_id"]
    )
    rows_per_task = row_multiset(
        counts_df.withColumn("task", F.spark_partition_id()), "task"
    )
    assert rows_per_task.total() == players and max(rows_per_task.values()) < 400


def test_counts_are_summed_across_slices(spark, configure):
    configure(SLICE_BYTES_SETTING, 10_000)
    id_col = F.col("id")
    name_col = F.when(id_col % 4 == 0, "Ana").when(
        id_col % 4 > 1, id_col.cast("string")
    )
    df = spark.range(0, 2_000, 1, 8).select(
        F.lit(1).alias("day"), name_col.alias("name"), (id_col % 2).alias("age")
    )
    expected = Counter((1, "name", str(n), 1) for n in range(2_000) if n % 4 > 1)
    expected.update([(1, "name", "Ana", 500), (1, "name", None, 500)])
    expected.update([(1, "age", "0", 1_000), (1, "age", "1", 1_000)])
    assert row_multiset(count_column_values(df, "day", ["age", "name"])) == expected


@pytest.mark.parametrize(
    "job", [quality.feed_column_profile, quality.money_format_audit]
)
def test_reports_with_sliced_aggregation_match_sql(spark, awkward_dir, configure, job):
    configure(SLICE_BYTES_SETTING, 2_000)
    result_df = job(spark, awkward_dir)
    assert "_slice" in get_physical_plan(result_df)
    assert_matches_sql(result_df, SQL_BY_JOB[job], awkward_dir)
