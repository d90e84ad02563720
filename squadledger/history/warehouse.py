"""Star schema for reporting: a snapshot fact table with club and country dimensions."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squadledger.history.versions import get_snapshot_rows
from squadledger.operators.enrich import enrich
from squadledger.operators.joins import join_many_to_one
from squadledger.operators.partitions import Partition, collect_partition_totals
from squadledger.players import PLAYER_COLUMNS
from squadledger.runtime.scratch import materialize, released_afterwards
from squadledger.runtime.session import get_shuffle_partitions
from squadledger.sources.store import ParquetStore

FACT_SCHEMA = (
    "player_id bigint, player_name string, age int, score int, market_value double, "
    "salary double, club_key bigint, country_key bigint, snapshot_date date"
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per natural key (``member``), including null.

    Each row has a surrogate ``key`` and a ``first_seen`` date.
    """

    table: ParquetStore
    member: str
    key: str
    attributes: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read the published dimension members."""
        string_fields = "".join(
            f"{name} string, " for name in (self.member, *self.attributes)
        )
        return self.table.read(
            StructType.fromDDL(f"{self.key} bigint, {string_fields}first_seen date")
        )

    def extended_by(self, df: DataFrame) -> DataFrame:
        """Return existing members plus new members from ``df``, which get higher surrogate keys.

        New keys are interleaved across hash buckets to avoid generating them in a single task.
        """
        existing = self.read().drop(*self.attributes)
        next_key = existing.agg(F.zeroifnull(F.max(self.key)) + 1).first()[0]
        incoming = df.select(self.member, F.col("snapshot_date").alias("first_seen"))
        members = (
            existing.unionByName(incoming, allowMissingColumns=True)
            .groupBy(self.member)
            .agg(
                F.max(self.key).alias(self.key), F.min("first_seen").alias("first_seen")
            )
        )
        num_buckets = get_shuffle_partitions(df.sparkSession)
        bucket = F.pmod(F.xxhash64(self.member), F.lit(num_buckets))
        bucket_window = Window.partitionBy(bucket).orderBy(
            F.asc_nulls_first(self.key), self.member
        )
        row_index = F.row_number().over(bucket_window).cast("bigint") - 1
        new_key = next_key + row_index * num_buckets + bucket
        return members.withColumn(self.key, F.coalesce(self.key, new_key))

    def save(self, members: DataFrame, snapshot_dates: Collection[Partition]) -> None:
        """Replace the members atomically, so an interruption cannot leave a partial write."""
        self.table.replace(members, {*self.table.partitions(), *snapshot_dates})

    def keyed(self, df: DataFrame) -> DataFrame:
        """Replace natural keys with surrogate keys, treating null and empty string as distinct."""
        key_lookup = self.read().select(
            self._tagged_member().alias(self.member), self.key
        )
        with_join_key = df.withColumn(self.member, self._tagged_member())
        return join_many_to_one(with_join_key, key_lookup, [self.member]).drop(
            self.member
        )

    def _tagged_member(self) -> Column:
        return F.concat_ws("=", F.lit(""), self.member)


class Warehouse:
    """Manages the ``facts``, ``clubs`` and ``countries`` tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        def open_table(name: str, partition_column: str = "first_seen") -> ParquetStore:
            return ParquetStore(spark, f"{root}/{name}", partition_column)

        self.facts = open_table("facts", "snapshot_date")
        self.clubs = Dimension(open_table("clubs"), "club", "club_key")
        self.countries = Dimension(
            open_table("countries"), "nationality", "country_key", ("continent",)
        )

    def publish(self, feed: DataFrame, mapping: DataFrame) -> dict[Partition, int]:
        """Write one fact per player and snapshot, and return the fact count for each snapshot.

        Surrogate keys are stable, and other snapshots' facts are untouched. Republishing a
        snapshot overwrites its partition, so reruns and restarts are idempotent. Dimensions are
        written first to preserve referential integrity at all times.
        """
        with released_afterwards():
            snapshot_rows = materialize(get_snapshot_rows(feed)).rows
            snapshot_totals = collect_partition_totals(snapshot_rows, "snapshot_date")
            self.clubs.save(self.clubs.extended_by(snapshot_rows), snapshot_totals)
            countries = materialize(self.countries.extended_by(snapshot_rows)).rows
            self.countries.save(
                enrich(countries, mapping, "nationality", "continent"), snapshot_totals
            )
            facts = self.countries.keyed(self.clubs.keyed(snapshot_rows))
            self.facts.overwrite_partitions(
                facts.select(*StructType.fromDDL(FACT_SCHEMA).names)
            )
        return {
            snapshot_date: total.row_count
            for snapshot_date, total in snapshot_totals.items()
        }

    def read(self) -> DataFrame:
        """Read the fact table joined to both dimensions."""
        facts = self.facts.read(StructType.fromDDL(FACT_SCHEMA))
        clubs = self.clubs.read().withColumnRenamed("first_seen", "club_first_seen")
        with_clubs = join_many_to_one(facts, clubs, ["club_key"])
        joined = join_many_to_one(
            with_clubs, self.countries.read(), ["country_key"], facts
        )
        dimension_columns = ("continent", "club_key", "country_key", "club_first_seen")
        return joined.select("snapshot_date", *PLAYER_COLUMNS, *dimension_columns)
