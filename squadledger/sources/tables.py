"""Input tables, stored as ``<name>.parquet`` datasets in a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from squadledger.players import FEED_SCHEMA, PLAYER_COLUMNS, STORE_SCHEMA
from squadledger.runtime.filesystem import escape_glob


@dataclass(frozen=True)
class Tables:
    """Table readers that use explicit schemas to avoid a Spark job for schema inference."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def glob(self, name: str) -> str:
        """Return a glob matching only this table. Streams accept it even for a single file."""
        return f"{escape_glob(self.folder)}/{{{name}.parquet}}"

    @property
    def feed(self) -> DataFrame:
        """Successive full roster snapshots, parsed into columns but not cleaned."""
        return self._read("player_feed", FEED_SCHEMA)

    @property
    def players(self) -> DataFrame:
        """The whole feed as one batch, with player columns only and no ingestion metadata."""
        return self.feed.select(*PLAYER_COLUMNS)

    @property
    def stored(self) -> DataFrame:
        """An export of the append-only store, with one row per new version detected by a load."""
        return self._read("stored_players", STORE_SCHEMA)

    @property
    def mapping(self) -> DataFrame:
        """The configured country-to-continent lookup table."""
        return self._read("country_continents", "country string, continent string")

    @property
    def responses(self) -> DataFrame:
        """Raw HTTP responses from the mapping service."""
        schema = "fetch_id bigint, fetched_at timestamp, http_status int, body string"
        return self._read("lookup_responses", schema)

    @property
    def csv_lines(self) -> DataFrame:
        """Archived CSV deliveries, one row per line of text."""
        return self._read(
            "player_csv_lines", "file_id bigint, line_no bigint, line_text string"
        )

    @property
    def erasure_requests(self) -> DataFrame:
        """Data erasure (right to be forgotten) requests from players."""
        return self._read(
            "erasure_requests", "player_id bigint, requested_at timestamp"
        )

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
