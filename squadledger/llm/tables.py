"""Training corpus tables, stored as ``<name>.parquet`` datasets in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """Readers for the tables in a corpus directory."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def embeddings(self) -> DataFrame:
        """The embeddings table: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    @property
    def pages(self) -> DataFrame:
        """The web pages table: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    @property
    def conversations(self) -> DataFrame:
        """The conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._read("conversations")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")
