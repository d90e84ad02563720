"""Helpers for building small synthetic corpora with edge cases that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "id",
    "row",
    "key",
    "group",
    "range",
    "set",
    "rank",
    "before",
    "a.b`c",
)


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi tu re sa ne po"
) -> str:
    """Generate text of random words with one to four syllables each."""
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def documents(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a multi-partition DataFrame of the rows, plus the ``CLASHING_NAMES`` columns."""
    return with_clashing_columns(make_df(spark, schema, list(rows)))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
