"""Shared helpers for document DataFrames: word counts, row keys and sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadledger.functions.columns import column, columns, columns_except
from squadledger.operators.joins import join_many_to_one
from squadledger.runtime.scratch import materialize

# ASCII whitespace, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

_SAMPLE_HASH_RANGE = 2**48
_SAMPLE_MARGIN = 1.25


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+"))).cast(
        "bigint"
    )


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct(*columns(df.columns))


def unpack_row_struct(df: DataFrame, *added_columns: str) -> DataFrame:
    """Expand the ``row`` struct and append ``added_columns``, replacing fields of the same name."""
    field_names = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    )
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names), *added_columns
    )


def select_with_text_hash(
    documents_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``id``, ``text`` and a ``text_hash`` that distinguishes rows with the same id."""
    text = column(text_column).cast("string")
    return documents_df.select(
        column(id_column).alias("id"),
        text.alias("text"),
        F.xxhash64(text).alias("text_hash"),
    )


def filter_kept_documents(
    documents_df: DataFrame, keep_flags_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one full row per id and ``text_hash`` marked as ``kept`` in ``keep_flags_df``.

    The semi join and the deduplication window share a single shuffle on a join key that is
    effectively unique.
    """

    def build_join_key(text_hash: Column) -> Column:
        return F.struct(column(id_column).alias("id"), text_hash.alias("hash")).alias(
            "identity"
        )

    text_hash = F.xxhash64(column(text_column).cast("string"))
    tiebreaker = F.struct(*columns(columns_except(documents_df, [text_column]))).cast(
        "string"
    )
    keyed_df = documents_df.select(
        build_join_key(text_hash),
        F.xxhash64(tiebreaker).alias("rest"),
        row_struct(documents_df).alias("row"),
    )
    kept_keys_df = keep_flags_df.filter("kept").select(
        build_join_key(F.col("text_hash"))
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("rest"))
    ranked_df = keyed_df.join(kept_keys_df, "identity", "left_semi").withColumn(
        "copy_no", row_number
    )
    return unpack_row_struct(ranked_df.filter(F.col("copy_no") == 1))


def sample_texts(texts_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows per non-null ``stratum`` by hashing ``text``.

    Sampling is deterministic, and duplicates do not increase a text's selection probability. Rows
    are prefiltered by hash, so only slightly more than the sample is shuffled.
    """
    hashed_df = texts_df.filter(F.col("text").isNotNull()).select(
        "stratum",
        "text",
        F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_HASH_RANGE)).alias("draw"),
    )
    cutoff = F.lit(
        _SAMPLE_MARGIN * sample_size * _SAMPLE_HASH_RANGE
    ) / F.approx_count_distinct("draw")
    cutoffs = materialize(hashed_df.groupBy("stratum").agg(cutoff.alias("cutoff")))
    candidates_df = join_many_to_one(hashed_df, cutoffs, ["stratum"]).filter(
        F.col("draw") <= F.col("cutoff")
    )
    row_number = F.row_number().over(
        Window.partitionBy("stratum").orderBy("draw", "text")
    )
    ranked_df = candidates_df.distinct().withColumn("place", row_number)
    return ranked_df.filter(F.col("place") <= sample_size).select("stratum", "text")
