"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes the SparkSession, the output of the previous stage, and the corpus directory.
Every stage except the last returns a DataFrame with the ``documents`` schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.llm.exact_dedup import drop_exact_duplicates
from squadledger.llm.jaccard import drop_near_duplicates
from squadledger.llm.language import filter_by_language, train_language_model
from squadledger.llm.mixing import mix_documents
from squadledger.llm.queries import STANDARD_MIX, packing_layout
from squadledger.llm.tables import Corpus
from squadledger.runtime.scratch import materialize_steps


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their text in one of the labeled languages."""
    return filter_by_language(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest document ID in each connected component of the shingle similarity graph."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and truncate documents to match the target source mix. Repeats keep their ID."""
    mixed_df = mix_documents(docs, STANDARD_MIX)
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    previous_output = None
    for _, stage in STAGES:
        stage_output = materialize_steps(partial(stage, spark, docs, sf_dir))
        if previous_output:
            previous_output.release()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
