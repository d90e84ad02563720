"""Training-data queries that run each operator with default settings on a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadledger.llm.chat import audit_chats, content_part
from squadledger.llm.documents import word_count
from squadledger.llm.exact_dedup import find_exact_duplicates
from squadledger.llm.html_text import extract_text
from squadledger.llm.jaccard import near_duplicate_groups
from squadledger.llm.language import identify_languages, train_language_model
from squadledger.llm.licenses import find_licenses
from squadledger.llm.mixing import MixRecipe, plan_mix, round_robin_weights
from squadledger.llm.neighbours import nearest_neighbours
from squadledger.llm.packing import pack_best_fit
from squadledger.llm.quality import score_quality, train_quality_model
from squadledger.llm.tables import Corpus
from squadledger.llm.tokens import tokenize_documents, word_bpe
from squadledger.runtime.scratch import materialize

SEQUENCE_LENGTH = 2048
STANDARD_MIX = MixRecipe(round_robin_weights([1, 2, 3]), scale=1.0, max_epochs=3)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return near_duplicate_groups(Corpus(spark, sf_dir).documents).drop("text_hash")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = Corpus(spark, sf_dir).embeddings
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the same corpus."""
    documents = Corpus(spark, sf_dir).documents.select("doc_id", "text")
    return score_quality(documents, train_quality_model(documents)).drop("text")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_layout(Corpus(spark, sf_dir).documents)


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(Corpus(spark, sf_dir).documents).drop("text_hash")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    size = word_count(F.col("text")).alias("size")
    sizes_df = materialize(
        Corpus(spark, sf_dir).documents.select("doc_id", "source", size)
    ).rows
    plan_df = plan_mix(sizes_df, STANDARD_MIX, F.col("size"))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's declared licences, or one row with nulls if it declares none."""
    documents = Corpus(spark, sf_dir).documents
    return documents.select("doc_id").join(find_licenses(documents), "doc_id", "left")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    return extract_text(Corpus(spark, sf_dir).pages).select(
        "page_id", "url", "title", "text"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = Corpus(spark, sf_dir).documents.withColumn("held_out", is_held_out)
    model = train_language_model(documents.filter(~F.col("held_out")))
    predictions_df = identify_languages(
        documents.select("doc_id", "held_out", "text"), model
    )
    switch_count = F.greatest(F.size("spans") - 1, F.lit(0)).alias("switches")
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", switch_count
    )


def packing_layout(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with a checksum."""
    chunks_df = tokenize_documents(documents, word_bpe(), SEQUENCE_LENGTH)
    checksummed_df = chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(checksummed_df, SEQUENCE_LENGTH)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations with plain ``text`` turns and return digests of the round trip."""
    parts = F.array(content_part("text", text=F.col("text")))
    return audit_chats(conversations.withColumn("parts", parts))
