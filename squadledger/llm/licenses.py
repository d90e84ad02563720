"""Detect licence notices in documents using only built-in Spark functions.

Texts and templates are split into short overlapping windows. Matching windows on MinHash LSH bands
yields candidate templates and the estimated start of each notice in the text. Candidates are then
verified by exact containment: the fraction of the template's word shingles found at that position.

The template bands are broadcast, so candidate generation is a single pass over the texts that
shuffles only the hits. Only documents with a hit are tokenised a second time.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadledger.llm.documents import select_with_text_hash
from squadledger.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from squadledger.operators.joins import broadcast_if_small
from squadledger.runtime.scratch import ScratchTable, materialize

SHINGLE_WORDS = 3


@dataclass(frozen=True)
class BandingSettings:
    """Settings for MinHash LSH banding.

    A window of ``window`` shingles starts every ``stride`` words, and each band has ``rows``
    hashes. The number of bands is derived so that the false negative probability is at most
    ``miss_chance``, even for a window that shares only one shingle with a template.
    """

    window: int = 4
    stride: int = 3
    rows: int = 1
    miss_chance: float = 0.001

    def __post_init__(self):
        if not (
            1 <= self.stride < self.window
            and self.rows >= 1
            and 0 < self.miss_chance < 1
        ):
            raise ValueError(
                "windows must overlap, bands need a row, and a chance lies in (0, 1)"
            )

    @property
    def least_similarity(self) -> float:
        """The Jaccard similarity of two full windows that share one shingle."""
        return 1 / (2 * self.window - 1)

    @property
    def bands(self) -> int:
        """The minimum number of bands that satisfies ``miss_chance``."""
        band_miss_prob = 1 - self.least_similarity**self.rows
        return math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob))

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two windows with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    min_containment: float = 0.85,
    banding: BandingSettings = BandingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``license``, ``terms`` and ``containment`` per document and detected licence.

    The full text is tokenised into case-insensitive runs of letters and digits. ``containment`` is
    the fraction of a template's shingles found in a single span slightly longer than the template.
    Only the best match in each licence family is returned, including ties.

    Null or empty texts, texts without a licence notice, and empty input produce no rows. Rows with
    the same id, including null, are treated as one document. Other columns are not read.
    """
    template_table = _build_template_table(documents.sparkSession, templates)
    texts = select_with_text_hash(documents, id_column, text_column).select(
        F.struct("id", "text_hash").alias("document"), "text"
    )
    candidates = materialize(_find_candidates(texts, template_table.rows, banding))
    matches = _compute_containment(texts, candidates, template_table).filter(
        F.col("containment") >= min_containment
    )
    by_license = matches.groupBy("document.id", "family", "license", "terms")
    rank = F.rank().over(
        Window.partitionBy("id", "family").orderBy(F.desc("containment"))
    )
    return (
        by_license.agg(F.max("containment").alias("containment"))
        .withColumn("place", rank)
        .filter(F.col("place") == 1)
        .select(F.col("id").alias(id_column), "license", "terms", "containment")
    )


def _extract_words(text_column: str) -> Column:
    return F.regexp_extract_all(F.lower(text_column), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingle_starts(words: Column, stride: int = 1) -> Column:
    """Return zero-based shingle start offsets, or null if there are too few words for a shingle."""
    last_start = F.size(words) - SHINGLE_WORDS
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(stride)))


def _build_shingles(words: Column) -> Column:
    def build_shingle(start: Column) -> Column:
        return F.array_join(F.slice(words, start + 1, SHINGLE_WORDS), " ")

    return F.array_distinct(F.transform(_shingle_starts(words), build_shingle))


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> ScratchTable:
    """Materialize the templates with their index, ``words`` and ``shingles``."""
    if not templates:
        raise ValueError("give at least one template")
    literals = (
        F.struct(
            *(F.lit(value).alias(name) for name, value in template._asdict().items())
        )
        for template in templates
    )
    indexed = spark.range(1, numPartitions=1).select(F.posexplode(F.array(*literals)))
    tokenised = indexed.select(F.col("pos").alias("template"), "col.*").withColumn(
        "words", _extract_words("text")
    )
    table = materialize(
        tokenised.withColumn("shingles", _build_shingles(F.col("words"))).drop("text"),
        shortest=F.min(F.size("words")),
    )
    if table.measures["shortest"] < SHINGLE_WORDS:
        raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
    return table


def _band_keys(df: DataFrame, banding: BandingSettings, stride: int) -> DataFrame:
    """Explode ``words`` into one row per window and band, with its ``start`` and band ``key``."""
    words = F.col("words")
    other_columns = [name for name in df.columns if name != "words"]
    hash_columns = [f"shingle_{offset}" for offset in range(banding.window)]

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words, start + offset) for offset in range(SHINGLE_WORDS))
        )

    def build_window(start: Column) -> Column:
        # Pad a window that runs past the end with its first shingle, leaving its set unchanged.
        hashes = (
            F.coalesce(F.get("hashes", start + offset), F.get("hashes", start)).alias(
                name
            )
            for offset, name in enumerate(hash_columns)
        )
        return F.struct(start.alias("start"), *hashes)

    def min_hash(row: int) -> Column:
        seed = F.col("band") * banding.rows + row
        return F.least(
            *(F.xxhash64(F.col(name).bitwiseXOR(seed)) for name in hash_columns)
        )

    # inline_outer stops Spark from inferring a filter that would compute all windows twice.
    windows = F.inline_outer(F.transform(_shingle_starts(words, stride), build_window))
    bands = F.explode(F.sequence(F.lit(0), F.lit(banding.bands - 1))).alias("band")
    band_key = reduce(
        lambda acc, x: acc.bitwiseXOR(x), map(min_hash, range(banding.rows))
    )
    return (
        df.withColumn("hashes", F.transform(_shingle_starts(words), hash_shingle))
        .select(*other_columns, windows)
        .filter(F.col("start").isNotNull())
        .select("*", bands)
        .select(*other_columns, "start", band_key.alias("key"))
    )


def _find_candidates(
    texts: DataFrame, templates: DataFrame, banding: BandingSettings
) -> DataFrame:
    """Return each ``document`` with its candidate templates and word spans in ``leads``."""
    with_lengths = templates.select(
        "template", F.size("words").alias("length"), "words"
    )
    index = _band_keys(with_lengths, banding, stride=1).withColumnRenamed(
        "start", "template_start"
    )
    tokenised = texts.select("document", _extract_words("text").alias("words"))
    hits = _band_keys(tokenised, banding, banding.stride).join(
        broadcast_if_small(materialize(index)), "key"
    )
    # Bucket nearby start offsets into one span, with margins to allow for inserted words.
    margin = banding.window + F.floor(F.col("length") / 8)
    bucket = F.floor((F.col("start") - F.col("template_start")) / margin)
    candidate = F.struct(
        "template",
        F.greatest((bucket - 1) * margin, F.lit(0)).cast("int").alias("first"),
        (F.col("length") + 3 * margin).cast("int").alias("length"),
    )
    return hits.groupBy("document").agg(F.collect_set(candidate).alias("leads"))


def _compute_containment(
    texts: DataFrame, candidates: ScratchTable, templates: ScratchTable
) -> DataFrame:
    """Compute the fraction of the template's shingles found in each candidate span."""

    def extract_span(candidate: Column) -> Column:
        span = F.slice(
            "words",
            candidate["first"] + 1,
            F.least(candidate["length"], F.size("words")),
        )
        return F.struct(candidate["template"].alias("template"), span.alias("stretch"))

    spans = (
        texts.join(broadcast_if_small(candidates), "document")
        .select("document", "leads", _extract_words("text").alias("words"))
        .select("document", F.inline_outer(F.transform("leads", extract_span)))
    )
    overlap = F.array_size(
        F.array_intersect("shingles", _build_shingles(F.col("stretch")))
    )
    return spans.join(broadcast_if_small(templates), "template").withColumn(
        "containment", overlap / F.size("shingles")
    )
