"""All pairs of texts within a small edit distance, found without comparing all pairs.

Texts start in buckets by block and length. A crowded bucket is divided by the pigeonhole
principle (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011): cut a text into k + 1 pieces, and k
edits leave one of them intact, near its original place. Texts that share a piece go to a new
bucket with that piece cut out, and what remains of them is again within k edits. Dividing is
repeated until no bucket is crowded. No pair is lost on the way, and the true distance between the
whole texts decides in the end.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import column, columns
from squadledger.functions.spelling import (
    common_prefix_length,
    edit_distance,
    strip_affixes,
)
from squadledger.operators.joins import join_many_to_many, join_many_to_one
from squadledger.runtime.scratch import materialize

# Up to this size, comparing a bucket's texts costs less than dividing it once more.
MAX_BUCKET_SIZE = 256


def find_similar_texts(
    texts: DataFrame,
    others: DataFrame | None,
    text: str,
    block: Sequence[str] = (),
    max_distance: int = 2,
    crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """The block columns, ``text_a``, ``text_b`` and their Levenshtein ``distance``.

    ``text_a`` is from ``texts``, ``text_b`` from ``others``, and both have equal, non-null
    ``block`` columns. Without ``others``, ``texts`` are paired among themselves: each pair comes
    in one order only, and each text is also paired with itself.
    """
    indexed = (
        texts.select(*columns(block), column(text).alias("_text")).dropna().distinct()
    )
    if others is None:
        probing = indexed
        longer_by = range(max_distance + 1)
    else:
        probing = (
            others.select(*columns(block), column(text).alias("_text"))
            .dropna()
            .distinct()
        )
        longer_by = range(-max_distance, max_distance + 1)
    entries = _build_initial_entries(indexed, block, [0], False).union(
        _build_initial_entries(probing, block, longer_by, True)
    )
    parts = _split_large_buckets(entries, max_distance, crowd)
    settled = reduce(DataFrame.unionByName, parts)

    def side(is_probe: bool, letter: str) -> DataFrame:
        chosen = settled.filter(F.col("_is_probe") == is_probe).drop(
            "_is_probe", "_length"
        )
        return chosen.withColumnsRenamed(
            {"_text": f"text_{letter}", "_rest": f"_rest_{letter}"}
        )

    a, b = F.col("text_a"), F.col("text_b")
    # Dividing can end in a crowd of very short texts, whose pairs are then spread over tasks.
    join = (
        join_many_to_many
        if len(parts) > 1
        else lambda left, right, on: left.join(right, on)
    )
    candidates = join(side(False, "a"), side(True, "b"), ["_bucket", *block])
    if others is None:
        candidates = candidates.filter((F.length(a) < F.length(b)) | (a <= b))
    # The rests are shorter and rule out most candidates. Whole texts are then compared once.
    may_be_near = (a == b) | (F.levenshtein("_rest_a", "_rest_b", max_distance) >= 0)
    pairs = candidates.filter(may_be_near).select(*columns(block), a, b).distinct()
    # Generating the column keeps the filter above the distinct, and from computing it again.
    distance = F.explode(F.array(edit_distance(a, b, max_distance)))
    return pairs.withColumn("distance", distance).filter(F.col("distance") >= 0)


def _build_initial_entries(
    texts: DataFrame, block: Sequence[str], longer_by: Sequence[int], is_probe: bool
) -> DataFrame:
    """One entry per text and per ``_length`` of the indexed texts that it is to meet."""
    lengths = F.array(*(F.length("_text") - surplus for surplus in longer_by))
    entries = texts.withColumn("_length", F.explode(lengths)).filter(
        F.col("_length") >= 0
    )
    return entries.withColumns(
        {
            "_is_probe": F.lit(is_probe),
            "_bucket": F.xxhash64(*columns(block), "_length"),
            "_rest": F.col("_text"),
        }
    )


def _split_large_buckets(
    entries: DataFrame, max_distance: int, crowd: int
) -> list[DataFrame]:
    """Divide buckets until they are small, or so short that their texts are all near each other."""
    settled = []
    while True:
        sizes = entries.groupBy("_bucket").agg(
            F.count("*").alias("size"),
            (F.min("_is_probe") != F.max("_is_probe")).alias("_paired"),
        )
        crowded = materialize(sizes.filter(F.col("size") > crowd).drop("size"))
        if crowded.row_count == 0:
            crowded.release()
            return [*settled, entries]
        marked = join_many_to_one(entries, crowded, ["_bucket"])
        settled.append(marked.filter(F.col("_paired").isNull()).drop("_paired"))
        trimmed = _strip_common_affixes(marked.filter("_paired").drop("_paired"))
        is_divisible = F.col("_length") > max_distance
        settled.append(trimmed.filter(~is_divisible))
        entries = materialize(
            _split_into_segments(trimmed.filter(is_divisible), max_distance)
        ).rows


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Cut off the start and the end that all texts of a bucket share, which changes no distance.

    Pieces from there would each pass the whole crowd on, and so multiply it with every division.
    """
    rest = F.col("_rest")
    prefix = F.col("_prefix")
    suffix = F.col("_suffix")
    # What the smallest and the greatest text start with, all others start with too.
    start = common_prefix_length(F.min(rest), F.max(rest))
    end = common_prefix_length(F.min(F.reverse(rest)), F.max(F.reverse(rest)))
    ends = entries.groupBy("_bucket").agg(
        start.alias("_prefix"),
        F.least(end, F.min(F.length(rest)) - start).alias("_suffix"),
    )
    trimmed = {
        "_rest": strip_affixes(rest, prefix, suffix),
        "_length": F.col("_length") - prefix - suffix,
    }
    joined = join_many_to_one(entries, materialize(ends), ["_bucket"])
    return joined.withColumns(trimmed).drop("_prefix", "_suffix")


def _split_into_segments(entries: DataFrame, max_distance: int) -> DataFrame:
    """Replace each entry by one for every piece, and for probes every place, that can be shared."""
    length, rest = F.col("_length"), F.col("_rest")
    piece = F.col("_cut.piece")
    shift = F.col("_cut.shift")
    # Some intact piece has at most as many edits before it as pieces, and likewise after it.
    cuts = [
        F.struct(F.lit(no).alias("piece"), F.lit(moved).alias("shift"))
        for no in range(max_distance + 1)
        for moved in range(-no, no + 1)
    ]
    fits_edits = F.abs(F.length(rest) - length - shift) <= max_distance - piece

    def boundary(no: Column) -> Column:
        return F.floor(length * no / (max_distance + 1)).cast("int")

    start = boundary(piece) + shift
    size = boundary(piece + 1) - boundary(piece)
    inside = (start >= 0) & (start + size <= F.length(rest))
    return (
        entries.withColumn("_cut", F.explode(F.array(*cuts)))
        .filter(fits_edits & inside & (F.col("_is_probe") | (shift == 0)))
        .withColumns(
            {
                "_bucket": F.xxhash64(
                    "_bucket", piece, F.substr(rest, start + 1, size)
                ),
                "_rest": F.concat(
                    F.left(rest, start), F.substr(rest, start + size + 1)
                ),
                "_length": length - size,
            }
        )
        .drop("_cut")
        .distinct()
    )
