"""Mixing sources to target weights, exactly to the token, with built-in functions only.

Each source gets a budget. Its documents are put in a hash-random order and taken in full epochs
while the budget lasts. The last epoch is cut where a distributed prefix sum reaches the budget.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadledger.functions.columns import column, quote
from squadledger.llm.documents import WHITE_SPACE, unpack_row_struct, word_count
from squadledger.llm.prefix_sums import PrefixSums

# Gives the weight of each source, on a table with one row per source.
Weights = Callable[[Column], Column]


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weights:
    """Weights by the name of the source. Unlisted sources, and the null source, get ``others``."""
    table = F.map_from_arrays(
        F.lit(list(weights)), F.lit(list(map(float, weights.values())))
    )
    return lambda source: F.coalesce(F.try_element_at(table, source), F.lit(others))


def round_robin_weights(cycle: Sequence[float]) -> Weights:
    """Weights dealt in turn to the sources in order of code points, the null source last."""

    def weight_of(source: Column) -> Column:
        place = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.get(F.lit(list(map(float, cycle))), place % len(cycle))

    return weight_of


@dataclass(frozen=True)
class MixRecipe:
    """The sources share ``scale`` times the size of the corpus, in proportion to ``weights``.

    No source is taken more than ``max_epochs`` times. What it cannot supply goes to the others.
    """

    weights: Weights
    scale: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"


def plan_mix(documents: DataFrame, recipe: MixRecipe, size: Column) -> DataFrame:
    """Every row with its ``size``, its source's ``source_size`` and ``target``, and ``taken``.

    ``taken`` counts the tokens that the mix takes, repeats included. Per source it adds up to the
    rounded target, so at most one document of a source is taken in part. A null or negative size
    counts as 0, null is a source of its own, and a source without a positive weight gives nothing.
    Repeated rows and rows without an id are documents like any other. The added columns replace
    those of the same name; an empty table gives no rows. Reruns agree, however rows are laid out.
    """
    return unpack_row_struct(
        _build_mix_plan(documents, recipe, size),
        "size",
        "source_size",
        "target",
        "taken",
    )


def mix_documents(
    documents: DataFrame, recipe: MixRecipe, text_column: str = "text"
) -> DataFrame:
    """The mix itself, by words: each row once for every epoch that takes it, in the same columns.

    The text at which a source's budget runs out ends after the last word taken. Rows without
    words add nothing to a mix and are left out. Otherwise as :func:`plan_mix`.
    """
    planned = _build_mix_plan(documents, recipe, word_count(column(text_column)))
    epochs = planned.filter(F.col("taken") > 0).withColumn(
        "remaining", F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    )
    text = F.col("row")[text_column]
    cut = F.when(
        F.col("remaining") < F.col("size"), _truncate_to_words(text, F.col("remaining"))
    )
    taken_row = F.col("row").withField(quote(text_column), cut.otherwise(text))
    return unpack_row_struct(epochs.select(taken_row.alias("row")))


def _build_mix_plan(documents: DataFrame, recipe: MixRecipe, size: Column) -> DataFrame:
    sums = PrefixSums.of(
        documents,
        group=F.struct(column(recipe.source_column).alias("source")),
        key_hash=F.xxhash64(F.lit(recipe.seed), column(recipe.id_column)),
        amount=F.greatest(size, F.lit(0)),
    )
    targets = _allocate_token_budget(sums.totals(), recipe)
    summed = sums.running(lambda ranges: ranges.join(targets, "group"))
    ordered = summed.withColumnRenamed("amount", "size")
    budget = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    full_epochs = F.call_function("div", budget, epoch_size)
    in_last_epoch = F.least(
        F.greatest(budget % epoch_size - F.col("before"), F.lit(0)), "size"
    )
    return ordered.withColumn("taken", full_epochs * F.col("size") + in_last_epoch)


def _allocate_token_budget(totals: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Share the budget by weight up to each source's cap. This sorts one row per source.

    Sources reach their caps in the order of cap per weight. Supposing that just those before a
    given source are capped yields a budget per unit of weight that is never too high, and is right
    for the first uncapped source. So the highest of these levels is the true one.
    """
    weight = F.greatest(
        recipe.weights(F.col("group.source")).cast("double"), F.lit(0.0)
    )
    sources = totals.select(
        "group", F.col("total").alias("source_size"), weight.alias("weight")
    )
    cap = F.col("source_size") * recipe.max_epochs
    by_fullness = Window.orderBy(F.try_divide(cap, "weight").asc_nulls_last(), "group")
    by_emptiness = Window.orderBy(
        F.try_divide(cap, "weight").desc_nulls_first(), F.desc("group")
    )
    everywhere = Window.partitionBy()
    budget = recipe.scale * F.sum("source_size").over(everywhere)
    capped_before = F.sum(cap).over(by_fullness) - cap
    level = F.try_divide(budget - capped_before, F.sum("weight").over(by_emptiness))
    share = F.zeroifnull(F.max("level").over(everywhere)) * F.col("weight")
    return sources.withColumn("level", level).select(
        "group", "source_size", F.least(cap.cast("double"), share).alias("target")
    )


def _truncate_to_words(text: Column, count: Column) -> Column:
    count = count.cast("int")
    pieces = F.split(
        text, F.lit(f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])"), count + 1
    )
    return F.array_join(F.slice(pieces, 1, count), "")
