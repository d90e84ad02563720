"""Aggregations over a roster: a table with one row per player."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadledger.functions.lookup import UNKNOWN
from squadledger.operators.quantiles import interpolated_quantile, rank_histogram


def summarise_origins(roster: DataFrame) -> DataFrame:
    """Roll up player counts, means and totals by (continent, nationality), continent and overall."""
    group_cols = ["continent", "nationality"]
    grain = F.when(F.grouping_id() == 0, "nationality").otherwise("continent")
    measures = (
        F.count("*").alias("players"),
        F.avg("age").alias("avg_age"),
        F.avg("score").alias("avg_score"),
        F.avg("market_value").alias("avg_value"),
        F.sum("market_value").alias("total_value"),
        F.sum("salary").alias("total_salary"),
    )
    subtotals = roster.groupingSets([group_cols, group_cols[:1]], *group_cols).agg(
        *measures, grain.alias("grain")
    )
    # Unlike a rollup, a global aggregate returns a row even for an empty roster.
    total = roster.agg(*measures, F.lit("total").alias("grain"))
    summary = subtotals.unionByName(total, allowMissingColumns=True)
    return summary.select("grain", *summary.columns[:-1])


def rank_players_by_value(roster: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each continent's most valuable players and their share of its positive market values.

    Spark applies the limit on ``place`` within each task, so at most ``top_n`` rows per task and
    continent are shuffled.
    """
    valued_players = roster.filter(F.col("market_value") > 0)
    value_window = Window.partitionBy("continent").orderBy(
        F.desc("market_value"), "player_id"
    )
    ranked = valued_players.withColumn("place", F.row_number().over(value_window))
    top_players = ranked.filter(F.col("place") <= top_n)
    totals = valued_players.groupBy("continent").sum("market_value").toDF("of", "total")
    return top_players.join(totals, F.col("continent").eqNullSafe(F.col("of"))).select(
        "continent",
        "place",
        "player_id",
        "player_name",
        "club",
        "market_value",
        (F.col("market_value") / F.col("total")).alias("value_share"),
    )


def summarise_payrolls(roster: DataFrame) -> DataFrame:
    """Return each club's size, known continent count, totals, exact median salary and top earner."""
    known_continent = F.nullif(F.col("continent"), F.lit(UNKNOWN))
    club_players = roster.filter(F.col("club").isNotNull())
    histogram = club_players.groupBy("club", "salary").agg(
        F.count("salary").alias("count"),
        F.count("*").alias("players"),
        # Continent has low cardinality, so this set stays small regardless of club size.
        F.collect_set(known_continent).alias("continents"),
        F.sum("market_value").alias("value"),
        F.min("player_id").alias("first_id"),
    )
    ranked = rank_histogram(histogram, ["club"], "salary")
    club_stats = ranked.groupBy("club").agg(
        F.sum("players").alias("players"),
        F.sum(F.col("salary") * F.col("count")).alias("total_salary"),
        F.sum("value").alias("total_value"),
        interpolated_quantile("salary", 0.5).alias("median_salary"),
        F.max_by("first_id", "salary").alias("top_earner_id"),
    )
    continent_counts = (
        ranked.select("club", F.explode("continents"))
        .distinct()
        .groupBy("club")
        .count()
    )
    return club_stats.join(continent_counts, "club", "left").select(
        "club",
        "players",
        F.zeroifnull("count").alias("continents"),
        *club_stats.columns[2:],
    )


def summarise_value_by_age(roster: DataFrame) -> DataFrame:
    """Return exact quartiles of positive market values and the mean score per continent and age."""
    group_cols = ["continent", "age"]
    valued_players = roster.filter(
        F.col("age").isNotNull() & (F.col("market_value") > 0)
    )
    histogram = valued_players.groupBy(*group_cols, "market_value").agg(
        F.count("*").alias("count"),
        F.count("score").alias("scored"),
        F.sum("score").alias("points"),
    )
    ranked = rank_histogram(histogram, group_cols, "market_value")
    return ranked.groupBy(*group_cols).agg(
        F.sum("count").alias("players"),
        *(
            interpolated_quantile("market_value", pct / 100).alias(f"value_p{pct}")
            for pct in (25, 50, 75)
        ),
        F.try_divide(F.sum("points"), F.sum("scored")).alias("avg_score"),
    )
