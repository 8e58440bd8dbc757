"""Team strength ratings computed from the graph of match results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from matchlake.functions.matches import (
    is_rated,
    match_month,
    explode_sides,
    wins_and_losses,
)
from matchlake.operators.graph import connected_components, page_rank
from matchlake.operators.joins import join_summary
from matchlake.operators.unions import union_all
from matchlake.session import materialize, staged, successive_tables
from matchlake.sources.warehouse import Warehouse

_START_RATING = 1000
_K_FACTOR = 32
_RATING_SCALE = 400
# A monthly rating change is limited to what this many matches could produce.
_FULL_MONTH_MATCHES = 10


def team_circuits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group teams into circuits, the connected components of the match graph.

    A circuit's id is its smallest team id. Circuits share no opponents, so ratings are not
    comparable across them.
    """
    matches = Warehouse(spark, input_dir).read("match_league_stag")
    edges = matches.selectExpr("radiant_team_id AS source", "dire_team_id AS target")
    teams = connected_components(edges).toDF("team_id", "circuit_id")
    radiant_counts = matches.groupBy(col("radiant_team_id").alias("team_id")).count()
    circuits = (
        teams.join(radiant_counts, "team_id", "left")
        .groupBy("circuit_id")
        .agg(count("*").alias("circuit_teams"), F.sum("count").alias("circuit_matches"))
    )
    return join_summary(teams, circuits, "circuit_id").select(
        "team_id", *circuits.columns
    )


def team_elo_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each team's Elo rating at the end of every month in which it played.

    All matches in a month use the start-of-month ratings, so each month is one parallel update.
    """
    matches = Warehouse(spark, input_dir).read("match_league_stag")
    matchups = (
        matches.filter(is_rated() & col("start_time").isNotNull())
        .select(match_month(), explode_sides())
        .groupBy("team_id", "opponent_id", "month")
        .agg(count("*").alias("matches"), count_if("won").alias("wins"))
    )
    ratings = matchups.limit(0).selectExpr(
        "team_id", "month", "matches", "0D AS rating"
    )
    history = [ratings]
    with staged(
        matchups, partition_by=["month"]
    ) as by_month, successive_tables() as checkpoint:
        for (month,) in sorted(by_month.select("month").distinct().collect()):
            ratings = checkpoint(
                _update_monthly_ratings(ratings, by_month.filter(col("month") == month))
            )
            history.append(materialize(ratings.filter("matches IS NOT NULL")))
    return union_all(history)


def _update_monthly_ratings(ratings: DataFrame, matchups: DataFrame) -> DataFrame:
    """Update all ratings from one month's ``matchups``. Inactive teams have null ``matches``."""
    prior_ratings = ratings.select("team_id", "rating")
    rating_diff = (
        f"nvl(opponent_rating, {_START_RATING}) - nvl(rating, {_START_RATING})"
    )
    results = (
        matchups.join(
            prior_ratings.toDF("opponent_id", "opponent_rating"), "opponent_id", "left"
        )
        .join(prior_ratings, "team_id", "left")
        .selectExpr(
            "team_id",
            "month",
            "matches",
            f"wins - matches / (1 + power(10, ({rating_diff}) / {_RATING_SCALE})) AS surprise",
        )
    )
    rating_change = (
        f"{_K_FACTOR} * sum(surprise) * least(1, {_FULL_MONTH_MATCHES} / sum(matches))"
    )
    return (
        results.unionByName(prior_ratings, allowMissingColumns=True)
        .groupBy("team_id")
        .agg(
            expr("max(month) AS month"),
            expr("sum(matches) AS matches"),
            expr(
                f"nvl(max(rating), {_START_RATING}) + nvl({rating_change}, 0) AS rating"
            ),
        )
    )


def team_win_rank(
    spark: SparkSession, input_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score teams by PageRank, with an edge from loser to winner for each match."""
    matches = Warehouse(spark, input_dir).read("match_league_stag")
    results = matches.filter(is_rated()).select(explode_sides())
    edges = results.filter("NOT won").selectExpr(
        "team_id AS source", "opponent_id AS target"
    )
    records = results.groupBy("team_id").agg(*wins_and_losses())
    return records.join(
        page_rank(edges, iterations, damping).toDF("team_id", "score"), "team_id"
    )
