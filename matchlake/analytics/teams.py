"""Team results: series, standings, head-to-head records, streaks and lineups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    max_by,
    struct,
)

from matchlake.functions.matches import (
    best_of,
    is_identified_account,
    is_rated,
    match_day,
    explode_sides,
    team_on_side,
    wins_and_losses,
)
from matchlake.operators.ordered import collapse_runs
from matchlake.operators.ranking import top_n_per_key
from matchlake.sources.warehouse import Warehouse

_SIDE_SIZE = 5


def series_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each series as 'finished', 'unfinished', 'irregular' or 'unknown_format'.

    Only a finished series has a winner. A series is irregular if it does not have exactly two
    teams, or has more matches or wins than its format allows.
    """
    matches = Warehouse(spark, input_dir).read("match_league_stag")
    series = (
        matches.select("series_id", "series_type", explode_sides())
        .groupBy("series_id", "series_type", "team_id")
        .agg(count_if("isradiant").alias("matches"), count_if("won").alias("wins"))
        .groupBy("series_id", "series_type")
        .agg(
            best_of(col("series_type")).alias("best_of"),
            F.sum("matches").alias("matches"),
            count("*").alias("teams"),
            F.max("wins").alias("top_wins"),
            max_by("team_id", "wins").alias("leader"),
        )
    )
    return series.selectExpr(
        "* EXCEPT (leader)",
        """CASE WHEN best_of IS NULL THEN 'unknown_format'
                WHEN teams <> 2 OR matches > best_of OR 2 * top_wins > best_of + 1 THEN 'irregular'
                WHEN 2 * top_wins = best_of + 1 THEN 'finished'
                ELSE 'unfinished' END AS outcome""",
        "if(outcome = 'finished', leader, NULL) AS winner_team_id",
    )


def league_standings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each league's teams by most wins, then fewest losses. Tied teams share a rank."""
    warehouse = Warehouse(spark, input_dir)
    team_records = (
        warehouse.read("match_league_stag")
        .select("leagueid", explode_sides())
        .groupBy("leagueid", "team_id")
        .agg(count("*").alias("matches"), *wins_and_losses())
    )
    # Rank the few distinct win-loss records instead of the teams to avoid skew from large leagues.
    preceding_window = (
        Window.partitionBy("leagueid")
        .orderBy(desc("wins"), "losses")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        team_records.groupBy("leagueid", "wins", "losses")
        .count()
        .withColumn(
            "place", coalesce(F.sum("count").over(preceding_window), lit(0)) + 1
        )
    )
    leagues = warehouse.read("league_stag").selectExpr(
        "leagueid", "name AS league_name"
    )
    teams = warehouse.read("league_team_stag").selectExpr(
        "team_id", "name AS team_name"
    )
    return (
        team_records.join(ranks, ["leagueid", "wins", "losses"])
        .join(leagues, "leagueid", "left")
        .join(teams, "team_id", "left")
        .selectExpr(
            "leagueid",
            "team_id",
            "league_name",
            "team_name",
            "matches",
            "wins",
            "losses",
            "try_divide(wins, wins + losses) AS win_rate",
            "place",
        )
    )


def head_to_head(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate head-to-head results per team pair, where ``team_a`` has the smaller id."""
    matches = Warehouse(spark, input_dir).read("match_league_stag")
    matchups = matches.filter("radiant_team_id <> dire_team_id").withColumns(
        {
            "team_a": least("radiant_team_id", "dire_team_id"),
            "team_b": greatest("radiant_team_id", "dire_team_id"),
            "winner": team_on_side(col("radiant_win")),
        }
    )
    return (
        matchups.groupBy("team_a", "team_b")
        .agg(
            count("*").alias("matches"),
            expr("count_if(winner = team_a) AS wins_a"),
            expr("count_if(winner = team_b) AS wins_b"),
            count_distinct("leagueid").alias("leagues"),
            F.max(struct("start_time", "match_id", "winner")).alias("last"),
        )
        .selectExpr(
            "* EXCEPT (last)",
            "last.match_id AS last_match_id",
            "last.winner AS last_winner",
        )
    )


def team_streaks(
    spark: SparkSession, input_dir: str, *, min_matches: int = 3
) -> DataFrame:
    """Find each team's winning and losing streaks.

    Matches with no result, no start time or the same team on both sides neither extend nor break
    a streak.
    """
    matches = Warehouse(spark, input_dir).read("match_league_stag")
    results = (
        matches.filter(is_rated() & col("start_time").isNotNull())
        .select("start_time", "match_id", explode_sides())
        .select("team_id", "start_time", "match_id", "won")
    )
    streaks = collapse_runs(
        results,
        ["team_id"],
        ["start_time", "match_id"],
        lambda previous, current: previous["won"] == current["won"],
    )
    return streaks.filter(col("length") >= min_matches).selectExpr(
        "team_id",
        "first.match_id AS first_match_id",
        "last.match_id AS last_match_id",
        "first.won",
        "length AS matches",
        "is_final AS is_ongoing",
    )


def lineup_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the win-loss record of each team lineup with exactly five identified accounts."""
    warehouse = Warehouse(spark, input_dir)
    side_keys = ["match_id", "isradiant"]
    accounts = (
        warehouse.read("match_stage")
        .dropna(subset=side_keys)
        .select(*side_keys, "account_id")
        .distinct()
    )
    # Collect at most six accounts per side, since a sixth already disqualifies the lineup.
    lineups = (
        top_n_per_key(accounts, side_keys, ["account_id"], _SIDE_SIZE + 1)
        .groupBy(*side_keys)
        .agg(
            expr("array_join(sort_array(collect_list(account_id)), ',') AS lineup"),
            count_if(is_identified_account()).alias("known"),
            count("*").alias("accounts"),
        )
        .filter(f"accounts = {_SIDE_SIZE} AND known = accounts")
    )
    return (
        warehouse.read("match_league_stag")
        .select("match_id", match_day(), explode_sides())
        .join(lineups, side_keys)
        .groupBy("team_id", "lineup")
        .agg(
            count("*").alias("matches"),
            *wins_and_losses(),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
