"""Player statistics. A *play* is a distinct ``match_stage`` row, so exact duplicates count once."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping,
    lag,
)

from matchlake.functions.matches import (
    is_identified_account,
    map_id,
    match_month,
    play_team,
)
from matchlake.operators.joins import join_summary
from matchlake.operators.ordered import ordered_window
from matchlake.operators.ranking import top_n_per_key
from matchlake.sources.warehouse import Warehouse


def player_careers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate career statistics per account: results, kills, gold and most played hero."""
    warehouse = Warehouse(spark, input_dir)
    player_rows = warehouse.read("match_stage").filter("account_id IS NOT NULL")
    sum_columns = [
        "plays",
        "wins",
        "kills",
        "deaths",
        "assists",
        "gold",
        "plays_with_gold",
    ]
    careers = (
        player_rows.distinct()
        .groupBy("account_id", "hero_id")
        .agg(
            count("*").alias("plays"),
            expr("count_if(win = 1) AS wins"),
            *(
                expr(f"sum(nvl({name}, 0)) AS {name}")
                for name in ["kills", "deaths", "assists"]
            ),
            F.sum("gold_per_min").alias("gold"),
            count("gold_per_min").alias("plays_with_gold"),
        )
        .groupBy("account_id")
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            count("hero_id").alias("heroes"),
            expr("min_by(hero_id, (hero_id IS NULL, -plays, hero_id)) AS top_hero_id"),
        )
    )
    matches = player_rows.groupBy("account_id").agg(
        count_distinct("match_id").alias("matches")
    )
    return (
        careers.join(matches, "account_id")
        .join(warehouse.read("people_stag"), "account_id", "left")
        .selectExpr(
            "account_id",
            "personaname",
            "plays",
            "matches",
            "heroes",
            "wins",
            "kills",
            "deaths",
            "assists",
            "(kills + assists) / greatest(deaths, 1) AS kda",
            "try_divide(gold, plays_with_gold) AS avg_gold_per_min",
            "top_hero_id",
        )
    )


def league_leaderboards(
    spark: SparkSession, input_dir: str, *, places: int = 5
) -> DataFrame:
    """Rank each league's top accounts by kills, assists and hero damage. Ties go to fewer plays."""
    warehouse = Warehouse(spark, input_dir)
    measures = ["kills", "assists", "hero_damage"]
    match_leagues = warehouse.read("match_league_stag").select("match_id", "leagueid")
    totals = (
        warehouse.read("match_stage")
        .filter(is_identified_account())
        .distinct()
        .join(match_leagues, "match_id")
        .groupBy("leagueid", "account_id")
        .agg(
            *(
                expr(f"struct(sum({m}) AS total, count({m}) AS plays) AS {m}")
                for m in measures
            )
        )
        .unpivot(["leagueid", "account_id"], measures, "measure", "tally")
        .select("leagueid", "measure", "account_id", "tally.*")
        .filter("plays > 0")
    )
    top_accounts = top_n_per_key(
        totals, ["leagueid", "measure"], [desc("total"), "plays", "account_id"], places
    )
    return top_accounts.select(
        "leagueid", "measure", "place", "account_id", "total", "plays"
    )


def player_rolling_form(
    spark: SparkSession, input_dir: str, *, matches: int = 10
) -> DataFrame:
    """Compute each player's pre-match rolling statistics over their last ``matches`` matches."""
    warehouse = Warehouse(spark, input_dir)
    start_times = (
        warehouse.read("match_league_stag").select("match_id", "start_time").dropna()
    )
    appearances = (
        warehouse.read("match_stage")
        .filter("account_id IS NOT NULL")
        .groupBy("match_id", "account_id")
        .agg(F.max("win").alias("win"), F.max("gold_per_min").alias("gold_per_min"))
        .join(start_times, "match_id")
    )

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-matches, -1)
        return {
            "rest_seconds": col("start_time") - lag("start_time").over(window),
            "form_win_rate": avg("win").over(trailing_window),
            "form_gold_per_min": avg("gold_per_min").over(trailing_window),
        }

    return ordered_window(
        appearances,
        ["account_id"],
        ["start_time", "match_id"],
        row_number="match_number",
        columns=build_form_columns,
        look_back=matches,
    ).select(
        "account_id",
        "match_id",
        "match_number",
        "rest_seconds",
        "form_win_rate",
        "form_gold_per_min",
    )


def roster_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare rosters with actual appearances to find stand-ins and unused members.

    ``roster_status`` is 'current', 'former' or 'unlisted'. ``match_share`` is the fraction of the
    team's matches in which the account played.
    """
    warehouse = Warehouse(spark, input_dir)
    plays = (
        warehouse.read("match_stage")
        .select(play_team(), "account_id", "match_id")
        .dropna()
    )
    match_count = count_distinct("match_id")
    account_counts = plays.groupBy("team_id", "account_id").agg(
        match_count.alias("matches")
    )
    team_counts = plays.groupBy("team_id").agg(match_count.alias("team_matches"))
    rosters = warehouse.read("player_stag").selectExpr(
        "team_id",
        "account_id",
        "if(is_current_team_member, 'current', 'former') AS status",
    )
    team_accounts = account_counts.join(rosters, ["team_id", "account_id"], "full")
    return join_summary(team_accounts, team_counts, "team_id", "left").selectExpr(
        "team_id",
        "account_id",
        "nvl(status, 'unlisted') AS roster_status",
        "nvl(matches, 0) AS matches",
        "nvl(matches, 0) / team_matches AS match_share",
    )


def play_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize plays by league tier, month and side, with all subtotals.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for tier, 2 for month and 1 for side. It
    distinguishes a subtotal from an unknown value, since both appear as null.
    """
    warehouse = Warehouse(spark, input_dir)
    # A match has one tier and month, so pre-aggregating it per side and for both sides together
    # makes the distinct match count additive, like the other measures.
    match_stats = (
        warehouse.read("match_stage")
        .distinct()
        .select("*", map_id())
        .groupingSets([["match_id", "map_id"], ["match_id"]], "match_id", "map_id")
        .agg(
            grouping("map_id").alias("both_sides"),
            count("*").alias("plays"),
            expr("count_if(win = 1) AS wins"),
            expr("sum(nvl(kills, 0)) AS kills"),
            F.sum("gold_per_min").alias("gold"),
            count("gold_per_min").alias("plays_with_gold"),
        )
    )
    dimensions = (
        warehouse.read("match_league_stag")
        .join(warehouse.read("league_stag"), "leagueid", "left")
        .select("match_id", "tier", match_month())
    )
    side = ["map_id", "both_sides"]
    grouping_sets = [["tier", "month", *side], ["tier", *side], ["month", *side], side]
    return (
        match_stats.join(dimensions, "match_id", "left")
        .groupingSets(grouping_sets, "tier", "month", *side)
        .agg(
            expr("int(4 * grouping(tier) + 2 * grouping(month) + both_sides) AS level"),
            count("match_id").alias("matches"),
            *(F.sum(name).alias(name) for name in ["plays", "wins", "kills"]),
            expr("try_divide(sum(gold), sum(plays_with_gold)) AS avg_gold_per_min"),
        )
        .select(
            "level",
            "tier",
            "month",
            "map_id",
            "plays",
            "matches",
            "wins",
            "kills",
            "avg_gold_per_min",
        )
    )
