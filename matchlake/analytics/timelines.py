"""In-match timeline analytics: gold leads, objectives and team fights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    posexplode,
    sort_array,
    struct,
    transform,
)

from matchlake import schemas
from matchlake.functions.arrays import count_below, deduplicate_by_field
from matchlake.functions.binding import let, with_computed_column
from matchlake.functions.json_values import parse_object_array, parse_scalar_array
from matchlake.functions.matches import side_won, team_on_side
from matchlake.operators.ranking import top_n_per_key
from matchlake.sources.warehouse import Warehouse


def gold_leads() -> Column:
    """Return Radiant's per-minute gold lead as an array, negative when Radiant is behind."""
    return parse_scalar_array(col("radiant_gold_adv"), "int")


def _read_decided_matches(warehouse: Warehouse, having: str) -> DataFrame:
    return warehouse.read("match_league_stag").filter(
        f"radiant_win IS NOT NULL AND {having} IS NOT NULL"
    )


def gold_lead_win_rates(
    spark: SparkSession, input_dir: str, *, bucket_gold: int = 2000
) -> DataFrame:
    """Compute the leading side's win rate by minute and gold lead bucket."""
    return (
        _read_decided_matches(Warehouse(spark, input_dir), having="radiant_gold_adv")
        .select("radiant_win", posexplode(gold_leads()).alias("minute", "lead"))
        .filter("lead <> 0")
        .groupBy(
            "minute",
            expr(f"abs(bigint(lead)) DIV {bucket_gold} * {bucket_gold} AS lead_bucket"),
        )
        .agg(
            count("*").alias("matches"),
            expr("count_if((lead > 0) = radiant_win) AS leader_wins"),
        )
        .withColumn("win_rate", expr("leader_wins / matches"))
    )


def biggest_comebacks(
    spark: SparkSession, input_dir: str, *, places: int = 3
) -> DataFrame:
    """Return each league's top wins by peak gold deficit, with the minute it was first reached."""
    matches = _read_decided_matches(
        Warehouse(spark, input_dir), having="radiant_gold_adv"
    )
    comebacks = (
        with_computed_column(matches, "leads", gold_leads())
        .withColumn(
            "worst", expr("if(radiant_win, array_min(leads), array_max(leads))")
        )
        .select(
            "leagueid",
            "match_id",
            team_on_side(col("radiant_win")).alias("winner_team_id"),
            expr("if(radiant_win, -1L, 1L) * worst AS deficit"),
            expr("int(array_position(leads, worst) - 1) AS minute"),
        )
        .filter("deficit > 0")
    )
    ranked = top_n_per_key(
        comebacks, ["leagueid"], [desc("deficit"), "match_id"], places
    )
    return ranked.select(
        "leagueid", "place", "match_id", "winner_team_id", "deficit", "minute"
    )


def first_objective_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the win rate of the first side to take each objective type, per league tier."""
    warehouse = Warehouse(spark, input_dir)
    objectives = transform(
        parse_object_array(col("objectives"), schemas.OBJECTIVE),
        lambda objective, position: struct(
            objective["time"].alias("time"),
            position.alias("position"),
            objective["type"].alias("objective_type"),
            side_won(objective["team"]).alias("won"),
        ),
    )
    valid_objectives = F.filter(
        objectives,
        lambda o: o["time"].isNotNull()
        & o["objective_type"].isNotNull()
        & o["won"].isNotNull(),
    )
    league_totals = (
        _read_decided_matches(warehouse, having="objectives")
        .select(
            "leagueid",
            inline(
                deduplicate_by_field(sort_array(valid_objectives), "objective_type")
            ),
        )
        .groupBy("leagueid", "objective_type")
        .agg(
            count("*").alias("firsts"),
            count_if("won").alias("wins"),
            F.sum("time").alias("seconds"),
        )
    )
    return (
        league_totals.join(warehouse.read("league_stag"), "leagueid", "left")
        .groupBy("tier", "objective_type")
        .agg(
            F.sum("firsts").alias("matches"),
            F.sum("wins").alias("taker_wins"),
            expr("sum(wins) / sum(firsts) AS win_rate"),
            expr("sum(seconds) / sum(firsts) AS avg_time"),
        )
    )


def teamfight_conversions(
    spark: SparkSession, input_dir: str, *, aftermath_seconds: int = 60
) -> DataFrame:
    """Count the objectives taken during or just after each team fight, in total and by side."""
    matches = (
        Warehouse(spark, input_dir)
        .read("match_league_stag")
        .filter("teamfights IS NOT NULL")
    )
    objectives = parse_object_array(col("objectives"), schemas.OBJECTIVE)
    count_columns = ["objectives", "radiant_objectives", "dire_objectives"]

    def get_sorted_times(events: Column) -> Column:
        radiant_events = F.filter(events, lambda objective: objective["team"] == 0)
        dire_events = F.filter(events, lambda objective: objective["team"] == 1)
        groups = array(events, radiant_events, dire_events)
        return transform(groups, lambda group: sort_array(array_compact(group["time"])))

    def add_counts(fight: Column) -> Column:
        start = fight["start"]
        stop = fight["end"].cast("bigint") + aftermath_seconds + 1
        counts = transform(
            "times", lambda t: count_below(t, stop) - count_below(t, start)
        )
        return fight.withField("counts", counts)

    fights = transform(
        parse_object_array(col("teamfights"), schemas.TEAMFIGHT), add_counts
    )
    return (
        with_computed_column(matches, "times", let(objectives, get_sorted_times))
        .select("match_id", posexplode(fights).alias("position", "fight"))
        .filter("fight.start <= fight.end")
        .selectExpr(
            "match_id",
            "position",
            "fight.start AS fight_start",
            "fight.end AS fight_end",
            "fight.deaths",
            *(
                f"bigint(fight.counts[{i}]) {name}"
                for i, name in enumerate(count_columns)
            ),
        )
    )
