"""Hero draft, combination and performance statistics.

Every array collected here is a set of distinct heroes, so the game's hero count bounds its size.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, posexplode, when

from matchlake import schemas
from matchlake.folders import HEROES
from matchlake.functions.arrays import deduplicate_by_field
from matchlake.functions.json_values import parse_object_array
from matchlake.functions.matches import match_month, side_won
from matchlake.operators.co_occurrence import count_co_occurrences
from matchlake.operators.itemsets import find_frequent_itemsets
from matchlake.operators.joins import left_join_salting_nulls
from matchlake.session import materialize
from matchlake.sources.payloads import explode_valid_records
from matchlake.sources.snapshots import current_files
from matchlake.sources.warehouse import Warehouse


def heroes_per_side(plays: DataFrame) -> DataFrame:
    """Return the sorted distinct ``radiant`` and ``dire`` heroes, one row per ``match_id``."""
    return (
        plays.dropna(subset=["match_id", "isradiant", "hero_id"])
        .groupBy("match_id")
        .agg(
            expr("sort_array(collect_set(if(isradiant, hero_id, NULL))) AS radiant"),
            expr("sort_array(collect_set(if(isradiant, NULL, hero_id))) AS dire"),
        )
    )


def role_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate performance by hero role and month, using roles from the latest hero snapshot.

    A play counts once for each role of its hero, or under a null role if the hero has none.
    """
    warehouse = Warehouse(spark, input_dir)
    roles = (
        explode_valid_records(current_files(warehouse, [HEROES]), HEROES)
        .selectExpr("id AS hero_id", "explode(array_compact(roles)) AS role")
        .distinct()
    )
    months = warehouse.read("match_league_stag").select("match_id", match_month())
    hero_stats = (
        left_join_salting_nulls(
            warehouse.read("match_stage").distinct(), months, "match_id"
        )
        .groupBy("hero_id", "month")
        .agg(
            count("*").alias("plays"),
            F.sum("win").alias("wins"),
            count("win").alias("results"),
            F.sum("hero_damage").alias("damage"),
            count("hero_damage").alias("plays_with_damage"),
        )
    )
    return (
        hero_stats.join(roles, "hero_id", "left")
        .groupBy("role", "month")
        .agg(
            F.sum("plays").alias("plays"),
            count("hero_id").alias("heroes"),
            expr("try_divide(sum(wins), sum(results)) AS win_rate"),
            expr("try_divide(sum(damage), sum(plays_with_damage)) AS avg_hero_damage"),
        )
    )


def hero_draft_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each hero's monthly picks, bans and win rate when picked.

    Only a hero's first draft turn in a match counts. ``contest_rate`` is the share of the month's
    drafts in which it was picked or banned.
    """
    turn_schema = schemas.select_fields(
        schemas.PICK_OR_BAN, "hero_id", "is_pick", "team"
    )
    turns = F.filter(
        parse_object_array(col("picks_bans"), turn_schema),
        lambda turn: turn["hero_id"].isNotNull() & turn["is_pick"].isNotNull(),
    )
    first_turns = posexplode(deduplicate_by_field(turns, "hero_id")).alias(
        "nth", "turn"
    )
    picker_won = when(col("turn.is_pick"), side_won(col("turn.team")))
    hero_stats = (
        Warehouse(spark, input_dir)
        .read("match_league_stag")
        .filter("picks_bans IS NOT NULL")
        .select(match_month(), "radiant_win", first_turns)
        .groupBy("month", "turn.hero_id")
        .agg(
            expr("count_if(turn.is_pick) AS picks"),
            expr("count_if(NOT turn.is_pick) AS bans"),
            expr("count_if(nth = 0) AS drafts_opened"),
            avg(picker_won.cast("int")).alias("pick_win_rate"),
        )
    )
    monthly_drafts = F.sum("drafts_opened").over(Window.partitionBy("month"))
    contest_rate = (expr("picks + bans") / monthly_drafts).alias("contest_rate")
    return hero_stats.select(
        "month", "hero_id", "picks", "bans", contest_rate, "pick_win_rate"
    )


def hero_pair_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each hero's win rate 'with' and 'against' every other hero, in decided matches."""
    warehouse = Warehouse(spark, input_dir)
    results = (
        warehouse.read("match_league_stag").select("match_id", "radiant_win").dropna()
    )
    # Pack each hero id with its side's win flag in the lowest bit. Equal flags mean the same side.
    matches = (
        heroes_per_side(warehouse.read("match_stage"))
        .join(results, "match_id")
        .selectExpr(
            """concat(transform(radiant, hero -> 2L * hero + int(radiant_win)),
                  transform(dire, hero -> 2L * hero + int(NOT radiant_win))) AS items"""
        )
    )
    return (
        count_co_occurrences(matches)
        .selectExpr(
            "shiftright(item, 1) :: int AS hero_id",
            "shiftright(other, 1) :: int AS other_hero_id",
            "if(item & 1 = other & 1, 'with', 'against') AS relation",
            "sets AS games",
            "sets * (item & 1) AS wins",
        )
        .filter("hero_id <> other_hero_id")
        .groupBy("hero_id", "other_hero_id", "relation")
        .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
        .withColumn("win_rate", expr("wins / games"))
    )


def frequent_hero_sets(
    spark: SparkSession, input_dir: str, *, one_side_in: int = 1000
) -> DataFrame:
    """Find frequent itemsets of two to five heroes played on the same side.

    An itemset must occur on at least two sides and have support of at least ``1 / one_side_in``.
    """
    matches = heroes_per_side(Warehouse(spark, input_dir).read("match_stage"))
    sides = materialize(
        matches.selectExpr("explode(array(radiant, dire)) AS items").filter(
            "size(items) > 0"
        )
    )
    side_count = sides.count()
    min_count = max(2, math.ceil(side_count / one_side_in))
    return find_frequent_itemsets(sides, min_count, max_size=5).selectExpr(
        "array_join(itemset, ',') AS heroes",
        "size(itemset) AS set_size",
        "count AS sides",
        f"count / {side_count} AS support",
    )
