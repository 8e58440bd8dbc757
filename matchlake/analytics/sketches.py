"""Approximate aggregates from mergeable sketches, where exact results would shuffle every row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    struct,
    when,
)

from matchlake import schemas
from matchlake.functions.json_values import parse_object_array
from matchlake.functions.matches import match_day
from matchlake.sources.warehouse import Warehouse

# 2^14 registers give a standard error of 0.8% in 16 KB.
_HLL_BITS = 14
# The rank error of a percentile is at most the inverse of this.
_PERCENTILE_ACCURACY = 1000
# With this many counters, a message's count is off by at most 0.03% of all messages.
_TRACKED_MESSAGES = 10_000


def active_accounts(sketches: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Estimate active accounts in trailing windows of ``periods`` days from daily sketches only."""
    exploded = sketches.selectExpr(
        "*", f"explode(sequence(0, {max(periods) - 1})) AS age"
    )

    def estimate_accounts(days: int) -> Column:
        merged = hll_union_agg(when(col("age") < days, col("accounts")))
        return hll_sketch_estimate(merged).alias(f"accounts_{days}d")

    daily_row_count = expr("max(player_rows) FILTER (WHERE age = 0) AS player_rows")
    return (
        exploded.groupBy(date_add("day", "age").alias("day"))
        .agg(daily_row_count, *map(estimate_accounts, periods))
        .filter("player_rows IS NOT NULL")
    )


def approx_active_players(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate active accounts per day and over trailing 7-day and 30-day windows.

    One HyperLogLog sketch per day is saved to ``daily_account_sketches``; ``active_accounts`` can
    estimate any other period from that table.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    match_days = (
        warehouse.read("match_league_stag").select("match_id", match_day()).dropna()
    )
    sketches = (
        warehouse.read("match_stage")
        .filter("account_id IS NOT NULL")
        .join(match_days, "match_id")
        .groupBy("day")
        .agg(
            count("*").alias("player_rows"),
            hll_sketch_agg("account_id", _HLL_BITS).alias("accounts"),
        )
    )
    return active_accounts(
        warehouse.save("daily_account_sketches", sketches), periods=[1, 7, 30]
    )


def approx_hero_benchmarks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each hero's 10th, 50th, 90th and 99th percentile of four measures."""
    measures = ["gold_per_min", "xp_per_min", "last_hits", "hero_damage"]
    percentiles = [10, 50, 90, 99]

    def summarize_measure(measure: str) -> Column:
        values = percentile_approx(
            measure, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
        )
        return struct(count(measure).alias("value_count"), values.alias("at")).alias(
            measure
        )

    return (
        Warehouse(spark, input_dir)
        .read("match_stage")
        .filter("hero_id IS NOT NULL")
        .groupBy("hero_id")
        .agg(*map(summarize_measure, measures))
        .unpivot("hero_id", measures, "measure", "summary")
        .selectExpr(
            "hero_id",
            "measure",
            "summary.value_count",
            *(
                f"summary.at[{i}] AS p{percentile}"
                for i, percentile in enumerate(percentiles)
            ),
        )
        .filter("value_count > 0")
    )


def approx_frequent_messages(
    spark: SparkSession, input_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find chat messages making up at least ``min_share`` of the total and estimate their counts.

    The threshold is lowered by 10% to avoid false negatives, so a few messages just below
    ``min_share`` may be included.
    """
    threshold = 0.9 * min_share
    chat_lines = parse_object_array(
        col("chat"), schemas.select_fields(schemas.CHAT_LINE, "key")
    )
    return (
        Warehouse(spark, input_dir)
        .read("match_league_stag")
        .filter("chat IS NOT NULL")
        .select(inline(chat_lines))
        .filter("key IS NOT NULL")
        .selectExpr(
            f"approx_top_k(key, {int(1.1 / threshold)}, {_TRACKED_MESSAGES}) AS top",
            "count(*) AS total_messages",
        )
        .selectExpr("inline(top) AS (message, estimated_uses)", "total_messages")
        .filter(f"estimated_uses >= {threshold} * total_messages")
    )
