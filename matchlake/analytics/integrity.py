"""Match anomaly scores for integrity review. A high score is not proof of misconduct."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, greatest, lit, sqrt, when

from matchlake.analytics.timelines import gold_leads
from matchlake.functions.binding import with_computed_column
from matchlake.functions.matches import (
    is_identified_account,
    is_rated,
    explode_sides,
    wins_and_losses,
)
from matchlake.operators.joins import join_summary
from matchlake.session import materialize
from matchlake.sources.warehouse import Warehouse

# Minimum number of other observations needed for a team or player baseline.
_MIN_BASELINE_ROWS = 5

# Player statistics to compare: -1 where lower is worse, 1 where higher is worse.
_UNDERPERFORMANCE_SIGNS = {
    "kills": -1,
    "gold_per_min": -1,
    "hero_damage": -1,
    "deaths": 1,
}


def _with_leave_one_out_z_scores(
    df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Replace each measure with its z-score against the *other* rows with the same key.

    Excluding a row from its own baseline prevents outlier masking. The standard deviation is
    floored at 1 so that a near-constant baseline does not inflate a small difference.
    """
    baselines = df.groupBy(key).agg(
        *(
            expr(
                f"struct(count({m}) AS n, avg({m}) AS mean, var_pop({m}) AS var) AS usual_{m}"
            )
            for m in measures
        )
    )

    def z_score(measure: str) -> Column:
        n, mean, variance = (
            col(f"usual_{measure}")[field] for field in ["n", "mean", "var"]
        )
        residual = col(measure) - mean
        loo_residual = residual * n / (n - 1)
        loo_variance = (n * variance - residual * loo_residual) / (n - 2)
        stddev = sqrt(greatest(loo_variance, lit(1)))
        return when(n > _MIN_BASELINE_ROWS, loo_residual / stddev)

    return join_summary(df, baselines, key).withColumns(
        {m: z_score(m) for m in measures}
    )


def _score_upsets(results: DataFrame) -> DataFrame:
    """Compute the log odds against each result from both teams' smoothed leave-one-out records."""
    team_records = results.groupBy("team_id").agg(*wins_and_losses())
    win_log_odds = "ln((wins - int(won) + 2) / (losses - int(NOT won) + 2))"
    return (
        join_summary(results, team_records, "team_id")
        .groupBy("match_id", "leagueid")
        .agg(
            expr("max(team_id) FILTER (WHERE NOT won) AS loser_team_id"),
            expr(f"sum(if(won, -1, 1) * {win_log_odds}) AS upset"),
        )
    )


def _score_gold_swings(matches: DataFrame) -> DataFrame:
    """Z-score the loser's largest one-minute drop in gold lead against its other matches."""
    deltas = (
        "zip_with(slice(leads, 2, size(leads)), leads, (now, was) -> bigint(now) - was)"
    )
    max_drops = materialize(
        with_computed_column(
            matches.filter("radiant_gold_adv IS NOT NULL"), "leads", gold_leads()
        )
        .select("match_id", expr(f"{deltas} AS changes"), explode_sides())
        .selectExpr(
            "match_id",
            "team_id",
            "won",
            "if(isradiant, -array_min(changes), array_max(changes)) AS gold_swing",
        )
    )
    z_scores = _with_leave_one_out_z_scores(max_drops, "team_id", ["gold_swing"])
    return z_scores.filter("NOT won").select("match_id", "gold_swing")


def _score_player_slumps(plays: DataFrame, results: DataFrame) -> DataFrame:
    """Average the losing players' underperformance z-scores, relative to their other losses."""
    losing_sides = results.filter("NOT won").select("match_id", "isradiant")
    losses = (
        plays.filter(is_identified_account())
        .distinct()
        .join(losing_sides, ["match_id", "isradiant"])
    )
    signed_scores = ", ".join(
        f"{sign} * {m}" for m, sign in _UNDERPERFORMANCE_SIGNS.items()
    )
    return (
        _with_leave_one_out_z_scores(
            losses, "account_id", list(_UNDERPERFORMANCE_SIGNS)
        )
        .selectExpr("match_id", f"explode(array({signed_scores})) AS slump")
        .groupBy("match_id")
        .agg(avg("slump").alias("player_slump"))
    )


def suspicious_match_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every decided match by how far the loser deviated from its baseline performance.

    ``upset`` measures the result, ``gold_swing`` the loser's worst minute and ``player_slump`` its
    players' statistics. A signal without enough history is null. ``score`` is the Euclidean norm
    of the positive signals, and ``main_signal`` names the largest one.
    """
    warehouse = Warehouse(spark, input_dir)
    matches = warehouse.read("match_league_stag").filter(is_rated())
    results = matches.select("match_id", "leagueid", explode_sides())
    signals = ["upset", "gold_swing", "player_slump"]
    sum_of_squares = " + ".join(
        f"power(greatest({signal}, 0), 2)" for signal in signals
    )
    cases = " ".join(f"WHEN {signal} THEN '{signal}'" for signal in signals)
    return (
        _score_upsets(results)
        .join(_score_gold_swings(matches), "match_id", "left")
        .join(
            _score_player_slumps(warehouse.read("match_stage"), results),
            "match_id",
            "left",
        )
        .selectExpr(
            "*",
            f"sqrt({sum_of_squares}) AS score",
            f"if(score > 0, CASE greatest({', '.join(signals)}) {cases} END, NULL) AS main_signal",
        )
    )
