"""Column expressions for match rows and per-player match rows."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, expr, when

from matchlake.functions.times import epoch_seconds, timestamp, utc_day, utc_month

# The account id that the service reports for every player with a hidden profile.
ANONYMOUS_ACCOUNT_ID = 4_294_967_295


def match_day() -> Column:
    return utc_day(col("start_time")).alias("day")


def match_month() -> Column:
    return utc_month(col("start_time")).alias("month")


def starts_before(cutoff: datetime) -> Column:
    return col("start_time") < ceil(epoch_seconds(timestamp(cutoff))).cast("bigint")


def explode_sides() -> Column:
    """Explode a match into one row per side: (team_id, opponent_id, isradiant, won).

    ``won`` is null for both sides of an undecided match.
    """
    return expr("""inline(array(
        named_struct('team_id', radiant_team_id, 'opponent_id', dire_team_id,
                     'isradiant', true, 'won', radiant_win),
        named_struct('team_id', dire_team_id, 'opponent_id', radiant_team_id,
                     'isradiant', false, 'won', NOT radiant_win)
    ))""")


def wins_and_losses() -> list[Column]:
    """Return win and loss count aggregates for ``explode_sides``, ignoring undecided matches."""
    return [expr("count_if(won) AS wins"), expr("count_if(NOT won) AS losses")]


def team_on_side(is_radiant: Column) -> Column:
    """Return the Radiant team id if ``is_radiant`` is true, Dire's if false, and null if null."""
    return when(is_radiant, col("radiant_team_id")).when(
        ~is_radiant, col("dire_team_id")
    )


def play_team() -> Column:
    """Return the id of the team that the player played for in the match."""
    return team_on_side(col("isradiant")).alias("team_id")


def map_id() -> Column:
    """Return the star schema key for a player's side: 1 for Radiant and 2 for Dire."""
    return expr("CASE isradiant WHEN true THEN 1 WHEN false THEN 2 END AS map_id")


def best_of(series_type: Column) -> Column:
    """Return the maximum number of matches in a series, or null if unknown for its type."""
    return when(series_type == 1, 3).when(series_type == 2, 5)


def side_won(side: Column) -> Column:
    """Check whether ``side`` (0 = Radiant, 1 = Dire in nested data) won; null for other values."""
    return when(side == 0, col("radiant_win")).when(side == 1, ~col("radiant_win"))


def is_rated() -> Column:
    """Check whether a match counts toward ratings: it has a winner and two distinct teams."""
    return expr("radiant_win IS NOT NULL AND radiant_team_id <> dire_team_id")


def is_identified_account() -> Column:
    """Check whether ``account_id`` identifies one player, i.e. is neither null nor anonymous."""
    return col("account_id") != ANONYMOUS_ACCOUNT_ID
