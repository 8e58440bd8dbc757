"""Streaming jobs for matches and player rows. Results are independent of arrival order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from matchlake.functions.digests import row_digest
from matchlake.functions.matches import best_of, match_day, play_team, explode_sides
from matchlake.functions.times import epoch_seconds
from matchlake.operators.merge import anti_join
from matchlake.operators.ranking import top_n_per_key
from matchlake.plans.facts import with_date_key
from matchlake.session import materialize, staged
from matchlake.sources.warehouse import Append, Merge, Replace, Warehouse
from matchlake.streaming.outputs import (
    ChangeLog,
    MicroBatch,
    Output,
    create_append_sink,
)
from matchlake.streaming.replay import DEFAULT_DELIVERIES, replay

_SESSION_GAP_SECONDS = 3 * 3600
_LATENESS_THRESHOLD_SECONDS = 72 * 3600

_SERIES_TEAM_KEY = ["series_id", "team_id"]
_WIN_COLUMNS = ["start_time", "match_id", "wins_needed"]
# Maximum number of wins needed to clinch any series.
_MAX_WINS_NEEDED = 3


def _series_scores_change_log(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog(warehouse, "series_scores", _SERIES_TEAM_KEY)


def _league_activity_change_log(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog(warehouse, "league_activity", ["leagueid", "day"])


def _merge_partial_scores(counts: DataFrame, wins: DataFrame) -> DataFrame:
    """Sum partial scores and find the clinching match among the candidate wins.

    The candidates are a team's three earliest wins in best-of matches and its three earliest other
    wins. Late data can only move existing wins later in the order, so no other win can ever clinch.
    This bounds the state per score regardless of series length.
    """
    totals = counts.groupBy(*_SERIES_TEAM_KEY).agg(
        *(F.sum(name).alias(name) for name in ["wins", "losses", "undecided"])
    )
    candidate_wins = top_n_per_key(
        wins.selectExpr("*", "wins_needed IS NOT NULL AS can_clinch"),
        key=[*_SERIES_TEAM_KEY, "can_clinch"],
        order=["start_time", "match_id"],
        count=_MAX_WINS_NEEDED,
    )
    sorted_wins = sort_array(collect_list(struct(*_WIN_COLUMNS)))
    early_wins = candidate_wins.groupBy(*_SERIES_TEAM_KEY).agg(
        sorted_wins.alias("early_wins")
    )
    clinch_expr = "get(filter(early_wins, (win, earlier) -> earlier + 1 >= win.wins_needed), 0).match_id"
    return totals.join(early_wins, _SERIES_TEAM_KEY, "left").withColumn(
        "clinched_match_id", expr(clinch_expr)
    )


def score_series(warehouse: Warehouse, matches: DataFrame) -> list[Output]:
    """Maintain each team's series score and clinching match in ``series_scores``."""
    change_log = _series_scores_change_log(warehouse)

    def update_scores(batch: MicroBatch) -> None:
        counts = batch.rows.selectExpr(
            *_SERIES_TEAM_KEY,
            "bigint(won IS TRUE) AS wins",
            "bigint(won IS FALSE) AS losses",
            "bigint(won IS NULL) AS undecided",
        )
        wins = batch.rows.filter("won").select(*_SERIES_TEAM_KEY, *_WIN_COLUMNS)
        if not batch.is_first:
            existing_scores = change_log.current(keys=batch.rows)
            counts = counts.unionByName(existing_scores.select(*counts.columns))
            wins = wins.unionByName(
                existing_scores.select(*_SERIES_TEAM_KEY, inline("early_wins"))
            )
        change_log.write(batch, _merge_partial_scores(counts, wins))

    wins_needed = ceil(best_of(col("series_type")) / 2).alias("wins_needed")
    team_results = matches.select(
        "series_id", "start_time", "match_id", wins_needed, explode_sides()
    )
    return [Output(change_log.table, team_results, update_scores)]


def date_plays(
    warehouse: Warehouse, player_rows: DataFrame, matches: DataFrame
) -> list[Output]:
    """Append each distinct player row to ``dated_plays`` once its match has arrived.

    A stream-stream join would keep every row in state indefinitely, since late data cannot be
    dropped. Instead, the state holds only a digest of each play for deduplication. Plays are
    buffered in ``waiting_plays`` until their match is in ``arrived_matches``. Each micro-batch uses
    a regular batch join, which lets Spark split skewed match keys.
    """
    play_columns = ["account_id", "match_id", "team_id", "hero_id", "kills", "assists"]

    def join_plays_to_matches(batch: MicroBatch) -> None:
        with staged(batch.rows) as batch_df:
            plays = batch_df.filter("is_play").select(*play_columns)
            known_matches = new_matches = batch_df.filter("NOT is_play").select(
                "match_id", "leagueid", "date_key"
            )
            if not batch.is_first:
                plays = plays.unionByName(warehouse.read("waiting_plays"))
                known_matches = new_matches.unionByName(
                    warehouse.read("arrived_matches")
                )
            facts = plays.join(known_matches, "match_id").select(
                "account_id",
                "match_id",
                "team_id",
                "hero_id",
                "leagueid",
                "date_key",
                "kills",
                "assists",
            )
            batch.commit(
                {
                    "dated_plays": Append(facts),
                    "waiting_plays": Replace(
                        anti_join(plays, known_matches, ["match_id"])
                    ),
                    "arrived_matches": Append(new_matches),
                }
            )

    distinct_plays = (
        player_rows.filter("match_id IS NOT NULL")
        .select("*", play_team(), row_digest(player_rows.columns).alias("digest"))
        .select(*play_columns, "digest", lit(True).alias("is_play"))
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    dated_matches = with_date_key(
        matches.select(
            "match_id", "leagueid", match_day(), lit(False).alias("is_play")
        ),
        warehouse.read("date_dimension"),
    )
    plays_and_matches = distinct_plays.unionByName(
        dated_matches, allowMissingColumns=True
    )
    return [Output("dated_plays", plays_and_matches, join_plays_to_matches)]


def total_league_days(warehouse: Warehouse, matches: DataFrame) -> list[Output]:
    """Maintain daily totals per league in ``league_activity``.

    A match is late if it was loaded more than 72 hours after it started. Matches with a null start
    time are written to ``undated_matches``.
    """
    load_delay = epoch_seconds(col("created")) - col("start_time")
    daily_totals = (
        matches.filter("start_time IS NOT NULL")
        .groupBy("leagueid", match_day())
        .agg(
            count("*").alias("matches"),
            count_if("radiant_win").alias("radiant_wins"),
            expr("sum(nvl(duration, 0)) AS play_seconds"),
            count_if(load_delay > _LATENESS_THRESHOLD_SECONDS).alias("late_matches"),
        )
    )
    undated_matches = matches.filter("start_time IS NULL")
    return [
        _league_activity_change_log(warehouse).output(daily_totals),
        create_append_sink("undated_matches", undated_matches),
    ]


def _aggregate_intervals(intervals: DataFrame, group_column: str) -> DataFrame:
    return (
        intervals.groupBy("team_id", group_column)
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("matches").alias("matches"),
            F.sum("play_seconds").alias("play_seconds"),
        )
        .drop(group_column)
    )


def _sessionize_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each team's play intervals that are at most the session gap apart.

    Intervals starting in the same gap-sized time bucket always share a session. Pre-aggregating
    them limits the window input to eight rows per team per day, regardless of match volume.
    """
    bucketed_intervals = intervals.withColumn(
        "slot", floor(col("first_start") / _SESSION_GAP_SECONDS)
    )
    team_window = Window.partitionBy("team_id").orderBy("first_start")
    previous_max_start = F.max("last_start").over(
        team_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = when(
        col("first_start") - previous_max_start <= _SESSION_GAP_SECONDS, 0
    ).otherwise(1)
    sessionized_df = _aggregate_intervals(bucketed_intervals, "slot").withColumn(
        "session", F.sum(is_new_session).over(team_window)
    )
    return _aggregate_intervals(sessionized_df, "session")


def _filter_adjacent_sessions(sessions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return sessions within one session gap of the range of their team's new ``intervals``."""
    time_ranges = intervals.groupBy(col("team_id").alias("team")).agg(
        (F.min("first_start") - _SESSION_GAP_SECONDS).alias("earliest"),
        (F.max("last_start") + _SESSION_GAP_SECONDS).alias("latest"),
    )
    overlaps = expr(
        "team_id = team AND last_start >= earliest AND first_start <= latest"
    )
    return sessions.join(time_ranges, overlaps, "left_semi")


def group_team_sessions(warehouse: Warehouse, matches: DataFrame) -> list[Output]:
    """Maintain each team's sessions of consecutive matches in ``team_sessions``.

    A late match can merge two sessions. Spark's session windows cannot retract an emitted session,
    so each batch is merged with the overlapping or adjacent stored sessions instead.
    """
    table = "team_sessions"

    def update_sessions(batch: MicroBatch) -> None:
        intervals = materialize(batch.rows)
        existing_sessions = (
            intervals.limit(0) if batch.is_first else warehouse.read(table)
        )
        adjacent_sessions = _filter_adjacent_sessions(existing_sessions, intervals)
        sessions = _sessionize_intervals(intervals.unionByName(adjacent_sessions))
        batch.commit(
            {
                table: Merge(
                    sessions, ["team_id", "first_start"], scope=adjacent_sessions
                )
            }
        )

    match_intervals = matches.filter("start_time IS NOT NULL").selectExpr(
        "explode(array_distinct(array(radiant_team_id, dire_team_id))) AS team_id",
        "start_time AS first_start",
        "start_time AS last_start",
        "1L AS matches",
        "nvl(duration, 0L) AS play_seconds",
    )
    return [Output(table, match_intervals, update_sessions)]


def _read_stored_matches(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the match table, selecting only the columns that the streaming jobs use."""
    columns = [
        "match_id",
        "leagueid",
        "series_id",
        "series_type",
        "radiant_team_id",
        "dire_team_id",
        "radiant_win",
        "start_time",
        "duration",
        "created",
    ]
    return {"match_league_stag": warehouse.read("match_league_stag").select(*columns)}


def stream_series_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay matches and track the running score and clinching match of each series."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    replay(warehouse, score_series, _read_stored_matches(warehouse), deliveries)
    return _series_scores_change_log(warehouse).current().drop("early_wins")


def stream_dated_plays(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay player rows and matches as two streams and join them into dated play facts."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    tables = {
        "match_stage": warehouse.read("match_stage"),
        **_read_stored_matches(warehouse),
    }
    replay(warehouse, date_plays, tables, deliveries)
    return warehouse.read("dated_plays")


def stream_league_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay matches and compute daily totals per league, updating them as late matches arrive."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    replay(warehouse, total_league_days, _read_stored_matches(warehouse), deliveries)
    return _league_activity_change_log(warehouse).current()


def stream_team_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay matches and sessionize them per team, with at most 3 hours between start times."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    replay(warehouse, group_team_sessions, _read_stored_matches(warehouse), deliveries)
    return warehouse.read("team_sessions")
