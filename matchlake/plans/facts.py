"""Star schema jobs: the play and series facts, and the series, player and date dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from matchlake.functions.matches import map_id, match_day, play_team, explode_sides
from matchlake.functions.times import date_key
from matchlake.operators.joins import left_join_salting_nulls
from matchlake.operators.merge import get_changed_rows
from matchlake.operators.unions import union_all
from matchlake.session import materialize
from matchlake.sources.warehouse import Append, Change, Merge, Replace, Warehouse

SERIES_FACT_STEP = "build_series_fact"
PLAY_FACT_STEP = "build_play_fact"
LEAGUE_SERIES_STEP = "build_league_series"

SERIES_FACT_KEY = ["series_id", "team_id", "date_key"]
PLAY_FACT_KEY = ["match_id", "account_id"]

# Maps each play fact measure to its source column in ``match_stage``.
_PLAY_MEASURES = {
    "win_count": "win",
    "lose_count": "lose",
    "kills": "kills",
    "death": "deaths",
    "assist": "assists",
    "gold_per_min": "gold_per_min",
    "xp_per_min": "xp_per_min",
    "last_hit": "last_hits",
    "deny_hit": "denies",
    "hero_damage": "hero_damage",
}


def with_date_key(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Replace ``day`` with its ``date_key``, which is null for days not in the date dimension."""
    # Safe to broadcast: the dimension has only one row per calendar date.
    date_keys = broadcast(dates.selectExpr("date AS day", "date_key"))
    return df.join(date_keys, "day", "left").drop("day")


def build_series_summaries(matches: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate each series by type, by day and by team. ``grain`` identifies the grouping set."""
    dated_matches = with_date_key(
        matches.select("*", match_day(), match_day().alias("played_on")), dates
    )
    grains = [["series_type"], ["played_on", "date_key"], ["team_id"]]
    return (
        dated_matches.select(
            "series_id", "series_type", "played_on", "date_key", explode_sides()
        )
        .groupingSets(
            [["series_id", *grain] for grain in grains], "series_id", *sum(grains, [])
        )
        .agg(
            expr("""CASE 0 WHEN grouping(series_type) THEN 'type' WHEN grouping(team_id)
                      THEN 'team' ELSE 'day' END AS grain"""),
            count_if("isradiant").alias("matches"),
            F.sum(col("won").cast("int")).alias("wins"),
            count("won").alias("decided"),
        )
    )


def compute_series_facts(matches: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute wins and losses for multi-match series, with one row per series, team and day.

    Take care when summing these rows. Each daily row holds the totals for the whole series. A
    series is counted once per series type in which it has multiple matches, so two such types
    double its counts. Both counts are null if no result is known.

    Each series fans out to teams x days rows, which Spark cannot estimate from the join's input
    size. Team rows are therefore salted, and the days are replicated only to the salts in use.
    """
    num_partitions = matches.sparkSession.sparkContext.defaultParallelism
    salt = expr(
        f"CASE grain WHEN 'team' THEN pmod(xxhash64(team_id), {8 * num_partitions}) END"
    )
    summaries = materialize(
        build_series_summaries(matches, dates).withColumn("salt", salt)
    )
    series = summaries.groupBy("series_id").agg(
        expr("count_if(grain = 'type' AND matches > 1) AS repeats"),
        expr("collect_list(struct(date_key)) FILTER (WHERE grain = 'day') AS days"),
        collect_set("salt").alias("salts"),
    )
    salted_series = series.filter("repeats > 0").selectExpr(
        "* EXCEPT (salts)", "explode(salts) AS salt"
    )
    team_totals = summaries.filter("grain = 'team'").repartition(
        num_partitions, "series_id", "salt"
    )
    daily_rows = team_totals.join(
        salted_series.hint("merge"), ["series_id", "salt"]
    ).selectExpr("series_id", "team_id", "repeats", "wins", "decided", "inline(days)")
    return daily_rows.selectExpr(
        *SERIES_FACT_KEY,
        "0 AS draw_count",
        "repeats * wins AS win_count",
        "repeats * (decided - wins) AS lost_count",
    )


def compute_play_facts(
    match_stage: DataFrame, matches: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute one fact per account and match, with its team, hero, date, side and ten measures.

    Staged rows are deduplicated by keeping the maximum per key, so the result is independent of
    row order. Rows where either id is null cannot be identified as duplicates and are all kept.

    Staged rows are read and shuffled only once: deduplication reuses the join's partitioning.
    """
    measures = [col(source).alias(name) for name, source in _PLAY_MEASURES.items()]
    fact_struct = struct(play_team(), "hero_id", map_id(), *measures).alias("fact")
    match_dates = with_date_key(matches.select("match_id", match_day()), dates)
    dated_plays = left_join_salting_nulls(
        match_stage.select(*PLAY_FACT_KEY, fact_struct), match_dates, "match_id"
    )
    has_null_key = expr("match_id IS NULL OR account_id IS NULL")
    deduplicated = dated_plays.groupBy(
        "_place",
        "_is_keyless",
        *PLAY_FACT_KEY,
        "date_key",
        when(has_null_key, col("fact")),
    ).agg(F.max("fact").alias("greatest"), count_if(has_null_key).alias("copies"))
    facts = deduplicated.withColumn(
        "copy", expr("explode(sequence(1, greatest(copies, 1)))")
    )
    return facts.select(*PLAY_FACT_KEY, "date_key", "greatest.*").select(
        "account_id",
        "team_id",
        "hero_id",
        "date_key",
        "match_id",
        "map_id",
        *_PLAY_MEASURES,
    )


def league_series(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Return one row per series, league and series type, with the league name and tier if known."""
    series = matches.select("series_id", "leagueid", "series_type").distinct()
    return series.join(leagues, "leagueid", "left").selectExpr(
        "series_id", "name AS league_name", "tier AS league_tier", "series_type"
    )


def player_dimension(
    profiles: DataFrame, rosters: DataFrame, teams: DataFrame, match_stage: DataFrame
) -> DataFrame:
    """Return the profile and current team of every account found in profiles, rosters or plays.

    If an account has multiple current teams, use the most recently modified roster row, breaking
    ties by lowest team id.
    """
    membership_order = expr(
        "CASE WHEN is_current_team_member THEN struct(modified, ~team_id) END"
    )
    account_rows = union_all(
        [
            rosters.select(
                "account_id", "team_id", membership_order.alias("membership")
            ),
            profiles.select("account_id"),
            match_stage.select("account_id").distinct(),
        ]
    )
    accounts = (
        account_rows.filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(
            count("membership").alias("current_teams"),
            max_by("team_id", "membership").alias("team_id"),
        )
    )
    with_profiles = accounts.join(
        profiles.withColumn("has_profile", lit(True)), "account_id", "left"
    )
    players = with_profiles.selectExpr(
        "account_id",
        "has_profile IS NOT NULL AS has_profile",
        "personaname",
        "name",
        "loccountrycode",
        "mmr_estimate",
        "rank_tier",
        "current_teams",
        "team_id",
    )
    team_names = teams.selectExpr("team_id", "name AS team_name", "tag AS team_tag")
    with_team_names = left_join_salting_nulls(players, team_names, "team_id")
    return with_team_names.select(*players.columns, "team_name", "team_tag")


def _build_fact_merge(
    warehouse: Warehouse, table: str, facts: DataFrame, key: list[str]
) -> dict[str, Change]:
    """Build a merge of only new and changed facts, to avoid rewriting unchanged files."""
    if warehouse.has(table):
        facts = get_changed_rows(warehouse.read(table), facts, key)
    return {table: Merge(facts, key)}


def series_fact_merge(warehouse: Warehouse) -> dict[str, Change]:
    """Build the merge that updates ``series_fact`` from the current source tables."""
    facts = compute_series_facts(
        *map(warehouse.read, ["match_league_stag", "date_dimension"])
    )
    return _build_fact_merge(warehouse, "series_fact", facts, SERIES_FACT_KEY)


def play_fact_merge(warehouse: Warehouse) -> dict[str, Change]:
    """Build the merge that updates ``play_fact`` from the current source tables."""
    facts = compute_play_facts(
        *map(warehouse.read, ["match_stage", "match_league_stag", "date_dimension"])
    )
    return _build_fact_merge(warehouse, "play_fact", facts, PLAY_FACT_KEY)


def merge_series_fact(warehouse: Warehouse) -> None:
    warehouse.commit(SERIES_FACT_STEP, series_fact_merge(warehouse))


def merge_play_fact(warehouse: Warehouse) -> None:
    warehouse.commit(PLAY_FACT_STEP, play_fact_merge(warehouse))


def write_league_series(warehouse: Warehouse, append: bool = False) -> None:
    series = league_series(
        warehouse.read("match_league_stag"), warehouse.read("league_stag")
    )
    change = Append(series) if append else Replace(series)
    warehouse.commit(LEAGUE_SERIES_STEP, {"league_series": change})


def build_series_fact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each team's series results into ``series_fact``, keyed by series, team and date."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    merge_series_fact(warehouse)
    return warehouse.read("series_fact")


def build_play_fact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged player rows into ``play_fact``, keyed by account and match."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    merge_play_fact(warehouse)
    return warehouse.read("play_fact")


def build_league_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    append: bool = False,
) -> DataFrame:
    """Overwrite the ``league_series`` dimension, or append to it if ``append`` is set."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    write_league_series(warehouse, append)
    return warehouse.read("league_series")


def build_player_dimension(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``player_dimension``, which has a row for every account in the play fact."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    tables = map(
        warehouse.read,
        ["people_stag", "player_stag", "league_team_stag", "match_stage"],
    )
    return warehouse.save("player_dimension", player_dimension(*tables))


def extend_date_dimension(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend ``date_dimension`` to a contiguous date range that covers every match day.

    Existing dates keep their keys. The result flags added dates with ``is_new``.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    existing = warehouse.read_or_empty("date_dimension")
    dates = existing.select("date").union(
        warehouse.read("match_league_stag").select(match_day())
    )
    calendar = dates.selectExpr("sequence(min(date), max(date)) AS dates").select(
        explode("dates").alias("date")
    )
    extended = calendar.join(existing, "date", "left").withColumn(
        "date_key", coalesce("date_key", date_key(col("date")))
    )
    existing_flags = existing.selectExpr("date", "false AS is_new")
    return (
        warehouse.save("date_dimension", extended)
        .join(existing_flags, "date", "left")
        .fillna(True)
    )
