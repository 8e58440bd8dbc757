"""Jobs over the full snapshot history, rather than the latest state that the loads keep.

These jobs read every valid file, regardless of its age or whether its id is active.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, greatest, lag, struct

from matchlake import schemas
from matchlake.folders import (
    ACCOUNTS,
    LEAGUE_MATCHES,
    LEAGUE_TEAMS,
    ROSTERS,
    SnapshotFolder,
)
from matchlake.functions.matches import explode_sides
from matchlake.functions.times import epoch_seconds, timestamp
from matchlake.operators.ordered import as_of_join, collapse_runs, ordered_window
from matchlake.operators.ranking import latest_per_key
from matchlake.plans.batches import FILE_COLUMNS, checked_batch
from matchlake.session import materialize
from matchlake.sources.payloads import explode_valid_records
from matchlake.sources.snapshots import RECORD_ORDER, read_all_snapshots
from matchlake.sources.warehouse import DEFAULT_RUN_TIME, Replace, Warehouse


def backfill_league_matches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the match table from all match list snapshots into ``match_league_backfill``.

    This recovers matches dropped from newer lists. Each match uses its latest record; ``created``
    and ``modified`` are its first-seen and last-seen times. Returns the main columns.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    step = "backfill_league_matches"
    table = "match_league_backfill"
    with checked_batch(
        read_all_snapshots(warehouse, [LEAGUE_MATCHES]), LEAGUE_MATCHES
    ) as batch:
        snapshot_stats = (
            batch.records()
            .groupBy("match_id")
            .agg(
                count_distinct("path").alias("snapshots"),
                F.min("file_time").alias("created"),
                F.max("file_time").alias("modified"),
            )
        )
        matches = (
            batch.last_records()
            .selectExpr(*schemas.LEAGUE_MATCH)
            .join(snapshot_stats, "match_id")
        )
        warehouse.commit(
            step, {table: Replace(matches), **batch.log_entries(warehouse, step)}
        )
    return warehouse.read(table).select(
        "match_id",
        "leagueid",
        "series_id",
        "start_time",
        "radiant_win",
        "positive_votes",
        "snapshots",
        "created",
        "modified",
    )


def _read_valid_records(
    warehouse: Warehouse, folder: SnapshotFolder, fields: Iterable[str]
) -> DataFrame:
    """Read ``fields`` of all valid records, parsing once. Empty files yield a null-position row."""
    records = explode_valid_records(
        read_all_snapshots(warehouse, [folder]),
        folder,
        FILE_COLUMNS,
        keep_empty_files=True,
    )
    return materialize(records.select(*FILE_COLUMNS, "position", *fields))


def _get_next_file_values(records: DataFrame, column: str) -> DataFrame:
    """Return each file's ``path`` with the ``column`` value from the same entity's next file."""
    files = records.filter("nvl(position, 0) = 0").select(*FILE_COLUMNS)
    return ordered_window(
        files,
        ["entity_id"],
        [desc("file_time")],
        columns=lambda window: {f"next_{column}": lag(column).over(window)},
        look_back=1,
    ).select("path", f"next_{column}")


def _deduplicate_per_file(records: DataFrame, key: str) -> DataFrame:
    return latest_per_key(
        records.filter("position IS NOT NULL"), ["path", key], ["position"]
    )


def match_change_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the matches 'added', 'removed' or 'changed' between a league's consecutive snapshots.

    Each row has the path of the later snapshot. Nested fields are not compared, and missing, null
    and empty values are treated as equal.
    """
    fields = schemas.scalar_fields(schemas.LEAGUE_MATCH)
    records = _read_valid_records(Warehouse(spark, input_dir), LEAGUE_MATCHES, fields)
    current = _deduplicate_per_file(records, "match_id").select(
        "path", "match_id", struct(*fields).alias("new")
    )
    previous = current.join(
        _get_next_file_values(records, "path").dropna(), "path"
    ).selectExpr("next_path AS path", "match_id", "new AS old")
    changed_fields_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in sorted(fields)
    )
    return (
        current.join(previous, ["path", "match_id"], "full")
        .filter("NOT (old <=> new)")
        .selectExpr(
            "path",
            "match_id",
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                    ELSE 'changed' END AS change""",
            f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_fields_sql})) AS changed_fields",
        )
    )


def roster_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``roster_history``, an SCD Type 2 table of team memberships, from roster snapshots.

    A period begins with the first snapshot that lists the account as a current member, and ends
    with the first that does not. ``valid_to`` is null for ongoing memberships.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    records = _read_valid_records(
        warehouse, ROSTERS, ["account_id", "is_current_team_member"]
    )
    memberships = (
        _deduplicate_per_file(records, "account_id")
        .filter("is_current_team_member")
        .join(_get_next_file_values(records, "file_time"), "path")
        .select("entity_id", "account_id", "file_time", "next_file_time")
    )
    periods = collapse_runs(
        memberships,
        ["entity_id", "account_id"],
        ["file_time"],
        lambda previous, row: previous["next_file_time"] == row["file_time"],
    ).selectExpr(
        "entity_id",
        "account_id",
        "first.file_time AS valid_from",
        "last.next_file_time AS valid_to",
        "length AS snapshots",
    )
    return warehouse.save("roster_history", periods)


def accounts_as_of(
    spark: SparkSession, input_dir: str, *, moment: datetime = datetime(2023, 11, 1)
) -> DataFrame:
    """Return a point-in-time view of the account profiles as of ``moment``.

    Only files that were both fetched and landed by then are included.
    """
    files = read_all_snapshots(Warehouse(spark, input_dir), [ACCOUNTS])
    available_files = files.filter(
        greatest("file_time", "landed_at") <= timestamp(moment)
    )
    latest = latest_per_key(
        explode_valid_records(available_files, ACCOUNTS, FILE_COLUMNS),
        ["account_id"],
        RECORD_ORDER,
    )
    return latest.select(*schemas.ACCOUNT, "file_time")


def rating_at_match_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return both teams' latest fetched ratings as of each match's start time.

    Later snapshots are excluded, so the ratings can be used as model features without data leakage.
    """
    warehouse = Warehouse(spark, input_dir)
    records = explode_valid_records(
        read_all_snapshots(warehouse, [LEAGUE_TEAMS]), LEAGUE_TEAMS, FILE_COLUMNS
    )
    ratings = latest_per_key(
        records.filter("rating IS NOT NULL"),
        ["team_id", "file_time"],
        ["path", "position"],
    ).select(
        "team_id",
        epoch_seconds(col("file_time")).cast("bigint").alias("time"),
        "rating",
        "file_time",
    )
    matches = warehouse.read("match_league_stag")
    match_teams = matches.select("match_id", "start_time", explode_sides()).selectExpr(
        "match_id", "isradiant", "team_id", "start_time AS time"
    )
    return (
        as_of_join(match_teams, ratings, ["team_id"], "time")
        .groupBy("match_id")
        .agg(
            expr("max(rating) FILTER (WHERE isradiant) AS radiant_rating"),
            expr("max(file_time) FILTER (WHERE isradiant) AS radiant_rated_at"),
            expr("max(rating) FILTER (WHERE NOT isradiant) AS dire_rating"),
            expr("max(file_time) FILTER (WHERE NOT isradiant) AS dire_rated_at"),
        )
    )
