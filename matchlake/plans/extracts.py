"""Extract jobs that fetch JSON from the statistics service and land it in the snapshot store.

An extract fails fast if its endpoint is not usable. It returns one row per request, with the
``path`` of the landed response, or null if the request failed. A failure does not stop the other
requests. Older snapshots are retained, and a rerun overwrites the same paths. Live responses are
committed in small batches (waves), so an interrupted extract resumes when given the same output
directory and run time. Without a ``service``, the recorded responses in ``api_responses`` are used.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchlake import folders
from matchlake.folders import SnapshotFolder
from matchlake.functions.json_values import json_literal
from matchlake.functions.times import timestamp
from matchlake.operators.merge import anti_join
from matchlake.operators.unions import union_all
from matchlake.plans.fetching import (
    RateLimitPolicy,
    fetch,
    load_recorded_service,
    get_url_templates,
    with_urls,
)
from matchlake.sources.registry import active_ids
from matchlake.sources.service import Service
from matchlake.sources.snapshots import SNAPSHOT_TABLE, well_named
from matchlake.sources.warehouse import DEFAULT_RUN_TIME, Warehouse

NO_RATE_LIMIT = RateLimitPolicy()

# The service has strict rate limits on its account and match endpoints.
RATE_LIMITS = {
    **dict.fromkeys(folders.FOLDERS, NO_RATE_LIMIT),
    folders.ACCOUNTS: RateLimitPolicy(
        attempts=3, pause_seconds=40, retry_wait_seconds=60
    ),
    folders.MATCHES: RateLimitPolicy(pause_seconds=40),
}

_OUTCOME_COLUMNS = ["status", "path", "records"]


def _get_ids_to_fetch(warehouse: Warehouse, folder: SnapshotFolder) -> DataFrame:
    """Return a (folder, entity_id) row for each file to fetch for ``folder``."""
    folder_col = lit(folder.name).alias("folder")
    if not folder.ids:
        return warehouse.spark.range(1).select(
            folder_col, lit(None).cast("bigint").alias("entity_id")
        )
    if folder is folders.LEAGUE_TEAMS:
        active_leagues = warehouse.read("league_stag").filter("is_etl_active")
        return active_leagues.select(folder_col, col("leagueid").alias("entity_id"))
    return active_ids(warehouse.read("id_registry"), [folder])


def build_requests(
    warehouse: Warehouse, snapshot_folders: Sequence[SnapshotFolder]
) -> DataFrame:
    """Build the requests for all files in the given folders. Fails if an endpoint is not usable."""
    templates = get_url_templates(warehouse, snapshot_folders)
    return with_urls(
        union_all(_get_ids_to_fetch(warehouse, folder) for folder in snapshot_folders),
        templates,
    )


def extract(
    warehouse: Warehouse,
    folder: SnapshotFolder,
    service: Service | None,
    pacing: RateLimitPolicy,
    resume: bool = False,
) -> DataFrame:
    """Fetch and land a folder's files, returning the log entry for each request's last attempt."""
    requests = build_requests(warehouse, [folder])
    service = service or load_recorded_service(warehouse)
    return fetch(
        warehouse, get_extract_step_name(folder), requests, service, pacing, resume
    )


def get_extract_step_name(folder: SnapshotFolder) -> str:
    """Return the name of the step whose commit marks a folder's extract as complete."""
    return f"extract/{folder.name}"


def plan_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the requests that the next extracts would make, without sending them (dry run).

    The sum of ``pause_seconds`` is the minimum wait time for a live run over a single connection.
    """
    pause_by_folder = {
        folder.name: pacing.pause_seconds for folder, pacing in RATE_LIMITS.items()
    }
    return build_requests(Warehouse(spark, input_dir), folders.FOLDERS).withColumn(
        "pause_seconds",
        json_literal(pause_by_folder, "map<string,double>")[col("folder")],
    )


def extract_leagues(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    service: Service | None = None,
    pacing: RateLimitPolicy = NO_RATE_LIMIT,
) -> DataFrame:
    """Fetch and land the list of all leagues."""
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    return extract(warehouse, folders.LEAGUES, service, pacing).select(
        "url", *_OUTCOME_COLUMNS
    )


def extract_heroes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    service: Service | None = None,
    pacing: RateLimitPolicy = NO_RATE_LIMIT,
) -> DataFrame:
    """Fetch and land the list of all heroes."""
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    return extract(warehouse, folders.HEROES, service, pacing).select(
        "url", *_OUTCOME_COLUMNS
    )


def extract_league_teams(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    service: Service | None = None,
    pacing: RateLimitPolicy = NO_RATE_LIMIT,
) -> DataFrame:
    """Fetch and land the team list of every league marked active in ``league_stag``."""
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    outcomes = extract(warehouse, folders.LEAGUE_TEAMS, service, pacing)
    return outcomes.select("entity_id", "url", *_OUTCOME_COLUMNS)


def extract_team_players(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    service: Service | None = None,
    pacing: RateLimitPolicy = NO_RATE_LIMIT,
) -> DataFrame:
    """Fetch and land the roster of every active team."""
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    outcomes = extract(warehouse, folders.ROSTERS, service, pacing)
    return outcomes.select("entity_id", "url", *_OUTCOME_COLUMNS)


def extract_player_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    service: Service | None = None,
    pacing: RateLimitPolicy = RATE_LIMITS[folders.ACCOUNTS],
) -> DataFrame:
    """Fetch and land the profile of every active account, with rate limiting and two retries."""
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    outcomes = extract(warehouse, folders.ACCOUNTS, service, pacing)
    return outcomes.select("entity_id", "url", "attempts", *_OUTCOME_COLUMNS)


def extract_league_matches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    service: Service | None = None,
    pacing: RateLimitPolicy = NO_RATE_LIMIT,
) -> DataFrame:
    """Fetch and land the match list of every active league."""
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    outcomes = extract(warehouse, folders.LEAGUE_MATCHES, service, pacing)
    return outcomes.select("entity_id", "url", *_OUTCOME_COLUMNS)


def extract_match_details(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    service: Service | None = None,
    pacing: RateLimitPolicy = RATE_LIMITS[folders.MATCHES],
) -> DataFrame:
    """Fetch and land the details of every active match, with rate limiting."""
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    outcomes = extract(warehouse, folders.MATCHES, service, pacing)
    return outcomes.select("entity_id", "url", *_OUTCOME_COLUMNS)


def fetch_pending_matches(
    warehouse: Warehouse, since: datetime, service: Service, pacing: RateLimitPolicy
) -> DataFrame:
    """Fetch active matches with no snapshot at or after ``since``, preserving committed waves."""
    requests = build_requests(warehouse, [folders.MATCHES])
    snapshots = warehouse.read_or_empty(SNAPSHOT_TABLE, [folders.MATCHES.name])
    recent_snapshots = well_named(snapshots, [folders.MATCHES]).filter(
        col("file_time") >= timestamp(since)
    )
    requests = requests.selectExpr("*", "string(entity_id) AS id_text")
    pending = anti_join(
        requests, recent_snapshots.selectExpr("entity_id AS id_text"), ["id_text"]
    )
    return fetch(warehouse, "catch_up/matches", pending, service, pacing, resume=True)


def resume_match_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    since: datetime = datetime(2023, 12, 1),
    service: Service | None = None,
    pacing: RateLimitPolicy = replace(RATE_LIMITS[folders.MATCHES], attempts=3),
) -> DataFrame:
    """Resume the match extract that started at ``since``, skipping matches already landed.

    The job simulates crash recovery by stopping after its first pass and restarting from the
    committed state. Returns every match that was pending, with a null ``path`` if it never landed.
    """
    initial_warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    service = service or load_recorded_service(initial_warehouse)
    fetch_pending_matches(
        initial_warehouse, since, service, replace(pacing, attempts=1)
    )

    resumed_warehouse = Warehouse(
        spark, input_dir, initial_warehouse.output_dir, run_time
    )
    outcomes = fetch_pending_matches(resumed_warehouse, since, service, pacing)
    return outcomes.selectExpr("entity_id AS match_id", "attempts", "status", "path")
