"""Multi-endpoint extracts: an id discovery crawl and an extract with a shared rate limit."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from matchlake.folders import (
    FOLDERS_WITH_IDS,
    LEAGUE_IDS,
    LEAGUE_MATCHES,
    LEAGUE_TEAMS,
    ROSTERS,
    SnapshotFolder,
)
from matchlake.operators.unions import union_with_label
from matchlake.plans.fetching import (
    TRANSIENT_FAILURE,
    REQUEST_COLUMNS,
    RateLimitPolicy,
    fetch,
    load_recorded_service,
    get_url_templates,
    with_urls,
)
from matchlake.sources.payloads import extract_discovered_ids
from matchlake.sources.registry import active_ids
from matchlake.sources.service import Service
from matchlake.sources.snapshots import filter_by_paths, read_stored_files
from matchlake.sources.warehouse import DEFAULT_RUN_TIME, Append, Warehouse

# Endpoints to request at each depth, using the ids discovered at the previous depth.
_CRAWL_LEVELS = [[LEAGUE_TEAMS, LEAGUE_MATCHES], [ROSTERS]]

# Rate limits, in requests per minute, for the live service and for replaying recorded responses.
_LIVE_BUDGET, _REPLAY_BUDGET = 1200, 120_000


def _get_ids_to_crawl(
    registry: DataFrame, folders: Sequence[SnapshotFolder]
) -> DataFrame:
    ids = registry.selectExpr("object", "id_column_value AS entity_id")
    return union_with_label(
        {f.name: ids.filter(col("object") == f.ids.object) for f in folders}, "folder"
    )


def crawl_discovery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    service: Service | None = None,
) -> DataFrame:
    """Crawl breadth-first from active leagues to their teams and matches, then to accounts.

    ``crawl_registry`` starts empty. Each level's ids are written to it before the next level is
    fetched, so an id is requested only once, however often it is discovered. Successful responses
    are landed, but only valid payloads yield new ids. ``parents`` counts the distinct ids whose
    responses referenced an id.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    templates = get_url_templates(
        warehouse, [folder for level in _CRAWL_LEVELS for folder in level]
    )
    service = service or load_recorded_service(warehouse)
    active_leagues = (
        warehouse.read("league_stag")
        .filter("is_etl_active")
        .selectExpr(
            f"'{LEAGUE_IDS.object}' AS object",
            "leagueid AS id_column_value",
            "0 AS depth",
            "0L AS parents",
        )
    )
    registry = warehouse.save("crawl_registry", active_leagues)
    for depth, folders in enumerate(_CRAWL_LEVELS, start=1):
        requests = with_urls(_get_ids_to_crawl(registry, folders), templates)
        paths = fetch(
            warehouse, f"crawl/depth-{depth}", requests, service, RateLimitPolicy()
        )
        landed_files = filter_by_paths(
            read_stored_files(warehouse, folders), paths, paths.count()
        )
        discovered_ids = (
            extract_discovered_ids(landed_files, folders)
            .groupBy("object", "id_column_value", lit(depth).alias("depth"))
            .agg(count_distinct("entity_id").alias("parents"))
        )
        warehouse.commit(
            f"crawl/register-{depth}", {"crawl_registry": Append(discovered_ids)}
        )
        registry = warehouse.read("crawl_registry")
    return registry


def paced_live_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    service: Service | None = None,
    requests_per_minute: float | None = None,
    wave_seconds: float = 60,
    attempts: int = 3,
) -> DataFrame:
    """Fetch the active ids of every folder under a cluster-wide rate limit.

    The limit is split across the service's lanes (concurrent connections) and enforced by a delay
    after each request. It defaults to 1,200 requests per minute, or 100 times that for recorded
    responses, which are rate limited the same way.

    Requests are sent in batches (waves). Each wave is committed before the next starts, and its
    fraction of throttled responses sets the next wave's rate for all lanes. An interrupted run
    resumes after its last committed wave. Failures are retried, except for client errors such as
    404. Returns the last attempt of each request and the rate in effect at the time.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    templates = get_url_templates(warehouse, FOLDERS_WITH_IDS)
    rate_limit = requests_per_minute or (_LIVE_BUDGET if service else _REPLAY_BUDGET)
    service = service or load_recorded_service(warehouse, is_paced=True)
    requests = with_urls(
        active_ids(warehouse.read("id_registry"), FOLDERS_WITH_IDS), templates
    )
    pacing = RateLimitPolicy(
        attempts, 60 * service.lanes / rate_limit, wave_seconds=wave_seconds
    )
    last_attempts = fetch(
        warehouse,
        "paced_extract",
        requests,
        service,
        pacing,
        retry_if=TRANSIENT_FAILURE,
    )
    return last_attempts.selectExpr(
        *REQUEST_COLUMNS,
        "attempts",
        "status",
        "path",
        f"try_divide({60 * service.lanes}, pause_seconds) AS requests_per_minute",
    )
