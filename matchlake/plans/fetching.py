"""Shared extract logic: call the service, land valid responses and log every request."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, when

from matchlake.errors import EndpointNotUsable
from matchlake.folders import SnapshotFolder
from matchlake.functions.binding import with_computed_column
from matchlake.functions.json_values import json_literal
from matchlake.functions.snapshot_names import request_url, snapshot_path
from matchlake.operators.merge import anti_join
from matchlake.operators.ordered import with_sequence
from matchlake.session import materialize, staged
from matchlake.sources.payloads import record_count
from matchlake.sources.service import (
    HTTP_TOO_MANY_REQUESTS,
    RecordedService,
    Service,
    is_good_answer,
)
from matchlake.sources.snapshots import build_snapshot_upsert
from matchlake.sources.warehouse import Append, Warehouse

REQUEST_COLUMNS = ["folder", "entity_id", "url"]

# Retry predicates, evaluated against a request's log entry.
ANY_FAILURE = "path IS NULL"
TRANSIENT_FAILURE = f"""
    path IS NULL AND (status IS NULL OR status = {HTTP_TOO_MANY_REQUESTS} OR status NOT BETWEEN 400 AND 499)
"""

# Requests per lane in the first wave. Starts small to detect throttling early, then doubles.
_INITIAL_WAVE_SIZE = 16

# Assumed request duration when no pause is configured, and the maximum backoff factor.
_REQUEST_SECONDS = 0.25
_MAX_SLOWDOWN = 100


@dataclass(frozen=True)
class RateLimitPolicy:
    """Rate limit and retry settings for a live service. A recorded service uses only ``attempts``.

    ``pause_seconds`` is each lane's minimum delay after a request. Responses are committed in waves
    (batches) lasting up to about ``wave_seconds``, which also bounds the work lost in a crash.
    """

    attempts: int = 1
    pause_seconds: float = 0
    retry_wait_seconds: float = 0
    wave_seconds: float = 60


class _AdaptiveRateLimiter:
    """Adjusts the delay shared by all lanes and the next wave's size in response to throttling."""

    def __init__(self, pacing: RateLimitPolicy, lanes: int):
        self._pacing, self._lanes = pacing, lanes
        self._speed = 1.0
        self._lane_requests = _INITIAL_WAVE_SIZE
        self._was_throttled = False

    @property
    def pause_seconds(self) -> float:
        if self._pacing.pause_seconds:
            return self._pacing.pause_seconds / self._speed
        return _REQUEST_SECONDS * (1 / self._speed - 1)

    @property
    def wave_size(self) -> int:
        request_seconds = (self._pacing.pause_seconds or _REQUEST_SECONDS) / self._speed
        max_lane_requests = int(self._pacing.wave_seconds / request_seconds)
        return self._lanes * max(min(self._lane_requests, max_lane_requests), 1)

    def adjust(self, throttled_ratio: float) -> None:
        """Back off to below the accepted request rate if throttled, else step toward full speed.

        Consecutive throttled waves apply both the additive increase and the multiplicative
        decrease. If a service rejects a fixed fraction of requests regardless of rate, the rate
        then converges (lower for a larger fraction) instead of decaying to the maximum backoff.
        """
        self._lane_requests = 2 * self.wave_size // self._lanes
        if self._was_throttled or not throttled_ratio:
            self._speed = min(self._speed + 0.1, 1.0)
        if throttled_ratio:
            self._speed = max(
                self._speed * (1 - throttled_ratio) ** 2, 1 / _MAX_SLOWDOWN
            )
        self._was_throttled = bool(throttled_ratio)


def load_recorded_service(warehouse: Warehouse, is_paced: bool = False) -> Service:
    """Return a service that replays ``api_responses``, the default when no service is given."""
    return RecordedService(warehouse.read("api_responses"), is_paced=is_paced)


def get_url_templates(
    warehouse: Warehouse, folders: Sequence[SnapshotFolder]
) -> dict[str, str]:
    """Return each folder's URL template. Raises if any endpoint is not usable."""
    config = warehouse.read("ingestion_config").filter(
        "is_active AND source_api IS NOT NULL"
    )
    endpoints = config.filter(
        col("config_id").isin([folder.endpoint for folder in folders])
    )
    templates = dict(endpoints.select("config_id", "source_api").collect())
    for folder in folders:
        if folder.endpoint not in templates:
            raise EndpointNotUsable(
                f"Endpoint {folder.endpoint} ({folder.name}) is missing, inactive or has no URL"
            )
    return {folder.name: templates[folder.endpoint] for folder in folders}


def with_urls(entities: DataFrame, templates: dict[str, str]) -> DataFrame:
    """Add the request URL to each (folder, entity_id) row."""
    template = json_literal(templates, "map<string,string>")[col("folder")]
    return entities.select(
        "folder", "entity_id", request_url(template, col("entity_id")).alias("url")
    )


def read_request_log(warehouse: Warehouse, job: str | None = None) -> DataFrame:
    """Read the current run's request log, optionally filtered to one job."""
    log = warehouse.read_or_empty("fetch_log").filter(col("run_time") == warehouse.now)
    return log.filter(col("step") == job) if job else log


def fetch(
    warehouse: Warehouse,
    job: str,
    requests: DataFrame,
    service: Service,
    pacing: RateLimitPolicy,
    resume: bool = False,
    retry_if: str = ANY_FAILURE,
) -> DataFrame:
    """Send ``requests``, retrying each attempt's failures in the next.

    A rate-limited service is called in short waves. Each wave commits its valid responses together
    with a log of all responses, and adjusts the rate for the next. An interrupted fetch resumes
    from that log when restarted in the same run; a completed one starts over unless ``resume`` is
    set. Marks the step ``job`` as done and returns the log entry of each request's last attempt.
    """
    wave_step = f"{job}/wave"
    log_label = f"{job}@{warehouse.run_time.isoformat()}"
    is_resumed = warehouse.is_done(wave_step) and (
        resume or not warehouse.is_done(job, after=[wave_step])
    )
    # The first wave of a new fetch supersedes the log of any earlier one.
    unique_labels = (f"{log_label}/{uuid4().hex}" for _ in count())
    labels = unique_labels if is_resumed else chain([log_label], unique_labels)
    limiter = _AdaptiveRateLimiter(pacing, service.lanes)

    def fetch_wave(wave: DataFrame, attempt: int) -> DataFrame:
        responses = _answers(wave, service, attempt, limiter.pause_seconds)
        log = Append(
            warehouse.log_entry(job, responses.drop("body")).rows, next(labels)
        )
        snapshots = responses.filter("path IS NOT NULL").selectExpr(
            "path", "responded_at AS landed_at", "body AS payload"
        )
        warehouse.commit(
            wave_step, {**build_snapshot_upsert(snapshots), "fetch_log": log}
        )
        return responses

    pending = requests
    for attempt in range(1, pacing.attempts + 1):
        is_current_attempt = col("attempts") == attempt
        if is_resumed:
            already_sent = read_request_log(warehouse, job).filter(is_current_attempt)
            pending = anti_join(
                pending, already_sent, ["folder", "entity_id"], null_safe=True
            )
        if attempt > 1:
            service.wait(pacing.retry_wait_seconds)
        pending = pending.select(*REQUEST_COLUMNS)
        if service.is_paced:
            _land_in_waves(
                _order_requests(pending, service, attempt),
                limiter,
                partial(fetch_wave, attempt=attempt),
            )
        else:
            fetch_wave(pending, attempt)
        pending = (
            read_request_log(warehouse, job).filter(is_current_attempt).filter(retry_if)
        )
    warehouse.commit(job, {})
    is_last_attempt = f"NOT ({retry_if}) OR attempts = {pacing.attempts}"
    return read_request_log(warehouse, job).filter(is_last_attempt)


def _order_requests(requests: DataFrame, service: Service, attempt: int) -> DataFrame:
    """Order ``requests`` by a ``turn`` sequence number. Recorded responses are looked up once."""
    numbered = with_sequence(requests, ["folder", "entity_id"], "turn")
    if isinstance(service, RecordedService):
        return service.looked_up(numbered, attempt).orderBy("turn")
    return numbered


def _land_in_waves(
    requests: DataFrame,
    limiter: _AdaptiveRateLimiter,
    fetch_wave: Callable[[DataFrame], DataFrame],
) -> None:
    """Fetch ``requests`` in one or more waves. Staging them in order enables data skipping."""
    throttled_ratio = avg(col("status").eqNullSafe(HTTP_TOO_MANY_REQUESTS).cast("int"))
    with staged(requests) as queue:
        start, total = 0, max(queue.count(), 1)
        while start < total:
            end = start + limiter.wave_size
            responses = fetch_wave(
                queue.filter(col("turn").between(start, end - 1)).drop("turn")
            )
            limiter.adjust(responses.agg(throttled_ratio).first()[0])
            start = end


def _answers(
    requests: DataFrame, service: Service, attempt: int, pause_seconds: float
) -> DataFrame:
    """Send each request once and return the responses. ``path`` is null for invalid responses.

    The responses are materialized so that Spark does not call the service again for each action.
    """
    responses = service.ask(requests, attempt, pause_seconds)
    num_records = when(col("status") < 400, record_count("body"))
    path = snapshot_path(col("folder"), col("entity_id"), col("responded_at"))
    return materialize(
        with_computed_column(
            responses, "records", num_records.cast("bigint")
        ).withColumns(
            {
                "path": when(col("records").isNotNull() | is_good_answer(), path),
                "attempts": lit(attempt),
                "pause_seconds": lit(float(pause_seconds if service.is_paced else 0)),
            }
        )
    )
