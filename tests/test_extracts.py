"""Tests for the extract jobs, using recorded responses and a stubbed live service."""

import io
import time
import urllib.error
import urllib.request
from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from itertools import accumulate

import pytest
from pyspark.sql.functions import udf

from matchlake import Warehouse
from matchlake.errors import EndpointNotUsable
from matchlake.folders import ACCOUNT_IDS, MATCH_IDS
from matchlake.plans import crawl, extracts, loads
from matchlake.plans.fetching import RateLimitPolicy, _AdaptiveRateLimiter
from matchlake.session import run_in_parallel
from matchlake.sources.service import HttpGet, LiveService, RecordedService
from tests.brute_force import FIELDS, SnapshotFile, ReferenceWarehouse
from tests.support import (
    assert_rows,
    make_registry_row,
    collect_dicts,
    make_snapshot_row,
    collect_sorted_tuples,
    write_tables,
)

CONFIG = [
    {"config_id": n, "source_api": f"{n}/{{}}", "is_active": True} for n in range(1, 8)
]


@dataclass
class SpyService:
    """Wrapper around a RecordedService that tracks every request and wait."""

    recorded: RecordedService
    lanes: int = 1
    is_paced: bool = False
    asked: Counter = field(default_factory=Counter)
    pauses: list = field(default_factory=list)
    waits: list = field(default_factory=list)

    def ask(self, requests, attempt, pause_seconds):
        self.asked.update(url for (url,) in collect_sorted_tuples(requests, "url"))
        self.pauses.append(pause_seconds)
        return self.recorded.ask(requests, attempt, pause_seconds)

    def wait(self, seconds):
        self.waits.append(seconds)


def make_spy_service(spark, input_dir, **settings):
    responses = Warehouse(spark, input_dir).read("api_responses")
    return SpyService(RecordedService(responses), **settings)


@pytest.mark.parametrize(
    "job, folder, attempts, pause",
    [
        (extracts.extract_leagues, "leagues", 1, 0),
        (extracts.extract_heroes, "heroes", 1, 0),
        (extracts.extract_league_teams, "leagues-team", 1, 0),
        (extracts.extract_team_players, "teams-players", 1, 0),
        (extracts.extract_player_accounts, "players", 3, 40),
        (extracts.extract_league_matches, "league-matches", 1, 0),
        (extracts.extract_match_details, "matches", 1, 40),
    ],
)
def test_successful_responses_are_stored_alongside_existing_snapshots(
    spark, input_dir, tmp_path, job, folder, attempts, pause
):
    reference = ReferenceWarehouse(input_dir)
    service = make_spy_service(spark, input_dir)
    expected = [
        reference.fetch(folder, entity_id, attempts)
        for entity_id in reference.wanted_ids(folder)
    ]

    assert_rows(job(spark, input_dir, str(tmp_path), service=service), expected)

    assert service.asked == {row["url"]: row["attempts"] for row in expected}
    assert set(service.pauses) == {pause} and service.waits == [60] * (
        len(service.pauses) - 1
    )
    reference.land(expected)
    assert_rows(
        Warehouse(spark, str(tmp_path)).read("bronze_files"), reference["bronze_files"]
    )


def test_planned_requests_match_extract_requests(spark, input_dir):
    reference = ReferenceWarehouse(input_dir)
    assert_rows(
        extracts.plan_requests(spark, input_dir),
        [
            reference.fetch(folder, entity_id)
            | {
                "folder": folder,
                "pause_seconds": 40.0 * (folder in ("players", "matches")),
            }
            for folder in FIELDS
            for entity_id in reference.wanted_ids(folder)
        ],
    )


def test_rerun_overwrites_same_paths(spark, tmp_path):
    def run_extract(body):
        response = {
            "call_id": 1,
            "url": "7/1",
            "responded_at": datetime(2023, 12, 2),
            "status": 200,
        }
        source_dir = write_tables(
            tmp_path / "in",
            ingestion_config=CONFIG,
            id_registry=[make_registry_row(MATCH_IDS, 1)],
            api_responses=[response | {"body": body}],
            bronze_files=[make_snapshot_row("matches", 1, 1, "{}")],
        )
        assert (
            extracts.extract_match_details(
                spark, source_dir, str(tmp_path / "out")
            ).count()
            == 1
        )
        return collect_sorted_tuples(
            Warehouse(spark, str(tmp_path / "out")).read("bronze_files"), "payload"
        )

    assert run_extract('{"a":1}') == [('{"a":1}',), ("{}",)]
    assert run_extract('{"a":2}') == [('{"a":2}',), ("{}",)]


@pytest.mark.parametrize(
    "config",
    [
        [],
        [CONFIG[0] | {"is_active": False}],
        [CONFIG[0] | {"is_active": None}],
        [CONFIG[0] | {"source_api": None}],
    ],
)
def test_unusable_endpoint_raises_before_any_request(spark, tmp_path, config):
    source_dir = write_tables(tmp_path, ingestion_config=config, api_responses=[])
    service = make_spy_service(spark, source_dir)
    with pytest.raises(EndpointNotUsable):
        extracts.extract_leagues(spark, source_dir, service=service)
    assert not service.pauses


def test_resumed_extract_skips_already_fetched_matches(spark, input_dir):
    reference = ReferenceWarehouse(input_dir)
    service = make_spy_service(spark, input_dir)
    fetched_ids = {
        file.entity_id
        for file in reference.files("matches")
        if file.file_time >= datetime(2023, 12, 1)
    }
    expected = [
        reference.fetch("matches", match_id, attempts=3) | {"match_id": match_id}
        for match_id in reference.active_ids("matches")
        if str(match_id) not in fetched_ids
    ]
    assert_rows(
        extracts.resume_match_extract(spark, input_dir, service=service), expected
    )
    assert service.asked == {row["url"]: row["attempts"] for row in expected}


def test_crawl_follows_valid_responses_and_requests_each_url_once(spark, input_dir):
    reference = ReferenceWarehouse(input_dir)
    service = make_spy_service(spark, input_dir)

    def count_parents(folder, parent_ids, column):
        responses = (reference.fetch(folder, entity_id) for entity_id in parent_ids)
        files = [
            SnapshotFile(folder, "0", response["body"])
            for response in responses
            if response["path"]
        ]
        return Counter(
            value for file in files for value in {row[column] for row in file.typed()}
        )

    leagues = dict.fromkeys(reference.wanted_ids("leagues-team"), 0)
    teams = count_parents("leagues-team", leagues, "team_id")
    levels = [
        ("leagues", 0, leagues),
        ("leagues-team", 1, teams),
        ("match", 1, count_parents("league-matches", leagues, "match_id")),
        ("player", 2, count_parents("teams-players", teams, "account_id")),
    ]
    assert_rows(
        crawl.crawl_discovery(spark, input_dir, service=service),
        [
            {
                "object": object_type,
                "id_column_value": value,
                "depth": depth,
                "parents": parents,
            }
            for object_type, depth, parent_counts in levels
            for value, parents in parent_counts.items()
        ],
    )
    assert sorted(service.asked.values()) == [1] * (2 * len(leagues) + len(teams))


def test_rate_limited_extract_backs_off_when_throttled_and_recovers(spark, tmp_path):
    statuses = {
        1: [429, 200],
        2: [404, 200],
        3: [200],
        4: [200],
        5: [503, None, 200],
        6: [500],
    }
    source_dir = write_tables(
        tmp_path,
        ingestion_config=CONFIG,
        id_registry=[make_registry_row(MATCH_IDS, match_id) for match_id in statuses],
        api_responses=[
            {
                "call_id": n,
                "url": f"7/{match_id}",
                "responded_at": datetime(2023, 12, 1),
                "status": status,
                "body": "{}",
            }
            for match_id, status_codes in statuses.items()
            for n, status in enumerate(status_codes)
        ],
    )
    service = make_spy_service(spark, source_dir, lanes=3, is_paced=True)
    result = crawl.paced_live_extract(
        spark, source_dir, service=service, requests_per_minute=60, wave_seconds=3
    )

    assert collect_sorted_tuples(result, "entity_id", "attempts", "status") == [
        (1, 2, 200),
        (2, 1, 404),
        (3, 1, 200),
        (4, 1, 200),
        (5, 3, 200),
        (6, 3, None),
    ]
    initial_pause, throttled_pause, recovery_pause = service.pauses[:3]
    assert (
        initial_pause == 3 == min(service.pauses)
        and throttled_pause > recovery_pause > initial_pause
    )


def test_live_responses_are_stored_and_loaded(spark, tmp_path):
    def transport(url):
        return {
            "5/1": (200, '{"profile": {"account_id": 1}}'),
            "5/2": (None, None),
        }.get(url, (429, None))

    def sleep(seconds):
        with open(log_path, "a") as log_file:
            print(seconds, file=log_file)

    log_path = tmp_path / "pauses.txt"
    output_dir = str(tmp_path / "out")
    registry = [make_registry_row(ACCOUNT_IDS, account_id) for account_id in (1, 2, 3)]
    source_dir = write_tables(
        tmp_path / "in", ingestion_config=CONFIG, id_registry=registry
    )
    result = extracts.extract_player_accounts(
        spark,
        source_dir,
        output_dir,
        service=LiveService(transport, lanes=3, sleep=sleep),
        pacing=RateLimitPolicy(attempts=2, pause_seconds=40, retry_wait_seconds=60),
    )

    assert collect_sorted_tuples(result, "entity_id", "attempts", "status") == [
        (1, 1, 200),
        (2, 2, None),
        (3, 2, 429),
    ]
    # A third of the first batch is throttled, so both workers run the second at 4/9 of the rate.
    sleep_durations = sorted(map(float, log_path.read_text().split()))
    assert sleep_durations == pytest.approx([40, 40, 41, 60, 90, 91])
    assert [
        row["account_id"]
        for row in collect_dicts(loads.load_accounts(spark, source_dir, output_dir))
    ] == [1]


def make_logging_service(log_path, get_status, lanes=1):
    """Build a LiveService that logs URLs, never sleeps and returns ``get_status(n)`` for request n."""

    def transport(url):
        with open(log_path, "a") as log_file:
            print(url, file=log_file)
        return get_status(len(log_path.read_text().split())), "{}"

    return LiveService(transport, lanes, sleep=lambda seconds: None)


@pytest.fixture
def fifty_matches(tmp_path):
    registry = [make_registry_row(MATCH_IDS, match_id) for match_id in range(50)]
    return write_tables(tmp_path / "in", ingestion_config=CONFIG, id_registry=registry)


@pytest.mark.parametrize(
    "job",
    [
        partial(extracts.extract_match_details, pacing=RateLimitPolicy()),
        partial(extracts.resume_match_extract, pacing=RateLimitPolicy(attempts=2)),
        crawl.paced_live_extract,
    ],
    ids=["extract", "catch_up", "paced"],
)
def test_rerun_after_failure_repeats_only_failed_batch(
    spark, fifty_matches, tmp_path, job
):
    def get_status(request_number):
        if request_number == 50:
            raise RuntimeError("power cut")
        return 200

    service = make_logging_service(tmp_path / "asked.txt", get_status)
    with pytest.raises(Exception, match="power cut"):
        job(spark, fifty_matches, str(tmp_path / "out"), service=service)
    assert Warehouse(spark, str(tmp_path / "out")).read("bronze_files").count() == 48

    result = job(spark, fifty_matches, str(tmp_path / "out"), service=service)
    assert result.filter("path IS NOT NULL").count() == result.count() == 50
    assert len((tmp_path / "asked.txt").read_text().split()) == 52


def test_throttling_lowers_shared_rate_within_first_pass(
    spark, fifty_matches, tmp_path
):
    service = make_logging_service(
        tmp_path / "asked.txt", lambda n: 429 if n == 3 else 200
    )
    result = crawl.paced_live_extract(spark, fifty_matches, service=service).filter(
        "attempts = 1"
    )
    rates = {
        round(rate) for (rate,) in collect_sorted_tuples(result, "requests_per_minute")
    }
    assert max(rates) == 1200 > min(rates)


def settled_pause(throttled_share):
    """Return the request delay after 200 equally throttled batches, starting from one second."""
    limiter = _AdaptiveRateLimiter(RateLimitPolicy(pause_seconds=1), lanes=4)
    for _ in range(200):
        limiter.adjust(throttled_share)
    return limiter.pause_seconds


def test_steady_state_delay_increases_with_throttled_share():
    light_pause, heavy_pause, max_pause = map(settled_pause, [0.02, 0.3, 1])
    assert 1 < light_pause < 1.1 and 5 < heavy_pause < 20 and max_pause == 100


def test_recorded_responses_are_not_rescanned_per_batch(spark, fifty_matches):
    def count_rows_read(lanes):
        rows_read = spark.sparkContext.accumulator(0)
        counting_udf = udf(
            lambda match_id: rows_read.add(1) or f"7/{match_id}"
        ).asNondeterministic()
        responses = (
            spark.range(50)
            .withColumn("url", counting_udf("id"))
            .selectExpr(
                "id call_id",
                "url",
                "timestamp_ntz'2023-12-01' responded_at",
                "200 status",
                "'{}' body",
            )
        )
        result = crawl.paced_live_extract(
            spark,
            fifty_matches,
            service=RecordedService(responses, lanes, is_paced=True),
            requests_per_minute=60_000,
            attempts=1,
        )
        assert result.filter("path IS NOT NULL").count() == 50
        return rows_read.value

    # These requests take three batches with one worker, and one batch with four workers.
    assert count_rows_read(lanes=1) == count_rows_read(lanes=4)


def test_parallel_extracts_share_concurrency_limit(spark, tmp_path):
    def transport(url):
        for delta in (1, -1):
            with open(log_path, "a") as log_file:
                print(delta, file=log_file)
            time.sleep(0.1)
        return 200, "{}"

    log_path = tmp_path / "connections.txt"
    service = LiveService(transport, lanes=2)
    fetch = partial(
        service.ask, spark.range(0, 6, 1, 1).selectExpr("string(id) AS url"), 1, 0
    )
    run_in_parallel(spark, [lambda: fetch().collect()] * 2)
    connection_deltas = list(map(int, log_path.read_text().split()))
    assert len(connection_deltas) == 24 and max(accumulate(connection_deltas)) <= 2


@pytest.mark.parametrize(
    "failure, expected",
    [
        (None, (200, "Ü")),
        (urllib.error.HTTPError("", 429, "", {}, io.BytesIO()), (429, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_transport_returns_failures_as_responses(monkeypatch, failure, expected):
    class Response(io.BytesIO):
        status = 200

    def urlopen(request, timeout):
        assert request.get_header("Accept") == "application/json"
        if failure:
            raise failure
        return Response("Ü".encode())

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert (
        HttpGet({"Accept": "application/json"})("https://stats.example/heroes")
        == expected
    )
