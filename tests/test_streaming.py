"""Tests for streaming jobs: crashes between commit and checkpoint, and out-of-order data."""

import re
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from matchlake import Warehouse
from matchlake.equivalent_sql import equivalent_sql
from matchlake.jobs import JOBS
from matchlake.streaming import api_health, snapshots
from matchlake.streaming.outputs import (
    ChangeLog,
    MicroBatch,
    Output,
    create_append_sink,
)
from matchlake.streaming.replay import replay
from tests.brute_force import (
    MERGES,
    REGISTERED_ID_COLUMNS,
    ReferenceWarehouse,
    group_by,
    is_valid_response,
    parse_json,
)
from tests.support import (
    assert_rows,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize("after_commit", [False, True])
def test_stream_writes_exactly_once_after_crash(spark, tmp_path, after_commit):
    def inject_crash(sink):
        def write(batch):
            should_crash = batch.number == 1 and sink.name not in crashed_sinks
            if after_commit or not should_crash:
                sink.write(batch)
            if should_crash:
                crashed_sinks.add(sink.name)
                raise OSError("power cut")

        return Output(sink.name, sink.rows, write, sink.mode)

    def count_tiers(warehouse, leagues_df):
        change_log = ChangeLog(warehouse, "tiers", ["tier"], compact_every=2)
        return [inject_crash(change_log.output(leagues_df.groupBy("tier").count()))]

    def copy_leagues(warehouse, leagues_df):
        return [inject_crash(create_append_sink("copy", leagues_df))]

    def run_job(job):
        warehouse = Warehouse(spark, source_dir, str(tmp_path / "out"))
        replay(warehouse, job, {"league_stag": warehouse.read("league_stag")})
        return warehouse

    crashed_sinks = set()
    leagues = [{"leagueid": n, "tier": [None, "a", "b"][n % 3]} for n in range(60)]
    source_dir = write_tables(tmp_path / "in", league_stag=leagues)
    for job in (count_tiers, copy_leagues):
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_job(job)

    change_log = ChangeLog(run_job(count_tiers), "tiers", ["tier"])
    assert collect_sorted_tuples(change_log.current()) == [
        (None, 20),
        ("a", 20),
        ("b", 20),
    ]
    assert collect_sorted_tuples(run_job(copy_leagues).read("copy"), "leagueid") == [
        (n,) for n in range(60)
    ]


@pytest.mark.parametrize("name", ["stream_series_scores", "stream_dated_plays"])
def test_streaming_job_recovers_from_crashes_before_and_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    def commit_or_crash(batch, changes):
        if pending_crashes[:1] != [(batch.number, "before")]:
            original_commit(batch, changes)
        if pending_crashes and pending_crashes[0][0] == batch.number:
            raise OSError(f"power cut {pending_crashes.pop(0)}")

    original_commit = MicroBatch.commit
    pending_crashes = [(0, "after"), (1, "before")]
    monkeypatch.setattr(MicroBatch, "commit", commit_or_crash)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="power cut"):
            JOBS[name](spark, awkward_dir, str(tmp_path))
    expected = ReferenceWarehouse(awkward_dir).sql(equivalent_sql()[name]).to_pylist()
    assert_rows(JOBS[name](spark, awkward_dir, str(tmp_path)), expected)


def test_only_unmatched_plays_remain_pending(spark, awkward_dir, tmp_path):
    reference = ReferenceWarehouse(awkward_dir)
    play_match_ids = {play["match_id"] for play in reference["match_stage"]}
    known_match_ids = {match["match_id"] for match in reference["match_league_stag"]}
    JOBS["stream_dated_plays"](spark, awkward_dir, str(tmp_path), deliveries=2)
    pending_plays = collect_dicts(Warehouse(spark, str(tmp_path)).read("waiting_plays"))
    assert {
        play["match_id"] for play in pending_plays
    } == play_match_ids - known_match_ids - {None}


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_incremental_run_matches_full_run(spark, awkward_dir, tmp_path, name):
    def run_job(step):
        incremental_tables = [
            "bronze_files",
            "api_responses",
            "match_league_stag",
            "match_stage",
        ]
        source_dir = write_tables(
            tmp_path / "in",
            **{table: reference[table][::step] for table in incremental_tables},
            id_registry=reference["id_registry"],
            date_dimension=reference["date_dimension"],
        )
        return collect_dicts(
            JOBS[name](spark, source_dir, str(tmp_path / "out"), deliveries=1)
        )

    reference = ReferenceWarehouse(awkward_dir)
    run_job(step=2)
    assert_rows(JOBS[name](spark, awkward_dir, deliveries=1), run_job(step=1))
    assert [path.name for path in tmp_path.glob("out/_replays/*/*")] == ["1"]


def test_replay_resets_when_processed_row_changes(spark, tmp_path):
    def run_league_activity(*durations):
        source_dir = write_tables(
            tmp_path / "in",
            match_league_stag=[
                {"match_id": n, "leagueid": 1, "start_time": 0, "duration": duration}
                for n, duration in enumerate(durations)
            ],
        )
        activity_df = JOBS["stream_league_activity"](
            spark, source_dir, str(tmp_path / "out"), deliveries=1
        )
        return collect_sorted_tuples(activity_df, "matches", "play_seconds")

    assert run_league_activity(10, 20) == run_league_activity(10, 20) == [(2, 30)]
    assert run_league_activity(10, 25) == [(2, 35)]


def test_latest_snapshots(spark, input_dir):
    files_by_entity = group_by(
        ReferenceWarehouse(input_dir).files(),
        lambda file: (file.folder, file.entity_id),
    )
    assert_rows(
        snapshots.stream_latest_snapshots(spark, input_dir, deliveries=4),
        [
            vars(files[-1])
            | {
                "versions": len(files),
                "last_landed_at": max(f.landed_at for f in files),
            }
            for files in files_by_entity.values()
        ],
    )


def test_match_upserts(spark, input_dir, tmp_path):
    files = ReferenceWarehouse(input_dir).files("matches")
    records = []
    for file in files:
        for record in file.loaded():
            players = parse_json(record["players"])
            player_count = len(players) if isinstance(players, list) else None
            records.append(
                record | {"file_time": file.file_time, "player_count": player_count}
            )
    records_by_match = group_by(records, lambda record: record["match_id"])
    null_key_records = records_by_match.pop(None, [])

    result_df = snapshots.stream_match_upserts(spark, input_dir, str(tmp_path))

    assert_rows(result_df, [versions[-1] for versions in records_by_match.values()])
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.read("live_rejected_records").count() == len(null_key_records)
    rejected_df = warehouse.read("live_rejected_files").select("path")
    assert_rows(rejected_df, [vars(file) for file in files if file.faults])


def test_id_discovery(spark, input_dir):
    reference = ReferenceWarehouse(input_dir)
    key_columns = ["object", "id_column_name", "id_column_value"]
    registered_ids = {
        tuple(map(r.get, key_columns))
        for r in reference["id_registry"]
        if r["source"] == "statsapi"
    }
    snapshot_ids = {
        (object_type, column, record[column])
        for table, (object_type, column) in REGISTERED_ID_COLUMNS.items()
        for file in reference.files(MERGES[table][0])
        for record in file.typed()
    }
    result_df = snapshots.stream_id_discovery(spark, input_dir, deliveries=2)
    assert_rows(
        result_df,
        [dict(zip(key_columns, values)) for values in snapshot_ids - registered_ids],
    )


def test_api_health(spark, input_dir):
    calls = []
    for response in ReferenceWarehouse(input_dir)["api_responses"]:
        endpoint = "/".join(
            re.sub(r"\A[0-9]+\Z", "{}", part) for part in response["url"].split("/")
        )
        event_time = response["responded_at"]
        latest_start = event_time.replace(
            minute=event_time.minute // 10 * 10, second=0, microsecond=0
        )
        calls += [
            ((endpoint, latest_start - timedelta(minutes=offset)), response)
            for offset in (0, 10, 20)
        ]
    expected = []
    for (endpoint, window_start), group in group_by(
        calls, lambda call: call[0]
    ).items():
        failures = sum(not is_valid_response(response) for _, response in group)
        expected.append(
            {
                "endpoint": endpoint,
                "period_start": window_start,
                "calls": len(group),
                "failures": failures,
                "throttled": sum(response["status"] == 429 for _, response in group),
                "failure_rate": failures / len(group),
            }
        )
    assert_rows(api_health.stream_api_health(spark, input_dir), expected)


def test_empty_stream_returns_empty_table(spark, tmp_path):
    assert api_health.stream_api_health(
        spark, write_tables(tmp_path, api_responses=[])
    ).isEmpty()
