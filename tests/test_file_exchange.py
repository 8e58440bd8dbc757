"""Tests for exporting and importing JSON files, and for fetching responses directly to disk."""

import json
import os
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest

from matchlake import Warehouse
from matchlake.folders import ACCOUNT_IDS, MATCH_IDS
from matchlake.plans import extracts, file_exchange
from matchlake.sources.service import LiveService
from matchlake.sources.snapshot_files import FileStore, write_files
from tests.brute_force import FIELDS, ReferenceWarehouse
from tests.support import (
    assert_rows,
    make_registry_row,
    make_snapshot_row,
    collect_sorted_tuples,
    write_tables,
)


def write_snapshot_files(root, *files):
    for file in files:
        (root / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (root / file["path"]).write_text(file["payload"])


def modify_preserving_metadata(path):
    """Overwrite a file, preserving its size and mtime so that only a read can detect the change."""
    original_stat = path.stat()
    path.write_text("?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def read_file_contents(root) -> dict[str, str]:
    return {
        str(path.relative_to(root)): path.read_bytes().decode()
        for path in root.glob("*/*")
    }


def test_snapshot_files_round_trip(spark, input_dir, tmp_path):
    files = ReferenceWarehouse(input_dir).files()
    expected = []
    for file in files:
        root_type = "object" if file.payload.lstrip().startswith("{") else "array"
        row = {
            "path": file.path,
            "root": "unreadable" if file.raw_records is None else root_type,
        }
        expected += [
            row
            | {
                "position": position,
                "fields": len(record),
                "nested_fields": sum(
                    isinstance(value, (list, dict)) for value in record.values()
                ),
            }
            for position, record in enumerate(file.raw_records or [])
        ] or [row | dict.fromkeys(["position", "fields", "nested_fields"])]

    root = tmp_path / "snapshot files"
    assert_rows(
        file_exchange.read_snapshot_files(spark, input_dir, files_dir=str(root)),
        expected,
    )
    assert all(
        (root / file.path).read_bytes() == file.payload.encode() for file in files
    )


def test_large_folder_is_listed_in_bounded_batches(tmp_path):
    (tmp_path / "players").mkdir()
    for number in range(10_500):
        (tmp_path / "players" / str(number)).touch()
    batches = FileStore(tmp_path.as_uri()).list_folders(
        [pa.record_batch({"folder": ["players"]})]
    )
    assert list(map(len, batches)) == [10_000, 500]


def test_repeated_import_reads_and_stores_files_once(spark, tmp_path):
    files = [
        make_snapshot_row("players", 1, 1, {"name": "Ünï 😀"}),
        make_snapshot_row("players", 2, 1, ""),
    ]
    root = tmp_path / "files"
    warehouse_dir = str(tmp_path / "warehouse")
    write_snapshot_files(root, *files)
    for _ in range(2):
        result = file_exchange.import_snapshot_files(
            spark, warehouse_dir, warehouse_dir, files_dir=str(root)
        )
        assert collect_sorted_tuples(result) == [("players", 2)]
        modify_preserving_metadata(root / files[0]["path"])
    assert_rows(
        Warehouse(spark, warehouse_dir).read("bronze_files"),
        files,
        ignore=["landed_at"],
    )


def test_path_traversal_is_rejected(spark, tmp_path):
    files_df = spark.sql("SELECT '../escaped.json' AS path, '{}' AS payload")
    with pytest.raises(Exception, match="leads out of"):
        write_files(files_df, str(tmp_path / "root"))
    assert not (tmp_path / "escaped.json").exists()


def test_each_run_imports_files_current_at_that_time(spark, input_dir):
    early_reference = ReferenceWarehouse(input_dir)
    cutoff = datetime(2023, 12, 1)
    early_reference["bronze_files"] = [
        row for row in early_reference["bronze_files"] if row["landed_at"] < cutoff
    ]
    expected = {
        file.path: vars(file)
        | {"import_run": run, "payload_bytes": len(file.payload.encode())}
        for run, reference in [(2, ReferenceWarehouse(input_dir)), (1, early_reference)]
        for file in reference.current()
    }
    assert_rows(
        file_exchange.import_current_files(spark, input_dir), list(expected.values())
    )


def test_incremental_import_reads_only_new_or_changed_current_files(spark, tmp_path):
    def run_import():
        file_exchange.import_current_files(
            spark, warehouse_dir, warehouse_dir, files_dir=str(root)
        )
        return collect_sorted_tuples(
            Warehouse(spark, warehouse_dir).read("imported_files"),
            "import_run",
            "payload",
        )

    root = tmp_path / "files"
    registry = [make_registry_row(ACCOUNT_IDS, n) for n in (1, 2, 3)]
    warehouse_dir = write_tables(tmp_path / "in", id_registry=registry)
    assert run_import() == []
    write_snapshot_files(
        root, *(make_snapshot_row("players", n, 5, f"first {n}") for n in (1, 2, 3, 4))
    )
    assert run_import() == [(2, "first 1"), (2, "first 2"), (2, "first 3")]

    modify_preserving_metadata(root / make_snapshot_row("players", 1, 5, "")["path"])
    write_snapshot_files(
        root,
        make_snapshot_row("players", 1, 4, "late and superseded"),
        make_snapshot_row("players", 2, 5, "overwritten"),
        make_snapshot_row("players", 3, 6, ""),
    )
    assert (
        run_import()
        == run_import()
        == [(2, "first 1"), (2, "first 3"), (3, ""), (3, "overwritten")]
    )


def test_export_writes_only_new_responses(spark, awkward_dir, tmp_path):
    reference = ReferenceWarehouse(awkward_dir)
    output_dir = str(tmp_path / "out")
    responses = [
        reference.fetch("teams-players", n)
        for n in reference.wanted_ids("teams-players")
    ]
    extracts.extract_team_players(spark, awkward_dir, output_dir)
    file_exchange.export_new_answers(
        spark, output_dir, files_dir=str(tmp_path / "files")
    )
    assert read_file_contents(tmp_path / "files") == {
        r["path"]: r["body"] for r in responses if r["path"]
    }


def test_responses_for_all_folders_are_written_as_files(spark, input_dir, tmp_path):
    reference = ReferenceWarehouse(input_dir)
    responses = [
        reference.fetch(folder, n, 3 if folder == "players" else 1) | {"folder": folder}
        for folder in FIELDS
        for n in reference.wanted_ids(folder)
    ]
    saved_responses = [
        response
        | {
            "entity_id": (
                None if response["entity_id"] is None else str(response["entity_id"])
            )
        }
        for response in responses
        if response["path"]
    ]

    assert_rows(
        file_exchange.land_answer_files(spark, input_dir, str(tmp_path)),
        saved_responses,
    )

    assert read_file_contents(tmp_path / "answer_files") == {
        r["path"]: r["body"] for r in saved_responses
    }
    failed_df = Warehouse(spark, str(tmp_path)).read("failed_requests")
    assert_rows(failed_df, [response for response in responses if not response["path"]])


def test_rerun_after_crash_repeats_only_in_flight_request(spark, tmp_path):
    def transport(url):
        with open(log_path, "a") as log_file:
            print(url, file=log_file)
        if log_path.read_text().count("7/") == 5 and url.startswith("7/"):
            raise RuntimeError("power cut")
        return 200, json.dumps({"url": url})

    def fetch_to_files():
        service = LiveService(transport, lanes=1)
        return file_exchange.land_answer_files(
            spark, warehouse_dir, warehouse_dir, service=service, pause_seconds=0
        )

    log_path = tmp_path / "asked.txt"
    warehouse_dir = write_tables(
        tmp_path / "in",
        ingestion_config=[
            {"config_id": n, "source_api": f"{n}/{{}}", "is_active": True}
            for n in range(1, 8)
        ],
        id_registry=[make_registry_row(MATCH_IDS, n) for n in range(20)],
        league_stag=[],
    )
    with pytest.raises(Exception, match="power cut"):
        fetch_to_files()
    assert fetch_to_files().count() == 22
    assert sorted(Counter(log_path.read_text().split()).values()) == [1] * 21 + [2]
