"""Tests for snapshot quarantine, daily loads, compaction and expiration."""

from datetime import timedelta
from itertools import groupby

from matchlake import Warehouse
from matchlake.folders import FOLDERS
from matchlake.plans import store_upkeep
from tests.brute_force import RUN_TIME, ReferenceWarehouse, group_by
from tests.support import (
    assert_rows,
    make_snapshot_row,
    collect_sorted_tuples,
    write_tables,
)


def test_quarantine_reports_all_violations_and_stores_invalid_files(
    spark, input_dir, tmp_path
):
    files = ReferenceWarehouse(input_dir).files()
    assert_rows(
        store_upkeep.quarantine_snapshots(spark, input_dir, str(tmp_path)),
        [
            {"path": file.path, "position": position, "field": field, "rule": rule}
            for file in files
            for position, field, rule in file.faults
        ],
    )
    quarantine_df = Warehouse(spark, str(tmp_path)).read("quarantine")
    assert_rows(
        quarantine_df, [vars(file) for file in files if file.faults], ignore=["reason"]
    )


def test_daily_batches_are_atomic(spark, input_dir, tmp_path):
    expected_batches, expected_rows = [], []
    batches = group_by(
        ReferenceWarehouse(input_dir).files(),
        lambda file: (file.folder, file.landed_at.date()),
    )
    for (folder, day), files in batches.items():
        invalid_count = sum(bool(file.faults) for file in files)
        records = (
            []
            if invalid_count
            else [
                {**vars(file), **record, "landed_date": day, "position": position}
                for file in files
                for position, record in enumerate(file.loaded())
            ]
        )
        expected_rows += records
        expected_batches.append(
            {
                "folder": folder,
                "landed_date": day,
                "files": len(files),
                "unsound_files": invalid_count,
                "committed": not invalid_count,
                "records_loaded": len(records),
            }
        )

    assert_rows(
        store_upkeep.checked_daily_loads(spark, input_dir, str(tmp_path)),
        expected_batches,
    )
    for folder in FOLDERS:
        history_df = Warehouse(spark, str(tmp_path)).read(
            store_upkeep.get_history_table_name(folder)
        )
        json_columns = [
            name
            for name, field_type in folder.schema.fields.items()
            if field_type == "json"
        ]
        assert_rows(
            history_df,
            [row for row in expected_rows if row["folder"] == folder.name],
            json_columns=json_columns,
        )


def test_daily_load_reruns_do_not_append_duplicates(spark, tmp_path):
    def add_snapshot(account_id, day, payload=None):
        files.append(
            make_snapshot_row(
                "players", account_id, day, payload or {"account_id": account_id}
            )
        )

    def load_and_collect_history():
        store_upkeep.checked_daily_loads(
            spark, write_tables(tmp_path / "in", bronze_files=files), output_dir
        )
        return collect_sorted_tuples(
            Warehouse(spark, output_dir).read("players_history"), "account_id"
        )

    files, output_dir = [], str(tmp_path / "out")
    for day in (1, 2, 3):
        add_snapshot(day, day)
    assert load_and_collect_history() == [(1,), (2,), (3,)]

    add_snapshot(20, day=2)
    add_snapshot(30, day=3, payload="not JSON")
    add_snapshot(4, day=4)
    assert load_and_collect_history() == [(1,), (2,), (4,), (20,)]


def test_compaction_deduplicates_consecutive_payloads(spark, input_dir, tmp_path):
    files_by_entity = group_by(
        ReferenceWarehouse(input_dir).files(),
        lambda file: (file.folder, file.entity_id),
    )
    payload_runs = [
        list(run)
        for files in files_by_entity.values()
        for _, run in groupby(files, lambda f: f.payload)
    ]
    expected = [
        vars(run[0])
        | {
            "first_time": run[0].file_time,
            "last_time": run[-1].file_time,
            "copies": len(run),
            "payload_bytes": len(run[0].payload.encode()),
        }
        for run in payload_runs
    ]
    assert_rows(
        store_upkeep.compact_snapshots(spark, input_dir, str(tmp_path)), expected
    )
    assert_rows(Warehouse(spark, str(tmp_path)).read("compacted_snapshots"), expected)


def test_expiration_retains_required_snapshots_and_is_idempotent(
    spark, input_dir, tmp_path
):
    reference = ReferenceWarehouse(input_dir)
    status_by_path = {row["path"]: "stray" for row in reference["bronze_files"]}
    for files in group_by(
        reference.files(), lambda file: (file.folder, file.entity_id)
    ).values():
        for file in files:
            is_recent = RUN_TIME - file.file_time <= timedelta(days=20)
            status_by_path[file.path] = "recent" if is_recent else "expired"
        status_by_path |= {
            file.path: "last_sound" for file in [f for f in files if not f.faults][-1:]
        }
        status_by_path[files[-1].path] = "newest"
    status_by_path |= {file.path: "current" for file in reference.current()}
    expected = [
        row
        | {
            "verdict": status_by_path[row["path"]],
            "payload_bytes": len(row["payload"].encode()),
        }
        for row in reference["bronze_files"]
    ]
    retained = [row for row in expected if row["verdict"] != "expired"]
    output_dir = str(tmp_path)

    assert_rows(
        store_upkeep.expire_snapshots(spark, input_dir, output_dir, retention_days=20),
        expected,
    )

    assert len(retained) < len(expected)
    assert_rows(Warehouse(spark, output_dir).read("bronze_files"), retained)
    assert_rows(
        store_upkeep.expire_snapshots(spark, output_dir, retention_days=20), retained
    )
