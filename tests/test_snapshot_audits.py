"""Test the snapshot audit reports against file-by-file reference implementations."""

from datetime import datetime
from decimal import Decimal

from matchlake import Warehouse
from matchlake.plans import snapshot_audits
from matchlake.session import overriding
from matchlake.sources import snapshots
from tests.brute_force import (
    FIELDS,
    MERGES,
    REGISTRY_OBJECTS,
    ReferenceWarehouse,
    canonical,
    group_by,
)
from tests.support import assert_rows

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    Decimal: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def test_list_snapshots(spark, input_dir):
    reference = ReferenceWarehouse(input_dir)
    current_paths = {file.path for file in reference.current()}
    invalid_path_metadata = dict.fromkeys(
        ["folder", "entity_id", "file_time", "recency"]
    ) | {"well_named": False}
    metadata_by_path = {
        file.path: {**vars(file), "well_named": True, "recency": recency}
        for files in group_by(
            reference.files(), lambda f: (f.folder, f.entity_id)
        ).values()
        for recency, file in enumerate(reversed(files), start=1)
    }
    assert_rows(
        snapshot_audits.list_snapshots(spark, input_dir),
        [
            {
                **row,
                **metadata_by_path.get(row["path"], invalid_path_metadata),
                "is_current": row["path"] in current_paths,
            }
            for row in reference["bronze_files"]
        ],
    )


def test_current_files_match_reference_above_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(snapshots, "_MAX_BROADCAST_PATHS", 0)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        files_df = snapshots.current_files(Warehouse(spark, awkward_dir))
        assert_rows(files_df, map(vars, ReferenceWarehouse(awkward_dir).current()))


def test_field_census(spark, input_dir):
    occurrences = [
        ((file.folder, name, JSON_TYPES[type(value)]), file)
        for file in ReferenceWarehouse(input_dir).files()
        for record in file.raw_records or []
        for name, value in record.items()
    ]
    assert_rows(
        snapshot_audits.field_census(spark, input_dir),
        [
            {
                "folder": folder,
                "field": field,
                "json_type": json_type,
                "records": len(group),
                "files": len({file.path for _, file in group}),
                "first_seen": group[0][1].file_time,
                "last_seen": group[-1][1].file_time,
            }
            for (folder, field, json_type), group in group_by(
                occurrences, lambda x: x[0]
            ).items()
        ],
    )


def test_schema_drift(spark, input_dir):
    drifts = [
        ((file.folder, name, "unknown" if name in record else "missing"), file.path)
        for file in ReferenceWarehouse(input_dir).current()
        for record in file.records
        for name in record.keys() ^ FIELDS[file.folder].keys()
    ]
    assert_rows(
        snapshot_audits.schema_drift(spark, input_dir),
        [
            {
                "folder": folder,
                "field": field,
                "drift": drift,
                "records": len(group),
                "files": len(set(group)),
                "first_path": min(group)[1],
            }
            for (folder, field, drift), group in group_by(
                drifts, lambda x: x[0]
            ).items()
        ],
    )


def test_batch_key_conflicts(spark, input_dir):
    reference = ReferenceWarehouse(input_dir)
    expected = []
    for folder, key_columns in MERGES.values():
        scalar_columns = [
            name for name, data_type in FIELDS[folder].items() if data_type != "json"
        ]
        records = [
            row | {"path": file.path}
            for file in reference.current(folder)
            for row in file.typed()
        ]
        for key, rows in group_by(
            records, lambda row: tuple(map(row.get, key_columns))
        ).items():
            if len(rows) > 1 and None not in key:
                expected.append(
                    {
                        "folder": folder,
                        "key_value": ":".join(map(str, key)),
                        "records": len(rows),
                        "files": len({row["path"] for row in rows}),
                        "variants": len(
                            {tuple(map(row.get, scalar_columns)) for row in rows}
                        ),
                    }
                )
    assert_rows(snapshot_audits.batch_key_conflicts(spark, input_dir), expected)


def test_canonical_nested_json(spark, input_dir):
    assert_rows(
        snapshot_audits.canonical_nested_json(spark, input_dir),
        [
            {
                "path": file.path,
                "position": position,
                "field": name,
                "json_text": canonical(value),
            }
            for file in ReferenceWarehouse(input_dir).current("matches")
            for position, record in enumerate(file.records)
            for name, value in record.items()
            if isinstance(value, (list, dict))
        ],
    )


def test_load_metrics(spark, input_dir):
    reference = ReferenceWarehouse(input_dir)
    expected = []
    for folder, files in group_by(reference.files(), lambda file: file.folder).items():
        current_files = reference.current(folder)
        records = [
            record for file in current_files for record in file.raw_records or []
        ]
        expected.append(
            {
                "folder": folder,
                "files": len(files),
                "entities": len({file.entity_id for file in files} - {None}),
                "current_files": len(current_files),
                "unreadable_files": sum(
                    file.raw_records is None for file in current_files
                ),
                "payload_bytes": sum(
                    len(file.payload.encode()) for file in current_files
                ),
                "records": len(records),
                "fields": len(set().union(*records)),
            }
        )
    assert_rows(snapshot_audits.load_metrics(spark, input_dir), expected)


def test_fetch_backlog(spark, input_dir):
    reference = ReferenceWarehouse(input_dir)
    expected = []
    for folder in REGISTRY_OBJECTS:
        latest_files = {file.entity_id: file for file in reference.files(folder)}
        for entity_id in reference.active_ids(folder):
            file = latest_files.get(str(entity_id))
            row = {
                "folder": folder,
                "entity_id": entity_id,
                "last_fetched": file and file.file_time,
            }
            if file is None:
                expected.append(row | {"reason": "missing"})
            elif file.raw_records is None:
                expected.append(row | {"reason": "unreadable"})
            elif file.file_time < datetime(2023, 12, 2):
                expected.append(row | {"reason": "stale"})
    assert_rows(snapshot_audits.fetch_backlog(spark, input_dir), expected)
