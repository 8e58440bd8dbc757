"""Test payload validation and type conversion on generated files for each folder."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, struct, to_json

from matchlake.folders import FOLDERS, MATCHES
from matchlake.functions.records import RecordSchema, parse_records_fast_path
from matchlake.plans.batches import checked_batch
from matchlake.session import create_local_df
from matchlake.sources import payloads
from tests.awkward_tables import DataGenerator
from tests.brute_force import SnapshotFile
from tests.support import assert_rows, collect_sorted_tuples


@pytest.mark.parametrize("folder", FOLDERS, ids=lambda folder: folder.name)
def test_validation_errors_and_typed_records_match_reference(spark, request, folder):
    generator = DataGenerator(request.config.getoption("--seed"))
    texts = (text for _ in range(400) for text in generator.payloads(folder.name, 3))
    files = [
        SnapshotFile(folder.name, "1", text, path=str(n))
        for n, text in enumerate(texts)
    ]
    files_df = spark.createDataFrame(
        [(file.folder, file.path, file.payload) for file in files],
        "folder string, path string, payload string",
    )

    assert_rows(
        payloads.validate_files(files_df, [folder]).selectExpr(
            "path", "inline(faults)"
        ),
        [
            {"path": file.path, "position": position, "field": field, "rule": rule}
            for file in files
            for position, field, rule in file.faults
        ],
    )
    records = [
        {"path": file.path, "position": position, **record}
        for file in files
        for position, record in enumerate(file.loaded())
    ]
    json_columns = [
        name for name, data_type in folder.schema.fields.items() if data_type == "json"
    ]
    assert_rows(
        payloads.explode_valid_records(files_df, folder, ["path"]),
        records,
        json_columns=json_columns,
    )


@pytest.mark.parametrize("strict", [False, True])
def test_fast_path_skips_per_value_validation_with_identical_results(spark, strict):
    fields = {
        "n": "int",
        "id": "bigint",
        "on": "boolean",
        "x": "double",
        "text": "string",
    }
    schema = RecordSchema(
        {**fields, "tags": "array<string>", "nested": "json"},
        required=["id"],
        max_lengths={"text": 4, "tags": 4},
        strict=strict,
        children={"parts": fields},
    )
    # Synthetic data: try every literal in every field, whether or not it is valid there.
    values = [
        "7",
        "-0",
        "7.0",
        "1e2",
        "2147483648",
        "9" * 19,
        "9" * 43,
        "07",
        "NaN",
        "true",
        "null",
        '"7"',
        '"true"',
        '"NaN"',
        '""',
        '"longer"',
        "[]",
        "{}",
        '["a", 1, null]',
        '["longer"]',
        "[null]",
        '[""]',
        "[[]]",
        '[{"n": 1}]',
        '{"b": 1.50, "a": 1, "a": 1e400}',
    ]
    templates = [
        '{"id": 1, %s}',
        '[{"id": 1}, {%s, "id": 2, "n": 3}]',
        '{"id": 1, "parts": [{%s}]}',
    ]
    entries = [
        f'"{name}": {value}' for name in [*schema.known, "N"] for value in values
    ]
    fast_path_cases = [
        "[]",
        '{"id": 1, "x": 1e2, "text": 5, "nested": [1], "parts": [{"on": true}, {}]}',
    ]
    fallback_cases = [
        '{"id": "1"}',
        "{}",
        '{"id": 1} x',
        '{"id": 1},{"id": 2}',
        '[{"id": 1}, null]',
        "",
    ]
    texts = [
        *fast_path_cases,
        *fallback_cases,
        *(template % entry for template in templates for entry in entries),
    ]
    folder = replace(MATCHES, schema=schema)
    files_df = create_local_df(
        spark, [(text,) for text in texts], "payload string"
    ).selectExpr(
        "payload",
        "payload AS path",
        "'matches' AS folder",
        "'1' AS entity_id",
        "0 AS file_time",
    )

    fast_path_df = files_df.filter(
        parse_records_fast_path(col("payload"), schema).isNotNull()
    )
    assert {row.path for row in fast_path_df.collect()} & {
        *fast_path_cases,
        *fallback_cases,
    } == set(fast_path_cases)
    valid_df = payloads.explode_valid_records(files_df, folder, ["path"])
    invalid_df = payloads.validate_files(files_df, [folder]).filter(
        ~payloads.is_valid_file()
    )
    with checked_batch(files_df, folder) as batch:
        for actual, expected, columns in [
            (batch.records(), valid_df, valid_df.columns),
            (batch.rejected(), invalid_df, ["path", "faults", "payload"]),
        ]:
            row = to_json(struct(*columns)).alias("row")
            assert collect_sorted_tuples(actual.select(row)) == collect_sorted_tuples(
                expected.select(row)
            )
