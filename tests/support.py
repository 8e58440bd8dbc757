"""Helpers to write small tables and to compare results."""

import json
import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matchlake.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "json": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(folder, **tables) -> str:
    """Write each list of dicts as the named Parquet table. Missing columns default to null."""
    Path(folder).mkdir(exist_ok=True)
    for name, rows in tables.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def read_table(folder, name) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_snapshot_row(folder, entity_id, fetched_at, payload, landed_at=None) -> dict:
    """Build a snapshot store row. ``fetched_at`` is a datetime or a day number in December 2023."""
    if isinstance(fetched_at, int):
        fetched_at = datetime(2023, 12, fetched_at)
    file_prefix = "-".join(
        str(part) for part in (folder, entity_id) if part is not None
    )
    return {
        "path": f"{folder}/{file_prefix}-{fetched_at:%Y_%m_%d_%H_%M_%S}.json",
        "landed_at": landed_at or fetched_at,
        "payload": (
            payload if isinstance(payload, str) else json.dumps(payload, indent=4)
        ),
    }


def make_registry_row(id_kind, id_value, is_active=True, source="statsapi") -> dict:
    """Build an ID registry row."""
    return {
        "source": source,
        "object": id_kind.object,
        "id_column_name": id_kind.column,
        "id_column_value": id_value,
        "is_active": is_active,
    }


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def _sort_key(row):
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(df, expected, ignore=(), json_columns=()):
    """Assert that the DataFrame's rows are exactly the ``expected`` dicts, in any order."""
    columns = [name for name in df.columns if name not in ignore]

    def normalise_value(row, name):
        if name in json_columns and row[name] is not None:
            return json.dumps(json.loads(row[name], parse_int=float), sort_keys=True)
        return row[name]

    def to_sorted_tuples(rows):
        return sorted(
            (tuple(normalise_value(row, name) for name in columns) for row in rows),
            key=_sort_key,
        )

    actual = to_sorted_tuples(collect_dicts(df))
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)
