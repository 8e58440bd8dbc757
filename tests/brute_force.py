"""Plain Python reference implementation of the snapshot rules and loads, one file at a time."""

import json
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from decimal import MAX_PREC, Context, Decimal
from functools import cached_property

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from matchlake import schemas
from tests.support import read_table

RUN_TIME = datetime(2024, 1, 1)
INVALID = object()

FIELDS = {
    "leagues": schemas.LEAGUE,
    "heroes": schemas.HERO,
    "leagues-team": schemas.TEAM,
    "teams-players": schemas.ROSTER_MEMBER,
    "players": schemas.ACCOUNT,
    "league-matches": schemas.LEAGUE_MATCH,
    "matches": schemas.MATCH_DETAIL,
}
REQUIRED = {
    "leagues": ["leagueid"],
    "leagues-team": ["team_id"],
    "teams-players": ["account_id"],
    "players": ["account_id"],
    "league-matches": [
        "match_id",
        "leagueid",
        "radiant_team_id",
        "dire_team_id",
        "series_id",
    ],
}
MAX_LENGTHS = {
    "heroes": {
        "name": 255,
        "localized_name": 255,
        "primary_attr": 10,
        "attack_type": 10,
        "roles": 20,
    },
    "teams-players": {"name": 255},
}
REGISTRY_OBJECTS = {
    "leagues-team": "leagues",
    "teams-players": "leagues-team",
    "players": "player",
    "league-matches": "leagues",
    "matches": "match",
}
# Source folder and merge key for each upserted table.
MERGES = {
    "league_stag": ("leagues", ["leagueid"]),
    "league_team_stag": ("leagues-team", ["team_id"]),
    "player_stag": ("teams-players", ["team_id", "account_id"]),
    "people_stag": ("players", ["account_id"]),
    "match_league_stag": ("league-matches", ["match_id"]),
    "match_details_stag": ("matches", ["match_id"]),
}
# Registry object and id column for each table that feeds the id registry.
REGISTERED_ID_COLUMNS = {
    "league_stag": ("leagues", "leagueid"),
    "league_team_stag": ("leagues-team", "team_id"),
    "player_stag": ("player", "account_id"),
    "match_league_stag": ("match", "match_id"),
}
CHILDREN = {
    "chat": schemas.CHAT_LINE,
    "draft_timings": schemas.DRAFT_TIMING,
    "objectives": schemas.OBJECTIVE,
    "picks_bans": schemas.PICK_OR_BAN,
    "players": schemas.MATCH_PLAYER,
}


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def parse_json(text):
    """Parse JSON, or return ``INVALID``. Numbers with a fraction or exponent become decimals."""
    try:
        return json.loads(text, parse_float=Decimal, parse_constant=int)
    except (ValueError, TypeError):
        return INVALID


def records_of(text):
    value = parse_json(text)
    records = value if isinstance(value, list) else [value]
    return records if all(isinstance(record, dict) for record in records) else None


def canonical(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{canonical(k)}:{canonical(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, Decimal):
        return format(value.normalize(Context(MAX_PREC)), "f") if value else "0"
    return json.dumps(value, ensure_ascii=False)


def convert_value(value, dtype):
    """Cast a JSON value to a column type, returning ``INVALID`` if the cast fails."""
    if value is None:
        return None
    if dtype == "json":
        return canonical(value)
    if dtype == "string":
        return value if isinstance(value, str) else canonical(value)
    if dtype == "array<string>":
        return (
            [convert_value(v, "string") for v in value]
            if isinstance(value, list)
            else INVALID
        )
    if isinstance(value, str):
        if value == "":
            return None
        value = parse_json(value) if value == value.strip() else INVALID
    if dtype == "boolean":
        return value if type(value) is bool else INVALID
    if dtype == "double":
        return float(value) if type(value) in (int, Decimal) else INVALID
    bound = 2**31 if dtype == "int" else 2**63
    return value if type(value) is int and -bound <= value < bound else INVALID


def convert_record(record, fields) -> dict:
    return {
        name: convert_value(record.get(name), dtype) for name, dtype in fields.items()
    }


@dataclass
class SnapshotFile:
    folder: str
    entity_id: str | None
    payload: str
    path: str = ""
    file_time: datetime | None = None
    landed_at: datetime | None = None

    @cached_property
    def raw_records(self):
        return records_of(self.payload)

    @cached_property
    def records(self):
        return [self._reshaped(dict(record)) for record in self.raw_records or []]

    def _reshaped(self, record):
        if self.folder == "leagues-team" and "last_match_time" in record:
            record.setdefault("last_match_time_raw", record.pop("last_match_time"))
        if self.folder == "players":
            profile = record.pop("profile", None)
            mmr = record.get("mmr_estimate")
            record["mmr_estimate"] = (
                mmr.get("estimate") if isinstance(mmr, dict) else None
            )
            return {**(profile if isinstance(profile, dict) else {}), **record}
        return record

    @cached_property
    def faults(self):
        if self.raw_records is None:
            return [(None, None, "unreadable")]
        errors = []
        for position, record in enumerate(self.records):
            if self.folder in ("players", "league-matches"):
                unknown_fields = record.keys() - FIELDS[self.folder].keys()
                errors += [(position, name, "unknown_field") for name in unknown_fields]
            for name, value in convert_record(record, FIELDS[self.folder]).items():
                max_length = MAX_LENGTHS.get(self.folder, {}).get(name)
                texts = value if isinstance(value, list) else [value]
                if value is INVALID:
                    errors.append((position, name, "bad_value"))
                elif value is None and name in REQUIRED.get(self.folder, []):
                    errors.append((position, name, "required"))
                elif max_length and any(len(text or "") > max_length for text in texts):
                    errors.append((position, name, "too_long"))
        return errors

    def typed(self) -> list[dict]:
        """Return the records cast to the schema, or an empty list if the file fails validation."""
        rows = (
            []
            if self.faults
            else [convert_record(r, FIELDS[self.folder]) for r in self.records]
        )
        if self.folder == "teams-players":
            return [{"team_id": int(self.entity_id), **row} for row in rows]
        return rows

    def loaded(self) -> list[dict]:
        """Return the typed records, replacing empty strings with null where the load job does."""
        rows = self.typed()
        for row in rows:
            if self.folder in ("players", "league-matches", "matches"):
                for name, dtype in FIELDS[self.folder].items():
                    if row[name] == ('""' if dtype == "json" else ""):
                        row[name] = None
        return rows


def as_file(row) -> SnapshotFile | None:
    folder = row["path"].split("/")[0]
    id_pattern = r"-(\d{1,18})" if folder in REGISTRY_OBJECTS else "()"
    pattern = rf"{re.escape(folder)}/{re.escape(folder)}{id_pattern}-(\d{{4}}(?:_\d\d){{5}})\.json"
    match = re.fullmatch(pattern, row["path"], re.ASCII)
    if folder not in FIELDS or not match:
        return None
    try:
        file_time = datetime(*map(int, match[2].split("_")))
    except ValueError:
        return None
    return SnapshotFile(folder, match[1] or None, file_time=file_time, **row)


class ReferenceWarehouse(dict):
    """A directory's tables loaded as lists of dicts, with methods that mirror the jobs' updates."""

    def __init__(self, folder):
        super().__init__()
        self.folder = folder

    def __missing__(self, name):
        return self.setdefault(name, read_table(self.folder, name))

    @cached_property
    def _files(self):
        files = filter(None, map(as_file, self["bronze_files"]))
        return sorted(files, key=lambda file: (file.file_time, file.path))

    def land(self, fetch_results):
        """Append the successful ``fetch`` results to the snapshot store."""
        self["bronze_files"] += [
            {
                "path": row["path"],
                "landed_at": row["responded_at"],
                "payload": row["body"],
            }
            for row in fetch_results
            if row["path"]
        ]
        vars(self).pop("_files", None)

    def files(self, *folders) -> list[SnapshotFile]:
        """Return the snapshot files with valid paths, oldest first."""
        return [file for file in self._files if file.folder in (folders or FIELDS)]

    def sound_files(self, folder) -> list[SnapshotFile]:
        return [file for file in self.files(folder) if not file.faults]

    def active_ids(self, folder) -> set[int]:
        return {
            row["id_column_value"]
            for row in self["id_registry"]
            if row["is_active"]
            and row["object"] == REGISTRY_OBJECTS[folder]
            and (row["source"] == "statsapi" or folder == "leagues-team")
        }

    def wanted_ids(self, folder):
        """Return the entity ids that the folder's extract job requests."""
        if folder == "leagues-team":
            return [
                row["leagueid"] for row in self["league_stag"] if row["is_etl_active"]
            ]
        return self.active_ids(folder) if folder in REGISTRY_OBJECTS else [None]

    def current(self, *folders) -> list[SnapshotFile]:
        current_files = []
        for folder in folders or FIELDS:
            files = self.files(folder)
            active_ids = (
                set(map(str, self.active_ids(folder)))
                if folder in REGISTRY_OBJECTS
                else {None}
            )
            latest_by_id = {
                file.entity_id: file for file in files if file.entity_id in active_ids
            }
            current_files += [
                file
                for file in files
                if not active_ids or latest_by_id.get(file.entity_id) is file
            ]
        return current_files

    def merge(self, table) -> list[dict]:
        folder, key_columns = MERGES[table]

        def get_merge_key(row):
            values = tuple(row[name] for name in key_columns)
            return object() if None in values else values

        rows = {get_merge_key(row): row for row in self[table]}
        for record in (
            record for file in self.current(folder) for record in file.loaded()
        ):
            row = rows.setdefault(
                get_merge_key(record), {"created": RUN_TIME, "is_etl_active": True}
            )
            row.update(record, modified=RUN_TIME)
            if table == "player_stag":
                row["is_current_team_member"] = bool(row["is_current_team_member"])
        self[table] = list(rows.values())
        return self[table]

    def register(self, table) -> list[dict]:
        key_columns = ["source", "object", "id_column_name", "id_column_value"]
        registry_object, id_column = REGISTERED_ID_COLUMNS[table]
        rows = {
            tuple(row[name] for name in key_columns): row for row in self["id_registry"]
        }
        for key in {
            ("statsapi", registry_object, id_column, row[id_column])
            for row in self[table]
        }:
            rows.setdefault(key, dict(zip(key_columns, key), is_active=True))[
                "modified"
            ] = RUN_TIME
        self["id_registry"] = list(rows.values())
        return self["id_registry"]

    def children(self, array_field) -> list[dict]:
        """Explode an array field of the current match documents, adding parent id and position."""

        def is_valid_record(record):
            return convert_value(record.get("match_id"), "bigint") not in (
                None,
                INVALID,
            ) and all(
                record.get(name) is None
                or isinstance(record[name], list)
                and all(
                    isinstance(element, dict)
                    and INVALID
                    not in convert_record(
                        element, {**fields, "match_id": "bigint"}
                    ).values()
                    for element in record[name]
                )
                for name, fields in CHILDREN.items()
            )

        valid_files = [
            file
            for file in self.current("matches")
            if all(map(is_valid_record, file.records))
        ]
        latest_by_id = {
            convert_value(r["match_id"], "bigint"): r
            for file in valid_files
            for r in file.records
        }
        return [
            {"parent_match_id": match_id, "position": position}
            | convert_record(element, {**CHILDREN[array_field], "match_id": "bigint"})
            for match_id, record in latest_by_id.items()
            for position, element in enumerate(record.get(array_field) or [])
        ]

    def sql(self, statement) -> pa.Table:
        """Run a DuckDB statement against the current state of the tables."""
        with duckdb.connect() as connection:
            for name in schemas.TABLES:
                if re.search(rf"\b{name}\b", statement):
                    table = pq.read_table(f"{self.folder}/{name}.parquet")
                    if name in self:
                        table = pa.Table.from_pylist(self[name], table.schema)
                    connection.register(name, table)
            return pa.table(connection.sql(statement))

    @cached_property
    def _answers(self):
        sorted_responses = sorted(
            self["api_responses"], key=lambda r: (r["responded_at"], r["call_id"])
        )
        return group_by(sorted_responses, lambda row: row["url"])

    def fetch(self, folder, entity_id, attempts=1) -> dict:
        """Simulate fetching one id, retrying until a response is valid or attempts run out."""
        templates = {
            row["config_id"]: row["source_api"] for row in self["ingestion_config"]
        }
        url = templates[list(FIELDS).index(folder) + 1].format(entity_id)
        responses = self._answers[url] + [{"status": None, "body": None}] * attempts
        for attempt, response in enumerate(responses[:attempts], start=1):
            result = {
                **response,
                "entity_id": entity_id,
                "url": url,
                "attempts": attempt,
            }
            if is_valid_response(response):
                name = folder if entity_id is None else f"{folder}-{entity_id}"
                records = records_of(response["body"])
                return result | {
                    "path": f"{folder}/{name}-{response['responded_at']:%Y_%m_%d_%H_%M_%S}.json",
                    "records": None if records is None else len(records),
                }
        return result | {"path": None, "records": None}


def is_valid_response(response) -> bool:
    is_success = response["status"] is not None and response["status"] < 400
    return is_success and parse_json(response["body"]) is not INVALID
