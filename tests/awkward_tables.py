"""Generate a small test warehouse covering a wide range of edge cases and invalid data.

All names, chat lines and malformed payloads are synthetic. Ids are drawn from narrow ranges to
produce duplicate keys, tied timestamps, and both valid and orphaned foreign keys.
"""

import json
import random
from datetime import date, datetime, timedelta

from matchlake import schemas
from matchlake.folders import ACCOUNT_IDS, LEAGUE_IDS, MATCH_IDS, TEAM_IDS
from tests.support import make_registry_row, make_snapshot_row

ANONYMOUS_ACCOUNT_ID = 4294967295
LEAGUES = list(range(1, 15))
TEAMS = list(range(1, 11))
ACCOUNTS = [*range(1, 31), ANONYMOUS_ACCOUNT_ID]
MATCHES = list(range(1, 161))

TEXTS = [
    "Ash",
    "",
    " pad ",
    "tab\there",
    'q"uo\\te',
    "line\nbreak",
    "Ünï 😀",
    "7",
    "[1]",
    "null",
]
CHAT = [
    "gg",
    "GG wp",
    "gg,gg!",
    "",
    "ÅSA 42 😀x",
    "  ",
    "привет мир",
    "a_b-c",
    "²½",
    12,
]
# JSON literals that are valid for some column types and invalid for others.
EDGE_CASE_VALUES = [
    "1.0",
    "1e2",
    "-0",
    "2.5",
    "3000000000",
    "99999999999999999999",
    '"7"',
    '"07"',
    '" 7"',
    '"+7"',
    '"1.0"',
    '""',
    '"true"',
    '"True"',
    '"NaN"',
    '"x"',
    "true",
    "0",
    "[]",
    '{"a":[1,null]}',
    "null",
]
# A whole number written with a fraction or exponent has no guaranteed format in a string column.
UNAMBIGUOUS_VALUES = [text for text in EDGE_CASE_VALUES if text not in ("1.0", "1e2")]
MALFORMED_PAYLOADS = [
    "",
    "   ",
    "null",
    "5",
    '"text"',
    "[1]",
    "[{}, null]",
    "[[{}]]",
    '["{}"]',
    "{} {}",
    "{},{}",
    "[{}]]",
    "[{}],[{}]",
    "{'a': 1}",
    '{"a": NaN}',
    '[{"a": 1}',
    '{"a": 1,}',
    "\ufeff{}",
]
INVALID_PATHS = [
    "players/players-1-2023_02_30_00_00_00.json",
    "players/players-1-2023_12_31_24_00_00.json",
    "players/players-1-2023_12_31_23_59_60.json",
    "players/players-1-2023_12_31_00_00_00.json\n",
    "players/players-1-2023_12_31_00_00_00.JSON",
    "players/players-1234567890123456789-2023_12_31_00_00_00.json",
    "players/players--1-2023_12_31_00_00_00.json",
    "players/players-٧-2023_12_31_00_00_00.json",
    "players/players-2023_12_31_00_00_00.json",
    "leagues/leagues-1-2023_12_31_00_00_00.json",
    "leagues/leagues-team-1-2023_12_31_00_00_00.json",
    "players/",
    "players/players-1-0000_01_01_00_00_00.json",
    "items/items-1-2023_12_31_00_00_00.json",
    "old/heroes/heroes-2023_12_31_00_00_00.json",
]
URLS = {
    "leagues": "https://stats.example/v1/leagues",
    "heroes": "https://stats.example/v1/heroes",
    "leagues-team": "https://stats.example/v1/leagues/{}/teams",
    "teams-players": "https://stats.example/v1/teams/{}/players",
    "players": "https://stats.example/v1/players/{0}",
    "league-matches": "https://stats.example/v1/leagues/{}/matches",
    "matches": "https://stats.example/v1/1/{}",
}
ENTITY_IDS = {
    "leagues": [None],
    "heroes": [None],
    "leagues-team": LEAGUES,
    "teams-players": [*TEAMS, 11, 12],
    "players": ACCOUNTS,
    "league-matches": LEAGUES,
    "matches": [*MATCHES[:50], 170, 171],
}


class RawJson(str):
    """JSON text that is serialized verbatim."""


class JsonPairs(list):
    """A JSON object stored as key-value pairs to allow duplicate keys."""


def to_json(value) -> str:
    if isinstance(value, RawJson):
        return value
    if isinstance(value, (dict, JsonPairs)):
        pairs = value.items() if isinstance(value, dict) else value
        return (
            "{\n  "
            + ",\n  ".join(f"{json.dumps(k)}: {to_json(v)}" for k, v in pairs)
            + "\n}"
        )
    if isinstance(value, list):
        return "[ " + ", ".join(map(to_json, value)) + " ]"
    return json.dumps(value, ensure_ascii=len(str(value)) % 2 == 0)


class DataGenerator(random.Random):
    """Seeded generator of random values, records and payloads."""

    def sometimes(self, probability):
        return self.random() < probability

    def or_null(self, value, null_rate=0.1):
        return None if self.sometimes(null_rate) else value

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def start_time(self):
        day = self.choice([1672531200, 1675123200, 1678492800, 1680220800, 1685577600])
        return self.choice(
            [day + 5400 * self.randrange(40)] * 12 + [day + 10801, 0, -1]
        )

    def value(self, name, dtype, edge_case_rate):
        choices_by_field = {
            "leagueid": [*LEAGUES, 15, 16],
            "team_id": [*TEAMS, 11, 12],
            "radiant_team_id": TEAMS,
            "dire_team_id": TEAMS,
            "account_id": ACCOUNTS,
            "match_id": [*MATCHES[:50], 170, 171],
            "series_id": range(25),
            "series_type": [0, 1, 1, 1, 2],
            "hero_id": range(1, 15),
            "id": range(1, 15),
            "team": [0, 0, 1, 1, 2],
            "type": ["chat", "chat", "wheel", "Chat"],
            "key": CHAT,
            "time": range(-60, 400, 30),
            "start": range(0, 200, 30),
            "end": range(60, 300, 30),
            "win": [0, 1],
            "tier": ["pro", "amateur", ""],
        }
        if name == "start_time":
            return self.start_time()
        if name in choices_by_field:
            return self.choice(choices_by_field[name])
        if dtype == "json":
            return self.nested(name, edge_case_rate)
        return self.choice(
            {
                "string": TEXTS,
                "boolean": [True, False],
                "double": [1000, 1234.5, -0.25, 1e-7],
                "array<string>": [
                    [],
                    ["Carry"],
                    ["Carry", "Nuker", "Carry", None],
                    [""],
                ],
            }.get(dtype, range(4))
        )

    def record(self, fields, edge_case_rate, required=()):
        record = {}
        for name, dtype in self.sample(list(fields.items()), len(fields)):
            if self.sometimes(edge_case_rate):
                record[name] = RawJson(
                    self.choice(
                        UNAMBIGUOUS_VALUES if dtype == "string" else EDGE_CASE_VALUES
                    )
                )
            elif name in required:
                record[name] = self.value(name, dtype, edge_case_rate)
            elif not self.sometimes(0.05):
                record[name] = self.or_null(self.value(name, dtype, edge_case_rate))
        return record

    def nested(self, name, edge_case_rate):
        element_schemas = {
            "chat": schemas.CHAT_LINE,
            "draft_timings": schemas.DRAFT_TIMING,
            "objectives": {**schemas.OBJECTIVE, "match_id": "bigint"},
            "picks_bans": schemas.PICK_OR_BAN,
            "teamfights": schemas.TEAMFIGHT,
            "players": {**schemas.MATCH_PLAYER, "isradiant": "string"},
        }

        def maybe_edge_case(factory):
            return (
                RawJson(self.choice(EDGE_CASE_VALUES))
                if self.sometimes(edge_case_rate)
                else factory()
            )

        if name in element_schemas:
            return self.some(
                lambda: maybe_edge_case(
                    lambda: self.record(element_schemas[name], edge_case_rate)
                ),
                6,
            )
        if name.endswith("_adv"):
            advantages = [None, 0, -2147483648, *range(-9000, 9000, 1000), 1999]
            return self.some(
                lambda: maybe_edge_case(lambda: self.choice(advantages)), 35
            )
        words = [*"abcdefghijk", "A", "é", "Ａ", "😀", 'x"y']
        counts = [
            1,
            2,
            3,
            0,
            -1,
            RawJson("1.50"),
            RawJson("25E-4"),
            RawJson("1e21"),
            "2",
            None,
            {"z": 1, "a": None},
        ]
        return JsonPairs(
            self.some(lambda: (self.choice(words), self.choice(counts)), 14)
        )

    def folder_record(self, folder):
        if folder == "players":
            profile = self.record(schemas.ACCOUNT, 0.04, ["account_id"])
            estimate = {"estimate": profile.pop("mmr_estimate", None), "spread": 1}
            record = {"rank_tier": profile.pop("rank_tier", None), "profile": profile}
            record |= self.choice(
                [{"mmr_estimate": estimate}] * 4 + [{"mmr_estimate": 5}, {}]
            )
            record |= self.choice(
                [{}] * 9 + [{"name": None}, {"profile": '{"account_id": 1}'}]
            )
        else:
            fields, required = {
                "leagues": (schemas.LEAGUE, ["leagueid"]),
                "heroes": (schemas.HERO, []),
                "leagues-team": (
                    {**schemas.TEAM, "last_match_time": "bigint"},
                    ["team_id"],
                ),
                "teams-players": (schemas.ROSTER_MEMBER, ["account_id"]),
                "league-matches": (
                    schemas.LEAGUE_MATCH,
                    [
                        "match_id",
                        "leagueid",
                        "radiant_team_id",
                        "dire_team_id",
                        "series_id",
                    ],
                ),
                "matches": (schemas.MATCH_DETAIL, []),
            }[folder]
            record = self.record(fields, 0.12 / len(fields), required)
            if folder == "leagues-team" and self.sometimes(0.5):
                record.pop("last_match_time_raw", None)
            if folder == "teams-players":
                record |= self.choice(
                    [{}] * 30 + [{"name": "😀" * 255}, {"name": "n" * 256}]
                )
        pairs = JsonPairs(record.items())
        if self.sometimes(0.04):
            pairs.append((self.choice(["extra", "Name"]), None))
        if self.sometimes(0.2):
            pairs.insert(0, (self.choice(pairs)[0], "overridden by the later value"))
        return pairs

    def payloads(self, folder, count):
        """Yield successive snapshot payloads for one entity, with mostly overlapping records."""
        records = []
        for _ in range(count):
            if self.sometimes(0.1):
                yield self.choice([*MALFORMED_PAYLOADS, "[]", "{}"])
                continue
            if not (records and self.sometimes(0.2)):
                is_single_record = folder in ("players", "matches") and self.sometimes(
                    0.85
                )
                retained = (
                    []
                    if is_single_record
                    else [r for r in records if self.sometimes(0.7)]
                )
                n_new = 1 if is_single_record else self.randint(0, 3)
                records = retained + [self.folder_record(folder) for _ in range(n_new)]
            yield "\r\n\t " + to_json(records[0] if len(records) == 1 else records)

    def stored(self, table, **overrides):
        row = {}
        for name, dtype in schemas.TABLES[table].items():
            if dtype == "timestamp_ntz":
                value = datetime(
                    2023, self.randint(1, 6), 4, microsecond=self.choice([0, 1])
                )
            elif dtype == "json":
                is_edge_case = self.sometimes(0.1)
                value = (
                    self.choice(EDGE_CASE_VALUES)
                    if is_edge_case
                    else to_json(self.nested(name, 0.05))
                )
            else:
                value = self.value(name, dtype, 0)
            row[name] = self.or_null(value)
        return row | overrides


def _generate_snapshots(generator):
    # The second timestamp falls in the America/New_York daylight saving time gap.
    times = [
        datetime(2023, 1, 5),
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 11, 1),
        datetime(2023, 12, 1),
        datetime(2023, 12, 2),
        datetime(2023, 12, 20, 23, 59, 59),
    ]
    files = [
        {"path": path, "landed_at": times[0], "payload": "{}"} for path in INVALID_PATHS
    ]
    for folder, ids in ENTITY_IDS.items():
        for entity_id in ids if ids == [None] else [*ids, "01"]:
            file_times = sorted(generator.sample(times, generator.randint(0, 5)))
            for file_time, payload in zip(
                file_times, generator.payloads(folder, len(file_times))
            ):
                landed_at = file_time + timedelta(
                    days=generator.choice([0, 0, *range(12)])
                )
                files.append(
                    make_snapshot_row(folder, entity_id, file_time, payload, landed_at)
                )
    files += [
        make_snapshot_row("matches", 900 + n, 3, text)
        for n, text in enumerate(MALFORMED_PAYLOADS)
    ]
    for n, text in enumerate(EDGE_CASE_VALUES):
        record = dict.fromkeys(["duration", "leagueid", "radiant_win"], RawJson(text))
        files.append(
            make_snapshot_row(
                "matches", 800 + n, 3, to_json({"match_id": 800 + n, **record})
            )
        )
        files.append(
            make_snapshot_row(
                "matches",
                700 + n,
                3,
                to_json({"match_id": 700 + n, "league": RawJson(text)}),
            )
        )
        files.append(
            make_snapshot_row(
                "leagues-team",
                800 + n,
                3,
                to_json({"team_id": 1, "rating": RawJson(text)}),
            )
        )
    files.append(
        make_snapshot_row(
            "matches", 999, 3, '{"match_id": 1, "match_id": 2, "duration": 1.0}'
        )
    )
    leagues = [generator.record(schemas.LEAGUE, 0, ["leagueid"]) for _ in range(20)]
    heroes = [generator.record(schemas.HERO, 0) for _ in range(16)]
    return [
        *files,
        make_snapshot_row("leagues", None, 30, leagues),
        make_snapshot_row("heroes", None, 30, heroes),
    ]


def _generate_responses(generator):
    rows = []
    for folder, ids in ENTITY_IDS.items():
        for entity_id in ids:
            for body in generator.payloads(
                folder, generator.choice([0, 1, 2, 3, 4, 4])
            ):
                rows.append(
                    {
                        "url": URLS[folder].format(entity_id),
                        "responded_at": datetime(
                            2023,
                            12,
                            31,
                            1,
                            generator.choice([0, 9, 10, 30]),
                            59,
                            999_999,
                        ),
                        "status": generator.choice(
                            [200] * 7 + [304, 404, 429, 503, None]
                        ),
                        "body": generator.or_null(body, 0.05),
                    }
                )
    generator.shuffle(rows)
    return [{"call_id": call_id, **row} for call_id, row in enumerate(rows)]


def _generate_registry(generator):
    def choose_active_flag():
        return generator.choice([True, True, True, False, None])

    return [
        *(
            make_registry_row(LEAGUE_IDS, value, choose_active_flag())
            for value in LEAGUES[:10]
        ),
        *(
            make_registry_row(LEAGUE_IDS, value, source="mirror")
            for value in LEAGUES[8:12]
        ),
        # No team is active, so every roster file is current.
        *(
            make_registry_row(TEAM_IDS, value, generator.choice([False, None]))
            for value in TEAMS[:5]
        ),
        *(
            make_registry_row(ACCOUNT_IDS, value, choose_active_flag())
            for value in [*ACCOUNTS[5:], 99]
        ),
        *(
            make_registry_row(MATCH_IDS, value, choose_active_flag())
            for value in MATCHES[:60]
        ),
        *(
            make_registry_row(MATCH_IDS, start + n)
            for start in (700, 800)
            for n in range(len(EDGE_CASE_VALUES))
        ),
        {**make_registry_row(MATCH_IDS, 1), "id_column_name": "id"},
        {**make_registry_row(ACCOUNT_IDS, 1), "object": "Player"},
    ]


def _generate_player_rows(generator, matches):
    rows = []
    for match in [*matches[:120], {**matches[0], "match_id": 999}]:
        heroes = generator.sample(range(1, 15), 10)
        for slot, hero_id in enumerate(heroes):
            is_radiant = slot < 5
            team_id = match["radiant_team_id" if is_radiant else "dire_team_id"]
            row = {
                name: generator.randrange(30) for name in schemas.TABLES["match_stage"]
            } | {
                "account_id": (
                    ANONYMOUS_ACCOUNT_ID
                    if generator.sometimes(0.06)
                    else 2 * team_id + slot % 5
                ),
                "hero_id": hero_id,
                "isradiant": is_radiant,
                "win": int(match["radiant_win"] == is_radiant),
                **{
                    name: match[name]
                    for name in ["match_id", "radiant_team_id", "dire_team_id"]
                },
            }
            rows.append(
                {name: generator.or_null(value, 0.015) for name, value in row.items()}
            )
    corrected_rows = [
        row | {"kills": None, "win": 1, "hero_id": 3}
        for row in generator.sample(rows, 40)
    ]
    return [*rows, *generator.sample(rows, 60), *corrected_rows, {}, {}]


def generate_edge_case_tables(seed) -> dict[str, list[dict]]:
    generator = DataGenerator(seed)
    matches = []
    for match_id in MATCHES:
        series_id = 0 if generator.sometimes(0.3) else match_id // 3
        teams = (
            generator.choices(TEAMS, k=2)
            if series_id == 0
            else [series_id % 10 + 1, series_id % 7 + 1]
        )
        generator.shuffle(teams)
        matches.append(
            generator.stored(
                "match_league_stag",
                match_id=match_id,
                match_league_sk=3 * match_id,
                series_id=series_id,
                leagueid=generator.choice([1, 1, 2, 3, 99]),
                radiant_team_id=teams[0],
                dire_team_id=teams[1],
            )
        )
    days = [date(2023, 1, 2) + timedelta(days=n) for n in range(120) if n != 30]
    detail_ids = [None, None, 500, *MATCHES[20:60]]
    return {
        "bronze_files": _generate_snapshots(generator),
        "api_responses": _generate_responses(generator),
        "ingestion_config": [
            {"config_id": config_id, "source_api": url, "is_active": True}
            for config_id, url in enumerate(URLS.values(), start=1)
        ],
        "id_registry": _generate_registry(generator),
        "date_dimension": [
            {"date": day, "date_key": int(f"{day:%Y%m%d}")} for day in days
        ],
        "league_stag": [
            generator.stored("league_stag", leagueid=value) for value in LEAGUES[:12]
        ],
        "league_team_stag": [
            generator.stored("league_team_stag", team_id=value) for value in TEAMS[:8]
        ],
        "player_stag": [
            generator.stored("player_stag", team_id=team_id, account_id=account_id)
            for team_id in [*TEAMS[2:], 50]
            for account_id in generator.sample(ACCOUNTS, 6)
        ],
        "people_stag": [
            generator.stored("people_stag", account_id=value) for value in ACCOUNTS[::2]
        ],
        "match_league_stag": matches,
        "match_details_stag": [
            generator.stored(
                "match_details_stag",
                match_id=match_id,
                match_details_sk=sk,
                leagueid=generator.choice([1, 2, None]),
            )
            for sk, match_id in enumerate(detail_ids, start=1)
        ],
        "match_stage": _generate_player_rows(generator, matches),
    }
