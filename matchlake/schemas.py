"""Schemas for the statistics API responses and the warehouse tables.

Types are Spark SQL types, plus ``json`` for a nested value that is stored as a JSON string.
"""

from collections.abc import Mapping

Fields = Mapping[str, str]


def _parse_fields(text: str) -> dict[str, str]:
    return dict(field.split() for field in text.split(","))


def scalar_fields(fields: Fields) -> dict[str, str]:
    """Return ``fields`` excluding those of type ``json``."""
    return {name: dtype for name, dtype in fields.items() if dtype != "json"}


def select_fields(fields: Fields, *names: str) -> dict[str, str]:
    """Return the named subset of ``fields``, so that a job converts only the fields it reads."""
    return {name: fields[name] for name in names}


def to_ddl(fields: Fields) -> str:
    """Convert ``fields`` to a Spark DDL schema string."""
    return ", ".join(
        f"`{name}` {'string' if dtype == 'json' else dtype}"
        for name, dtype in fields.items()
    )


LEAGUE = _parse_fields(
    "leagueid bigint, ticket string, banner string, tier string, name string"
)

HERO = _parse_fields("""
    id int, name string, localized_name string, primary_attr string, attack_type string,
    legs int, roles array<string>
""")

TEAM = _parse_fields("""
    team_id bigint, rating double, wins int, losses int, last_match_time_raw bigint,
    name string, tag string, logo_url string
""")

ROSTER_MEMBER = _parse_fields("""
    account_id bigint, name string, games_played int, wins int, is_current_team_member boolean
""")

ACCOUNT = _parse_fields("""
    account_id bigint, personaname string, name string, loccountrycode string,
    mmr_estimate int, rank_tier int
""")

LEAGUE_MATCH = _parse_fields("""
    match_id bigint, match_seq_num bigint, radiant_win boolean, start_time bigint, duration int,
    tower_status_radiant int, tower_status_dire int, barracks_status_radiant int,
    barracks_status_dire int, cluster int, first_blood_time int, lobby_type int,
    human_players int, leagueid bigint, positive_votes int, negative_votes int, game_mode int,
    engine int, radiant_team_id bigint, dire_team_id bigint, radiant_team_name string,
    dire_team_name string, radiant_team_complete int, dire_team_complete int,
    radiant_captain bigint, dire_captain bigint, version int, radiant_score int, dire_score int,
    series_id bigint, series_type int, picks_bans json, chat json, objectives json,
    radiant_gold_adv json, radiant_xp_adv json, teamfights json, cosmetics json,
    draft_timings json
""")

MATCH_DETAIL = _parse_fields("""
    match_id bigint, barracks_status_dire int, barracks_status_radiant int, cluster int,
    dire_score int, dire_team_id bigint, duration int, engine int, first_blood_time int,
    game_mode int, human_players int, leagueid bigint, lobby_type int, match_seq_num bigint,
    negative_votes int, positive_votes int, radiant_score int, radiant_team_id bigint,
    radiant_win boolean, skill string, start_time bigint, tower_status_dire int,
    tower_status_radiant int, version int, replay_salt bigint, series_id bigint, series_type int,
    patch int, region int, comeback int, stomp int, replay_url string, chat json, cosmetics json,
    draft_timings json, objectives json, picks_bans json, radiant_gold_adv json,
    radiant_xp_adv json, teamfights json, league json, radiant_team json, dire_team json,
    players json, all_word_counts json, my_word_counts json
""")

# Element schemas for the nested arrays of a match.
CHAT_LINE = _parse_fields("time int, type string, key string, slot int")
DRAFT_TIMING = _parse_fields(
    "order int, pick boolean, hero_id int, total_time_taken int"
)
OBJECTIVE = _parse_fields("time int, type string, team int")
PICK_OR_BAN = _parse_fields("is_pick boolean, hero_id int, team int, order int")
TEAMFIGHT = _parse_fields("start int, end int, deaths int")
MATCH_PLAYER = _parse_fields("""
    account_id bigint, hero_id int, match_id bigint, hero_damage int, deaths int,
    gold_per_min int, xp_per_min int, kills int, assists int, isRadiant boolean, win int,
    lose int, last_hits int, denies int
""")

_AUDIT_FIELDS = _parse_fields("created timestamp_ntz, modified timestamp_ntz")

# The tables with a declared schema. All others keep the schema that they were written with.
TABLES: Mapping[str, Fields] = {
    "bronze_files": _parse_fields(
        "path string, landed_at timestamp_ntz, payload string"
    ),
    "imported_files": _parse_fields(
        "path string, landed_at timestamp_ntz, file_bytes bigint, payload string, import_run int"
    ),
    "api_responses": _parse_fields(
        "call_id bigint, url string, responded_at timestamp_ntz, status int, body string"
    ),
    "ingestion_config": _parse_fields(
        "config_id bigint, source_api string, is_active boolean"
    ),
    "id_registry": _parse_fields("""
        source string, object string, id_column_name string, id_column_value bigint,
        is_active boolean, modified timestamp_ntz
    """),
    "fetch_log": _parse_fields("""
        step string, run_time timestamp_ntz, folder string, entity_id bigint, url string,
        attempts int, pause_seconds double, responded_at timestamp_ntz, status int, path string,
        records bigint
    """),
    "date_dimension": _parse_fields("date date, date_key bigint"),
    "league_stag": {**LEAGUE, "is_etl_active": "boolean"},
    "hero_stag": {name: dtype for name, dtype in HERO.items() if name != "roles"},
    "hero_role_stag": _parse_fields("sk bigint, id int, role string"),
    "league_team_stag": TEAM,
    "player_stag": {"team_id": "bigint", **ROSTER_MEMBER, "modified": "timestamp_ntz"},
    "people_stag": {**ACCOUNT, **_AUDIT_FIELDS},
    "match_league_stag": {"match_league_sk": "bigint", **LEAGUE_MATCH, **_AUDIT_FIELDS},
    "match_details_stag": {
        "match_details_sk": "bigint",
        **MATCH_DETAIL,
        **_AUDIT_FIELDS,
    },
    "match_stage": {
        **{name.lower(): dtype for name, dtype in MATCH_PLAYER.items()},
        **select_fields(MATCH_DETAIL, "radiant_team_id", "dire_team_id"),
    },
}
