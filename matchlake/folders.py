"""Definitions of the seven snapshot types and the four id types used to request them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from matchlake import schemas
from matchlake.functions.binding import let
from matchlake.functions.json_values import flatten_field, resolve_alias, unwrap_field
from matchlake.functions.records import RecordSchema

# The name of the statistics service in the id registry.
SOURCE = "statsapi"


@dataclass(frozen=True)
class IdKind:
    """An id type: its ``object`` name in the registry, and the table and column with its ids."""

    object: str
    table: str
    column: str


LEAGUE_IDS = IdKind("leagues", "league_stag", "leagueid")
TEAM_IDS = IdKind("leagues-team", "league_team_stag", "team_id")
ACCOUNT_IDS = IdKind("player", "player_stag", "account_id")
MATCH_IDS = IdKind("match", "match_league_stag", "match_id")

ID_KINDS = (LEAGUE_IDS, TEAM_IDS, ACCOUNT_IDS, MATCH_IDS)


@dataclass(frozen=True, eq=False)
class SnapshotFolder:
    """A folder in the snapshot store, populated from one API endpoint.

    Attributes:
        name: The first segment of its file paths.
        endpoint: The ``config_id`` of its URL template.
        schema: The schema that records must match after ``reshape``.
        key: The columns that identify a record.
        ids: The id type used to fetch its files; None if the endpoint returns one global list.
        any_source: Whether to also include ids that are active under another source.
        id_column: The column added to each record to hold the id from its file name.
        reveals: The id type that can be discovered from its records.
        reshape: Transforms a record from the API format to match ``schema``.
        empty_text_is_null: Whether empty strings are stored as null.
    """

    name: str
    endpoint: int
    schema: RecordSchema
    key: Sequence[str] = ()
    ids: IdKind | None = None
    any_source: bool = False
    id_column: str | None = None
    reveals: IdKind | None = None
    reshape: Callable[[Column], Column] | None = None
    empty_text_is_null: bool = False


def _flatten_account(record: Column) -> Column:
    return let(
        unwrap_field(record, "mmr_estimate", "estimate"),
        lambda unwrapped: flatten_field(unwrapped, "profile"),
    )


def _rename_last_match_time(record: Column) -> Column:
    return resolve_alias(record, "last_match_time", "last_match_time_raw")


LEAGUES = SnapshotFolder(
    "leagues",
    endpoint=1,
    schema=RecordSchema(schemas.LEAGUE, required=["leagueid"]),
    key=["leagueid"],
    reveals=LEAGUE_IDS,
)
HEROES = SnapshotFolder(
    "heroes",
    endpoint=2,
    schema=RecordSchema(
        schemas.HERO,
        max_lengths={
            "name": 255,
            "localized_name": 255,
            "primary_attr": 10,
            "attack_type": 10,
            "roles": 20,
        },
    ),
)
LEAGUE_TEAMS = SnapshotFolder(
    "leagues-team",
    endpoint=3,
    schema=RecordSchema(schemas.TEAM, required=["team_id"]),
    key=["team_id"],
    ids=LEAGUE_IDS,
    any_source=True,
    reveals=TEAM_IDS,
    reshape=_rename_last_match_time,
)
ROSTERS = SnapshotFolder(
    "teams-players",
    endpoint=4,
    schema=RecordSchema(
        schemas.ROSTER_MEMBER, required=["account_id"], max_lengths={"name": 255}
    ),
    key=["team_id", "account_id"],
    ids=TEAM_IDS,
    id_column="team_id",
    reveals=ACCOUNT_IDS,
)
ACCOUNTS = SnapshotFolder(
    "players",
    endpoint=5,
    schema=RecordSchema(schemas.ACCOUNT, required=["account_id"], strict=True),
    key=["account_id"],
    ids=ACCOUNT_IDS,
    reshape=_flatten_account,
    empty_text_is_null=True,
)
LEAGUE_MATCHES = SnapshotFolder(
    "league-matches",
    endpoint=6,
    schema=RecordSchema(
        schemas.LEAGUE_MATCH,
        required=[
            "match_id",
            "leagueid",
            "radiant_team_id",
            "dire_team_id",
            "series_id",
        ],
        strict=True,
    ),
    key=["match_id"],
    ids=LEAGUE_IDS,
    reveals=MATCH_IDS,
    empty_text_is_null=True,
)
MATCHES = SnapshotFolder(
    "matches",
    endpoint=7,
    schema=RecordSchema(schemas.MATCH_DETAIL),
    key=["match_id"],
    ids=MATCH_IDS,
    empty_text_is_null=True,
)

FOLDERS = (LEAGUES, HEROES, LEAGUE_TEAMS, ROSTERS, ACCOUNTS, LEAGUE_MATCHES, MATCHES)
FOLDERS_WITH_IDS = tuple(folder for folder in FOLDERS if folder.ids)
