"""Child tables built by exploding the nested arrays of a match document.

Child rows have no natural key, so reloading a match replaces all of its existing rows, even if it
now has fewer rows or none.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from matchlake import schemas
from matchlake.folders import MATCHES
from matchlake.functions.json_values import parse_object_array, opening_character
from matchlake.functions.records import RecordSchema
from matchlake.operators.unions import union_with_label
from matchlake.plans.batches import open_current_batch
from matchlake.sources.warehouse import DEFAULT_RUN_TIME, Merge, Warehouse

SPLIT_STEP = "load_match_children"
RESTAGE_STEP = "refresh_match_stage"

EVENT_ARRAYS = {
    "chat": schemas.CHAT_LINE,
    "draft_timings": schemas.DRAFT_TIMING,
    "objectives": schemas.OBJECTIVE,
    "picks_bans": schemas.PICK_OR_BAN,
}
CHILD_ARRAYS = {**EVENT_ARRAYS, "players": schemas.MATCH_PLAYER}

# Source field to column name overrides, mostly to avoid SQL reserved words.
_COLUMN_NAMES = {
    "time": "event_time",
    "type": "event_type",
    "key": "message",
    "order": "draft_order",
    "pick": "is_pick",
    "isRadiant": "isradiant",
}

# Read only the match ID and the five child arrays; ignore all other document fields.
_MATCH_DOCUMENTS = replace(
    MATCHES,
    schema=RecordSchema(
        {"match_id": "bigint"},
        required=["match_id"],
        children={
            array: {**fields, "match_id": "bigint"}
            for array, fields in CHILD_ARRAYS.items()
        },
    ),
)


def child_table(array: str) -> str:
    return f"match_{array}_stag"


def _explode_child_rows(matches: DataFrame, array: str) -> DataFrame:
    exploded_df = matches.selectExpr(
        "match_id AS parent_match_id", f"posexplode({array}) AS (position, element)"
    )
    columns = [
        f"element.`{f}` AS {_COLUMN_NAMES.get(f, f)}" for f in CHILD_ARRAYS[array]
    ]
    if array in EVENT_ARRAYS:
        columns.insert(0, "coalesce(element.match_id, parent_match_id) AS match_id")
    return exploded_df.selectExpr("parent_match_id", "position", *columns)


def split_matches(warehouse: Warehouse, all_or_nothing: bool = False) -> None:
    """Load all five child tables from the current match documents in a single commit."""
    with open_current_batch(warehouse, _MATCH_DOCUMENTS) as batch:
        if all_or_nothing:
            batch.require_clean()
        matches_df = batch.last_records()
        match_ids_df = batch.records().selectExpr("match_id AS parent_match_id")
        child_merges = {
            child_table(array): Merge(
                _explode_child_rows(matches_df, array),
                ["parent_match_id"],
                match_ids_df,
            )
            for array in CHILD_ARRAYS
        }
        warehouse.commit(
            SPLIT_STEP, {**child_merges, **batch.log_entries(warehouse, SPLIT_STEP)}
        )


def restage_players(warehouse: Warehouse) -> None:
    """Replace the ``match_stage`` rows of every match whose stored document has a players array."""
    match_cols = ["match_id", "radiant_team_id", "dire_team_id"]
    fields = {
        name: dtype
        for name, dtype in schemas.MATCH_PLAYER.items()
        if name not in match_cols
    }
    details_df = warehouse.read("match_details_stag").filter(
        col("match_id").isNotNull() & (opening_character(col("players")) == "[")
    )
    players_df = (
        details_df.select(
            *match_cols, explode(parse_object_array(col("players"), fields)).alias("p")
        )
        .filter("p IS NOT NULL")
        .selectExpr(*match_cols, *(f"p.{name} AS {name.lower()}" for name in fields))
    )
    warehouse.commit(
        RESTAGE_STEP, {"match_stage": Merge(players_df, ["match_id"], scope=details_df)}
    )


def load_match_children(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Load the child tables from the current match documents.

    Returns the union of the chat, draft timing, objective and pick/ban tables, with the source
    array name in ``child``. An element without a ``match_id`` inherits the parent document's.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    split_matches(warehouse, all_or_nothing)
    events_df = union_with_label(
        {array: warehouse.read(child_table(array)) for array in EVENT_ARRAYS}, "child"
    )
    return events_df.select(
        "child",
        "parent_match_id",
        "position",
        "match_id",
        "event_time",
        "event_type",
        "message",
        "slot",
        "draft_order",
        "is_pick",
        "hero_id",
        "team",
        "total_time_taken",
    )


def load_match_players(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Load the child tables from the current match documents and return the players table."""
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    split_matches(warehouse, all_or_nothing)
    return warehouse.read(child_table("players"))


def refresh_match_stage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the player rows of ``match_stage`` from the stored match documents.

    The match ID and both team IDs come from the parent row. Matches without a stored players
    array keep their existing rows.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    restage_players(warehouse)
    return warehouse.read("match_stage")
