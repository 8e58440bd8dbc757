"""Data quality checks for warehouse tables, to run before loading them or building fact tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    size,
    struct,
    transform,
    zip_with,
)

from matchlake.errors import MissingTable
from matchlake.functions.canonical_json import canonical_json
from matchlake.functions.json_values import parse_value
from matchlake.operators.constraints import count_constraint_violations
from matchlake.operators.merge import anti_join
from matchlake.operators.unions import union_with_label, union_all
from matchlake.plans.batches import open_current_batch
from matchlake.plans.facts import SERIES_FACT_KEY
from matchlake.plans.loads import TABLE_LOADS, TableLoad
from matchlake.schemas import scalar_fields
from matchlake.session import run_in_parallel, materialize
from matchlake.sources.registry import REGISTRY_KEY
from matchlake.sources.warehouse import Warehouse

# Constraints per table, as keyword arguments for ``count_constraint_violations``.
_CONSTRAINTS = {
    "id_registry": {"unique": [REGISTRY_KEY]},
    "league_stag": {"unique": [["leagueid"]]},
    "league_team_stag": {"unique": [["team_id"]]},
    "player_stag": {
        "unique": [["team_id", "account_id"]],
        "required": ["team_id", "account_id"],
        "max_lengths": {"name": 255},
    },
    "people_stag": {"unique": [["account_id"]]},
    "match_league_stag": {
        "unique": [["match_id"], ["match_league_sk"]],
        "required": [
            "match_league_sk",
            "match_id",
            "leagueid",
            "radiant_team_id",
            "dire_team_id",
            "series_id",
        ],
    },
    "match_details_stag": {
        "unique": [["match_id"], ["match_details_sk"]],
        "required": ["match_details_sk"],
    },
    "hero_stag": {
        "max_lengths": {
            "name": 255,
            "localized_name": 255,
            "primary_attr": 10,
            "attack_type": 10,
        },
    },
    "hero_role_stag": {
        "unique": [["sk"]],
        "required": ["sk"],
        "max_lengths": {"role": 20},
    },
    "play_fact": {"unique": [["account_id", "match_id"]]},
    "series_fact": {"unique": [SERIES_FACT_KEY]},
}

# Relation name -> (child table, foreign key columns, parent table).
_FOREIGN_KEYS = {
    "match_league": ("match_league_stag", ["leagueid"], "league_stag"),
    "match_team": (
        "match_league_stag",
        ["radiant_team_id", "dire_team_id"],
        "league_team_stag",
    ),
    "detail_match": ("match_details_stag", ["match_id"], "match_league_stag"),
    "play_match": ("match_stage", ["match_id"], "match_league_stag"),
    "play_account": ("match_stage", ["account_id"], "people_stag"),
    "roster_team": ("player_stag", ["team_id"], "league_team_stag"),
    "roster_account": ("player_stag", ["account_id"], "people_stag"),
}
_PARENT_KEYS = {
    "league_stag": "leagueid",
    "league_team_stag": "team_id",
    "match_league_stag": "match_id",
    "people_stag": "account_id",
}

# Fields that should be consistent between the league match list and the match details.
_SHARED_MATCH_FIELDS = [
    "leagueid",
    "series_id",
    "series_type",
    "start_time",
    "duration",
    "radiant_win",
    "radiant_team_id",
    "dire_team_id",
    "radiant_score",
    "dire_score",
]


def check_constraints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows in each table that violate a uniqueness, length or NOT NULL constraint.

    Checks every table that exists, plus any ``unchecked_<table>``, where external tools may
    deliver rows that should satisfy the same constraints.
    """
    warehouse = Warehouse(spark, input_dir)
    reports = {
        name: count_constraint_violations(warehouse.read(name), **constraints)
        for table, constraints in _CONSTRAINTS.items()
        for name in (table, f"unchecked_{table}")
        if warehouse.has(name)
    }
    if not reports:
        raise MissingTable(f"No table with constraints in {input_dir}")
    return union_with_label(reports, "table_name")


def _json_equals(one: Column, other: Column) -> Column:
    canonical = transform(
        array(one, other), lambda text: canonical_json(parse_value(text))
    )
    return one.eqNullSafe(other) | (size(array_distinct(canonical)) == 1)


def _get_pending_changes(warehouse: Warehouse, load: TableLoad) -> DataFrame:
    folder = load.folder
    scalar_cols = scalar_fields(load.folder.schema.fields)
    nested_cols = [name for name in folder.schema.fields if name not in scalar_cols]
    content = struct(
        struct(*scalar_cols).alias("scalars"), array(*nested_cols).alias("nested")
    )
    is_unchanged = col("old.scalars") == col("new.scalars")
    if nested_cols:
        is_unchanged &= ~array_contains(
            zip_with("old.nested", "new.nested", _json_equals), False
        )
    target_df = warehouse.read_or_empty(load.table).select(
        *folder.key, content.alias("old")
    )
    with open_current_batch(warehouse, folder) as batch:
        source_df = load.incoming_rows(warehouse, batch).select(
            *folder.key, content.alias("new")
        )
        diff_df = source_df.join(target_df, list(folder.key), "left").select(
            is_unchanged.alias("is_same")
        )
        return materialize(
            diff_df.selectExpr(
                f"'{load.table}' AS table_name",
                "count_if(is_same IS NULL) AS inserted",
                "count_if(NOT is_same) AS changed",
                "count_if(is_same) AS unchanged",
            )
        )


def preview_loads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run each load and count the rows it would insert, update or leave unchanged.

    Each load is evaluated against the current registry. Nested fields are compared as JSON values.
    """
    warehouse = Warehouse(spark, input_dir)
    previews = [partial(_get_pending_changes, warehouse, load) for load in TABLE_LOADS]
    return union_all(run_in_parallel(spark, previews))


def orphan_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find foreign key values that are missing from their parent table, with reference counts."""
    warehouse = Warehouse(spark, input_dir)
    references_df = union_with_label(
        {
            relation: warehouse.read(table).select(
                lit(parent).alias("parent"), explode(array(*columns)).alias("id")
            )
            for relation, (table, columns, parent) in _FOREIGN_KEYS.items()
        },
        "relation",
    )
    parent_keys_df = union_with_label(
        {
            table: warehouse.read(table).selectExpr(f"{key} AS id")
            for table, key in _PARENT_KEYS.items()
        },
        "parent",
    )
    counts_df = (
        references_df.filter("id IS NOT NULL")
        .groupBy("relation", "parent", "id")
        .count()
    )
    return anti_join(counts_df, parent_keys_df, ["parent", "id"]).selectExpr(
        "relation", "id AS missing_id", "count AS mentions"
    )


def reconcile_match_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report field mismatches between match lists and match details, using null-safe comparison."""
    warehouse = Warehouse(spark, input_dir)
    league_matches_df = warehouse.read("match_league_stag").alias("listed")
    details_df = warehouse.read("match_details_stag").alias("detailed")
    stack_args = ", ".join(
        f"'{name}', string(listed.{name}), string(detailed.{name})"
        for name in _SHARED_MATCH_FIELDS
    )
    return (
        league_matches_df.join(details_df, "match_id")
        .selectExpr(
            "match_id",
            f"stack({len(_SHARED_MATCH_FIELDS)}, {stack_args}) AS (field, league_value, detail_value)",
        )
        .filter("league_value IS DISTINCT FROM detail_value")
    )


def match_lineup_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find matches without five players per side, or with duplicate heroes or inconsistent results.

    Exact duplicate player rows count once. Matches with no player rows are also reported.
    """
    warehouse = Warehouse(spark, input_dir)
    plays_df = warehouse.read("match_stage").filter("match_id IS NOT NULL").distinct()
    hero_counts_df = plays_df.groupBy("match_id", "hero_id").agg(
        expr("count_if(isradiant) AS radiant_plays"),
        expr("count_if(NOT isradiant) AS dire_plays"),
        expr("count_if(isradiant IS NULL) AS sideless_plays"),
        expr("bigint(count(hero_id) > 1) AS repeated_heroes"),
        expr("count_if(win = int(isradiant)) AS say_radiant_won"),
        expr("count_if(win = int(NOT isradiant)) AS say_dire_won"),
    )
    count_cols = hero_counts_df.columns[2:]
    match_counts_df = hero_counts_df.groupBy("match_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return (
        warehouse.read("match_league_stag")
        .join(match_counts_df, "match_id", "left")
        .selectExpr(
            "match_id",
            "radiant_plays",
            "dire_plays",
            "sideless_plays",
            "repeated_heroes",
            """CASE radiant_win WHEN true THEN say_dire_won WHEN false THEN say_radiant_won END
               AS wrong_results""",
        )
        .fillna(0)
        .filter("""radiant_plays <> 5 OR dire_plays <> 5
                  OR sideless_plays > 0 OR repeated_heroes > 0 OR wrong_results > 0""")
    )
