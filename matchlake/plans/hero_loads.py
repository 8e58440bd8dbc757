"""Full refresh of the hero table and its role bridge table together from the latest hero list."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchlake import schemas
from matchlake.folders import HEROES
from matchlake.operators.ordered import with_sequence
from matchlake.plans.batches import open_current_batch
from matchlake.sources.warehouse import DEFAULT_RUN_TIME, Replace, Warehouse

STEP = "load_heroes"


def replace_heroes(warehouse: Warehouse) -> bool:
    """Overwrite both tables if the hero list is valid. Returns whether they were overwritten."""
    with open_current_batch(warehouse, HEROES) as batch:
        batch.require_a_file()
        changes = batch.log_entries(warehouse, STEP)
        is_valid = batch.rejected().isEmpty()
        if is_valid:
            heroes = batch.records()
            roles = heroes.selectExpr(
                "position", "id", "posexplode(roles) AS (nth, role)"
            )
            numbered_roles = with_sequence(roles, ["position", "nth"], "row")
            changes["hero_stag"] = Replace(heroes.select(*schemas.TABLES["hero_stag"]))
            changes["hero_role_stag"] = Replace(
                numbered_roles.selectExpr("row + 1 AS sk", "id", "role")
            )
        warehouse.commit(STEP, changes)
    return is_valid


def _load_hero_table(warehouse: Warehouse, table: str) -> DataFrame:
    return (
        warehouse.read(table) if replace_heroes(warehouse) else warehouse.empty(table)
    )


def load_heroes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Overwrite heroes and their roles. Returns the loaded heroes, empty if the list is invalid."""
    return _load_hero_table(
        Warehouse(spark, input_dir, output_dir, run_time), "hero_stag"
    )


def load_hero_roles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Overwrite heroes and their roles. Returns the roles, numbered in source order."""
    return _load_hero_table(
        Warehouse(spark, input_dir, output_dir, run_time), "hero_role_stag"
    )
