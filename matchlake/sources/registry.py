"""The id registry, which tracks known leagues, teams, accounts and matches and which are active.

Loads register the ids they discover, and extracts fetch the active ones. This module never changes
``is_active`` for an existing id; that is left to the warehouse operators.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from matchlake.folders import SOURCE, SnapshotFolder, IdKind
from matchlake.operators.merge import build_upsert_rows
from matchlake.operators.unions import union_all
from matchlake.sources.warehouse import Change, Merge, Warehouse

REGISTRY_KEY = ["source", "object", "id_column_name", "id_column_value"]


def active_ids(registry: DataFrame, folders: Sequence[SnapshotFolder]) -> DataFrame:
    """Return the distinct active (folder, entity_id) pairs for the given folders."""
    return get_active_entries(registry, folders).distinct()


def get_active_entries(
    registry: DataFrame, folders: Sequence[SnapshotFolder]
) -> DataFrame:
    """Like ``active_ids``, but without deduplicating ids that are registered more than once."""

    def folder_name_if_matched(folder: SnapshotFolder) -> Column:
        matches_folder = col("object") == folder.ids.object
        if not folder.any_source:
            matches_folder &= col("source") == SOURCE
        return when(matches_folder, folder.name)

    object_types = [folder.ids.object for folder in folders]
    return (
        registry.filter(col("is_active") & col("object").isin(object_types))
        .select(
            explode(array(*map(folder_name_if_matched, folders))).alias("folder"),
            col("id_column_value").alias("entity_id"),
        )
        .filter("folder IS NOT NULL")
    )


def extract_registry_keys(df: DataFrame, kind: IdKind) -> DataFrame:
    """Return the registry key of every non-null id of ``kind`` in ``df``, including duplicates."""
    return df.filter(col(kind.column).isNotNull()).select(
        lit(SOURCE).alias("source"),
        lit(kind.object).alias("object"),
        lit(kind.column).alias("id_column_name"),
        col(kind.column).alias("id_column_value"),
    )


def build_registry_upsert(
    warehouse: Warehouse, dfs_by_kind: Mapping[IdKind, DataFrame]
) -> dict[str, Change]:
    """Build an upsert that inserts new ids as active and updates only ``modified`` on the rest."""
    keys = union_all(
        extract_registry_keys(df, kind) for kind, df in dfs_by_kind.items()
    )
    existing = warehouse.read_or_empty("id_registry").filter(
        (col("source") == SOURCE)
        & col("object").isin([kind.object for kind in dfs_by_kind])
    )
    updates = keys.distinct().withColumn("modified", warehouse.now)
    upsert_rows = build_upsert_rows(
        existing, updates, REGISTRY_KEY, on_insert={"is_active": lit(True)}
    )
    return {"id_registry": Merge(upsert_rows, REGISTRY_KEY, scope=keys)}


def register_stored_ids(
    warehouse: Warehouse, step: str, kinds: Sequence[IdKind]
) -> None:
    """Register all ids in the tables of the given kinds."""
    dfs_by_kind = {kind: warehouse.read(kind.table) for kind in kinds}
    warehouse.commit(step, build_registry_upsert(warehouse, dfs_by_kind))
