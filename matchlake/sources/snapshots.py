"""The snapshot table: the full history of landed service responses, with one row per file.

Files are selected by path alone, so only the selected payloads are shuffled or parsed. Each folder
is stored in its own section of the table, which reads of other folders skip.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, struct, when

from matchlake.folders import FOLDERS, SnapshotFolder
from matchlake.functions.snapshot_names import (
    is_snapshot_path,
    path_entity_id,
    path_folder,
    path_time,
)
from matchlake.operators.joins import bloom_filter_by_keys
from matchlake.operators.merge import semi_join
from matchlake.operators.unions import union_all
from matchlake.session import materialize
from matchlake.sources.registry import get_active_entries
from matchlake.sources.warehouse import Change, Merge, Warehouse

SNAPSHOT_TABLE = "bronze_files"

# Deduplication order: among records with the same key, the one that sorts last is kept.
RECORD_ORDER = ["file_time", "path", "position"]

# Spark's input split size, once there is enough data to occupy every core.
_SPLIT_BYTES = 128 << 20
# This many paths take about 100 MB as a broadcast table.
_MAX_BROADCAST_PATHS = 500_000


def with_path_columns(files: DataFrame) -> DataFrame:
    """Add ``folder``, ``entity_id`` and ``file_time``, meaningful only if ``has_valid_path``."""
    path = col("path")
    return files.withColumns(
        {
            "folder": path_folder(path),
            "entity_id": path_entity_id(path),
            "file_time": path_time(path),
        }
    )


def has_valid_path(folders: Sequence[SnapshotFolder] = FOLDERS) -> Column:
    """Return whether a path is in ``folders``, with a valid timestamp and an id iff required."""
    folder = col("folder")
    is_expected_folder = when(
        isnull("entity_id"), folder.isin([f.name for f in folders if not f.ids])
    ).otherwise(folder.isin([f.name for f in folders if f.ids]))
    return is_snapshot_path(col("path")) & isnotnull("file_time") & is_expected_folder


def filter_by_folders(files: DataFrame, folders: Sequence[SnapshotFolder]) -> DataFrame:
    """Filter to ``folders`` by path prefix. The predicate is pushed down to the Parquet scan."""
    predicates = (col("path").startswith(f"{folder.name}/") for folder in folders)
    return files.filter(reduce(operator.or_, predicates))


def well_named(
    files: DataFrame, folders: Sequence[SnapshotFolder] = FOLDERS
) -> DataFrame:
    """Return the files in ``folders`` with valid snapshot paths, adding the parsed path columns."""
    return with_path_columns(filter_by_folders(files, folders)).filter(
        has_valid_path(folders)
    )


def get_current_paths(
    listing: DataFrame,
    registry: DataFrame,
    folders: Sequence[SnapshotFolder],
    all_if_none_active: bool = True,
) -> DataFrame:
    """Select the paths for the next load from a ``well_named`` listing.

    Returns the latest file for each active id, regardless of content, and the latest file of each
    folder without ids. With ``all_if_none_active``, a folder whose ids include no active one is
    left unfiltered, which lets a warehouse with an empty registry backfill its full history.
    """
    latest_paths, unfiltered_folders = _get_latest_paths(
        listing, registry, folders, all_if_none_active
    )
    return (
        latest_paths.union(
            filter_by_folders(listing, unfiltered_folders).select("path")
        )
        if unfiltered_folders
        else latest_paths
    )


def _get_latest_paths(
    listing: DataFrame,
    registry: DataFrame,
    folders: Sequence[SnapshotFolder],
    all_if_none_active: bool,
    *passthrough_cols: str,
) -> tuple[DataFrame, list[SnapshotFolder]]:
    """Return the latest eligible paths with ``passthrough_cols``, and folders to load in full."""
    id_folders = [folder for folder in folders if folder.ids]
    list_folders = [folder for folder in folders if not folder.ids]
    candidate_dfs = [filter_by_folders(listing, list_folders)] if list_folders else []
    unfiltered_folders = []
    if id_folders:
        active_entries = get_active_entries(registry, id_folders)
        active_keys = active_entries.selectExpr(
            "folder", "string(entity_id) AS entity_id"
        )
        candidate_dfs.append(semi_join(listing, active_keys, ["folder", "entity_id"]))
        if all_if_none_active:
            folder_names = (
                active_entries.select("folder").distinct()
                if len(id_folders) > 1
                else active_entries
            )
            active_folders = {row.folder for row in folder_names.take(len(id_folders))}
            unfiltered_folders = [
                folder for folder in id_folders if folder.name not in active_folders
            ]

    # Within one folder and id, paths sort by their file time.
    grouped = union_all(candidate_dfs).groupBy("folder", "entity_id")
    latest_paths = grouped.agg(F.max(struct("path", *passthrough_cols)).alias("newest"))
    return latest_paths.select("newest.*"), unfiltered_folders


def filter_by_paths(files: DataFrame, paths: DataFrame, max_paths: int) -> DataFrame:
    """Semi-join ``files`` to at most ``max_paths`` materialized ``paths``.

    To avoid shuffling unmatched payloads, a small set of paths is broadcast. For a larger set, a
    Bloom filter is broadcast instead and applied before the exact join.
    """
    if max_paths <= _MAX_BROADCAST_PATHS:
        return semi_join(files, broadcast(paths), ["path"])
    return semi_join(
        bloom_filter_by_keys(files, paths, "path", max_paths), paths, ["path"]
    )


def build_snapshot_upsert(files: DataFrame) -> dict[str, Change]:
    """Build an upsert of (path, landed_at, payload) rows, keyed on path."""
    folder = path_folder(col("path"))
    section = when(folder.isin([f.name for f in FOLDERS]), folder).otherwise("strays")
    return {SNAPSHOT_TABLE: Merge(files, ["path"], section=section)}


def read_stored_files(
    warehouse: Warehouse, folders: Sequence[SnapshotFolder] = FOLDERS
) -> DataFrame:
    """Read the ``well_named`` files of ``folders`` without repartitioning."""
    return well_named(
        warehouse.read(SNAPSHOT_TABLE, [folder.name for folder in folders]), folders
    )


def read_all_snapshots(
    warehouse: Warehouse, folders: Sequence[SnapshotFolder] = FOLDERS
) -> DataFrame:
    """Read the full snapshot history of ``folders``, including inactive ids."""
    return _repartition_for_parsing(
        warehouse, read_stored_files(warehouse, folders), folders
    )


def current_files(
    warehouse: Warehouse,
    folders: Sequence[SnapshotFolder] = FOLDERS,
    all_if_none_active: bool = True,
) -> DataFrame:
    """Read the snapshots of ``folders`` for the next load; see ``get_current_paths``.

    Payloads are read only from Parquet files that contain a selected snapshot. Since each fetch
    writes its own Parquet files, most of a long history is skipped.
    """
    listing = read_stored_files(warehouse, folders)
    registry = warehouse.read_or_empty("id_registry")
    with_data_file = listing.withColumn("holder", col("_metadata.file_path"))
    latest_paths, unfiltered_folders = _get_latest_paths(
        with_data_file, registry, folders, all_if_none_active, "holder"
    )
    latest_paths = materialize(latest_paths)
    counts_by_data_file = dict(latest_paths.groupBy("holder").count().collect())
    candidates = well_named(
        warehouse.read_files(SNAPSHOT_TABLE, counts_by_data_file), folders
    )
    files = filter_by_paths(candidates, latest_paths, sum(counts_by_data_file.values()))
    if unfiltered_folders:
        files = files.union(filter_by_folders(listing, unfiltered_folders))
    return _repartition_for_parsing(warehouse, files, folders)


def _repartition_for_parsing(
    warehouse: Warehouse, files: DataFrame, folders: Sequence[SnapshotFolder]
) -> DataFrame:
    """Repartition ``files`` if the folders have too few input splits to use every core.

    The files may all be in one split, and parsing a payload costs more than shuffling it.
    """
    parallelism = warehouse.spark.sparkContext.defaultParallelism
    if (
        warehouse.size(SNAPSHOT_TABLE, [folder.name for folder in folders])
        >= parallelism * _SPLIT_BYTES
    ):
        return files
    return files.repartition(parallelism, "path")
