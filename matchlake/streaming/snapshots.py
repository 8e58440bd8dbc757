"""Streams over landing snapshot files. Their results do not depend on the order of arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from matchlake.folders import FOLDERS, MATCHES, SOURCE
from matchlake.operators.merge import anti_join
from matchlake.operators.ranking import latest_per_key
from matchlake.plans.batches import checked_batch
from matchlake.sources.payloads import extract_discovered_ids
from matchlake.sources.snapshots import (
    RECORD_ORDER,
    SNAPSHOT_TABLE,
    filter_by_folders,
    well_named,
)
from matchlake.sources.warehouse import Append, Merge, Warehouse
from matchlake.streaming.outputs import MicroBatch, Output, create_append_sink
from matchlake.streaming.replay import DEFAULT_DELIVERIES, replay

_DISCOVERY_FOLDERS = [folder for folder in FOLDERS if folder.reveals]


def track_latest_snapshots(warehouse: Warehouse, files: DataFrame) -> list[Output]:
    """Maintain the latest file per folder and entity ID in ``latest_snapshots``."""
    merge_key = ["folder", "entity_id"]
    latest_snapshots = (
        well_named(files)
        .groupBy(*merge_key)
        .agg(
            F.max("path").alias("path"),
            F.max("file_time").alias("file_time"),
            count("*").alias("versions"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )

    def upsert(batch: MicroBatch) -> None:
        batch.commit({"latest_snapshots": Merge(batch.rows, merge_key, null_safe=True)})

    return [Output("latest_snapshots", latest_snapshots, upsert, mode="update")]


def _filter_newer_than_stored(records: DataFrame, target_df: DataFrame) -> DataFrame:
    version = struct(*RECORD_ORDER)
    return (
        records.join(
            target_df.select("match_id", version.alias("stored")), "match_id", "left"
        )
        .filter(col("stored").isNull() | (version > col("stored")))
        .drop("stored")
    )


def upsert_matches(warehouse: Warehouse, files: DataFrame) -> list[Output]:
    """Upsert incoming match documents into ``live_match_details``, skipping stale versions.

    Invalid files are written to ``live_rejected_files``, and records with a null match ID to
    ``live_rejected_records``.
    """
    table = "live_match_details"

    def upsert(batch: MicroBatch) -> None:
        with checked_batch(batch.rows, MATCHES) as documents:
            records = documents.records()
            valid_records = records.filter("match_id IS NOT NULL")
            latest_records = latest_per_key(valid_records, ["match_id"], RECORD_ORDER)
            if not batch.is_first:
                latest_records = _filter_newer_than_stored(
                    latest_records, warehouse.read(table)
                )
            reason = lit("required match_id")
            rejected_records = records.filter("match_id IS NULL").withColumn(
                "reason", reason
            )
            batch.commit(
                {
                    table: Merge(latest_records, ["match_id"]),
                    "live_rejected_files": Append(documents.rejected()),
                    "live_rejected_records": Append(rejected_records),
                }
            )

    return [Output(table, well_named(files, [MATCHES]), upsert)]


def discover_ids(warehouse: Warehouse, files: DataFrame) -> list[Output]:
    """Append distinct unregistered IDs found in valid snapshots to ``fetch_queue``."""
    join_key = ["object", "id_column_name", "id_column_value"]
    registered_ids = warehouse.read_or_empty("id_registry").filter(
        col("source") == SOURCE
    )
    discovered_ids = extract_discovered_ids(
        well_named(files, _DISCOVERY_FOLDERS), _DISCOVERY_FOLDERS
    ).select(*join_key)
    return [
        create_append_sink(
            "fetch_queue",
            anti_join(discovered_ids, registered_ids, join_key).dropDuplicates(),
        )
    ]


def stream_latest_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay the snapshot store and track the latest snapshot and version count per ID."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    file_metadata = warehouse.read(SNAPSHOT_TABLE).drop("payload")
    replay(
        warehouse, track_latest_snapshots, {SNAPSHOT_TABLE: file_metadata}, deliveries
    )
    return warehouse.read("latest_snapshots")


def stream_match_upserts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay the match documents into a new detail table, and return its main columns."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    documents = filter_by_folders(warehouse.read(SNAPSHOT_TABLE), [MATCHES])
    replay(warehouse, upsert_matches, {SNAPSHOT_TABLE: documents}, deliveries)
    return warehouse.read("live_match_details").selectExpr(
        "match_id",
        "file_time",
        "leagueid",
        "start_time",
        "duration",
        "radiant_win",
        "positive_votes",
        "negative_votes",
        "json_array_length(players) AS player_count",
    )


def stream_id_discovery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay the snapshot store and enqueue unregistered league, team, account and match IDs."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    files = filter_by_folders(warehouse.read(SNAPSHOT_TABLE), _DISCOVERY_FOLDERS)
    replay(warehouse, discover_ids, {SNAPSHOT_TABLE: files}, deliveries)
    return warehouse.read("fetch_queue")
