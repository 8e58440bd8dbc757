"""Maintenance jobs for the whole snapshot store. None of them modifies a snapshot's contents."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    sha2,
    when,
)

from matchlake.folders import FOLDERS, SnapshotFolder
from matchlake.functions.records import summarize_violations
from matchlake.functions.times import timestamp
from matchlake.operators.merge import semi_join, anti_join
from matchlake.operators.ordered import collapse_runs
from matchlake.plans.batches import FILE_COLUMNS
from matchlake.session import materialize, staged
from matchlake.sources import payloads, snapshots
from matchlake.sources.snapshots import SNAPSHOT_TABLE
from matchlake.sources.warehouse import DEFAULT_RUN_TIME, Merge, Replace, Warehouse

_DAILY_BATCH_KEY = ["folder", "landed_date"]


def quarantine_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every snapshot against its schema and list violations by file, record and field.

    Invalid files are copied unchanged to ``quarantine``, and the violations are written to
    ``snapshot_faults``. A file with no violations would load successfully.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    invalid_df = payloads.validate_files(
        snapshots.read_all_snapshots(warehouse)
    ).filter(~payloads.is_valid_file())
    with staged(
        invalid_df.select("path", "landed_at", "payload", "faults")
    ) as files_df:
        reason = summarize_violations(col("faults")).alias("reason")
        warehouse.commit(
            "quarantine_snapshots",
            {
                "quarantine": Replace(
                    files_df.select("path", "landed_at", "payload", reason)
                ),
                "snapshot_faults": Replace(files_df.select("path", inline("faults"))),
            },
        )
    return warehouse.read("snapshot_faults")


def get_history_table_name(folder: SnapshotFolder) -> str:
    return f"{folder.name.replace('-', '_')}_history"


def _with_landed_date(files: DataFrame) -> DataFrame:
    return files.withColumn("landed_date", col("landed_at").cast("date"))


def _validate_daily_batches(warehouse: Warehouse) -> DataFrame:
    """Validate the daily batches that are new or have gained files since their last validation."""
    files_df = _with_landed_date(snapshots.read_all_snapshots(warehouse))
    if warehouse.has("daily_loads"):
        counts_df = files_df.groupBy(*_DAILY_BATCH_KEY).agg(count("*").alias("files"))
        pending_df = anti_join(
            counts_df, warehouse.read("daily_loads"), [*_DAILY_BATCH_KEY, "files"]
        )
        files_df = semi_join(files_df, pending_df, _DAILY_BATCH_KEY)
    return (
        payloads.validate_files(files_df)
        .groupBy(*_DAILY_BATCH_KEY)
        .agg(
            count("*").alias("files"),
            count_if(~payloads.is_valid_file()).alias("unsound_files"),
            F.sum(array_size("records")).alias("records"),
        )
        .selectExpr(
            "* EXCEPT (records)",
            "unsound_files = 0 AS committed",
            "if(unsound_files = 0, records, 0) AS records_loaded",
        )
    )


def checked_daily_loads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically append each daily batch of snapshots to its folder's history table.

    An invalid file rolls back its entire batch without affecting others. Batch statuses are stored
    in ``daily_loads``, which is returned. A rerun processes only new batches or those with new files.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    with staged(_validate_daily_batches(warehouse)) as batch_status_df:
        changes = {"daily_loads": Merge(batch_status_df, _DAILY_BATCH_KEY)}
        for folder in FOLDERS:
            batches_df = batch_status_df.filter(col("folder") == folder.name)
            files_df = _with_landed_date(
                snapshots.read_all_snapshots(warehouse, [folder])
            )
            accepted_df = semi_join(
                files_df, batches_df.filter("committed"), ["landed_date"]
            )
            records_df = payloads.explode_valid_records(
                accepted_df, folder, ["landed_date", *FILE_COLUMNS]
            )
            changes[get_history_table_name(folder)] = Merge(
                records_df, ["landed_date"], scope=batches_df
            )
        warehouse.commit("checked_daily_loads", changes)
    return warehouse.read("daily_loads")


def compact_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the store into ``compacted_snapshots``, deduplicating consecutive identical files.

    Files are compared by SHA-256 digest, so only the retained payloads are moved. The table is
    partitioned by folder. Returns its rows without their payloads.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    snapshots_df = warehouse.read(SNAPSHOT_TABLE)
    digests_df = snapshots.well_named(snapshots_df).select(
        "folder", "entity_id", "file_time", "path", sha2("payload", 256).alias("digest")
    )
    deduped_df = collapse_runs(
        materialize(digests_df),
        ["folder", "entity_id"],
        ["file_time"],
        lambda previous, current: previous["digest"] == current["digest"],
    ).selectExpr(
        "first.path",
        "folder",
        "entity_id",
        "first.file_time AS first_time",
        "last.file_time AS last_time",
        "length AS copies",
    )
    payloads_df = snapshots_df.selectExpr(
        "path", "bigint(octet_length(payload)) AS payload_bytes", "payload"
    )
    compacted_df = warehouse.save(
        "compacted_snapshots", deduped_df.join(payloads_df, "path"), ["folder"]
    )
    return compacted_df.select(*deduped_df.columns, "payload_bytes")


def expire_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    retention_days: int = 90,
) -> DataFrame:
    """Rewrite the snapshot store, dropping superseded files older than ``retention_days``.

    Returns every file with 'expired' or the first retention reason that applies: 'stray' (invalid
    path), 'current' (read by the next load), 'newest' (latest for its ID), 'last_sound' (latest
    valid file for its ID) or 'recent'. Loads are therefore unaffected, and every ID retains a
    fallback file. The input files are not modified.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    snapshots_df = warehouse.read(SNAPSHOT_TABLE)
    payload_bytes = expr("bigint(octet_length(payload)) AS payload_bytes")
    files_df = materialize(
        payloads.validate_files(snapshots.read_all_snapshots(warehouse)).select(
            "path",
            "folder",
            "entity_id",
            "file_time",
            payload_bytes,
            payloads.is_valid_file().alias("is_sound"),
        )
    )
    current_df = snapshots.get_current_paths(
        files_df, warehouse.read_or_empty("id_registry"), FOLDERS
    )
    # Within a folder and ID, paths sort by file time, so max(path) is the latest file.
    fallbacks_df = (
        files_df.groupBy("folder", "entity_id")
        .agg(
            F.max("path").alias("newest"),
            expr("max(path) FILTER (WHERE is_sound) AS sound"),
        )
        .selectExpr("stack(2, newest, 'newest', nullif(sound, newest), 'last_sound')")
        .toDF("path", "role")
        .dropna()
    )
    is_recent = col("file_time") >= timestamp(run_time - timedelta(days=retention_days))
    status = coalesce(
        "if_current", "role", when(is_recent, "recent").otherwise("expired")
    )
    invalid_paths_df = snapshots.with_path_columns(snapshots_df).filter(
        ~snapshots.has_valid_path()
    )
    retention_status_df = materialize(
        files_df.join(
            current_df.withColumn("if_current", lit("current")), "path", "left"
        )
        .join(fallbacks_df, "path", "left")
        .select("path", status.alias("verdict"), "payload_bytes")
        .union(invalid_paths_df.select("path", lit("stray"), payload_bytes))
    )
    retained_paths_df = retention_status_df.filter("verdict != 'expired'")
    retained_df = snapshots.filter_by_paths(
        snapshots_df, retained_paths_df, retained_paths_df.count()
    )
    warehouse.commit("expire_snapshots", {SNAPSHOT_TABLE: Replace(retained_df)})
    return retention_status_df
