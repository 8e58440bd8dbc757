"""Pre-load profiling and data quality reports for the snapshot store."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    inline,
    lit,
    map_filter,
    map_keys,
    map_values,
    posexplode,
    sha2,
    struct,
    transform,
    transform_values,
    unhex,
    when,
)

from matchlake.folders import FOLDERS, FOLDERS_WITH_IDS, MATCHES, SnapshotFolder
from matchlake.functions.binding import with_computed_column
from matchlake.functions.canonical_json import canonical_json
from matchlake.functions.json_values import is_nested, json_literal, json_type
from matchlake.functions.times import timestamp
from matchlake.operators.ordered import ordered_window
from matchlake.schemas import scalar_fields
from matchlake.sources import payloads, snapshots
from matchlake.sources.registry import active_ids
from matchlake.sources.snapshots import SNAPSHOT_TABLE
from matchlake.sources.warehouse import DEFAULT_RUN_TIME, Warehouse


def list_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all snapshots using only their paths, without reading payloads.

    ``recency`` is 1 for the latest file per folder and ID, and ``is_current`` flags the files that
    the next load will read. Files with invalid paths are included with ``well_named`` set to false.
    """
    warehouse = Warehouse(spark, input_dir)
    paths_df = snapshots.with_path_columns(
        warehouse.read(SNAPSHOT_TABLE).select("path")
    )
    valid_df = paths_df.filter(snapshots.has_valid_path())
    invalid_df = paths_df.filter(~snapshots.has_valid_path()).select("path")
    current_df = snapshots.get_current_paths(
        valid_df, warehouse.read_or_empty("id_registry"), FOLDERS
    )
    return (
        ordered_window(
            valid_df, ["folder", "entity_id"], [desc("file_time")], row_number="recency"
        )
        .join(current_df.withColumn("is_current", lit(True)), "path", "left")
        .unionByName(invalid_df, allowMissingColumns=True)
        .selectExpr(
            "path",
            "folder IS NOT NULL AS well_named",
            "folder",
            "entity_id",
            "file_time",
            "recency",
            "is_current IS NOT NULL AS is_current",
        )
    )


def field_census(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the top-level fields across all snapshots, by folder and JSON type.

    Each row has the record and file counts for a field and type, and its first and last seen times.
    """
    files_df = payloads.parse_payloads(
        snapshots.read_all_snapshots(Warehouse(spark, input_dir))
    )

    def get_typed_names(record: Column) -> Column:
        return map_values(
            transform_values(
                record, lambda name, value: concat_ws(":", json_type(value), name)
            )
        )

    # Deduplicate within each file's row so that a plain count can replace a distinct count.
    return (
        with_computed_column(
            files_df, "names", flatten(transform("records", get_typed_names))
        )
        .selectExpr(
            "folder",
            "file_time",
            "stack(2, false, names, true, array_distinct(names)) AS (once_per_file, names)",
        )
        .withColumn("name", explode("names"))
        .groupBy("folder", "name")
        .agg(
            expr("count_if(NOT once_per_file) AS records"),
            expr("count_if(once_per_file) AS files"),
            F.min("file_time").alias("first_seen"),
            F.max("file_time").alias("last_seen"),
        )
        .selectExpr(
            "folder",
            "split(name, ':', 2)[1] AS field",
            "split(name, ':', 2)[0] AS json_type",
            "records",
            "files",
            "first_seen",
            "last_seen",
        )
    )


def schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report fields that are in the current snapshots but not the expected schema, and vice versa.

    ``drift`` is 'unknown' or 'missing'. A field that is present but null is not missing.
    """
    files_df = payloads.parse_and_reshape(
        snapshots.current_files(Warehouse(spark, input_dir))
    )
    fields_by_folder = {folder.name: list(folder.schema.fields) for folder in FOLDERS}
    expected_fields = json_literal(fields_by_folder, "map<string,array<string>>")[
        col("folder")
    ]

    def label_fields(names: Column, drift_type: str) -> Column:
        return transform(
            names,
            lambda name: struct(name.alias("field"), lit(drift_type).alias("drift")),
        )

    def detect_drift(record: Column) -> Column:
        return concat(
            label_fields(array_except(map_keys(record), expected_fields), "unknown"),
            label_fields(array_except(expected_fields, map_keys(record)), "missing"),
        )

    drift_df = files_df.select(
        "folder", "path", inline(flatten(transform("records", detect_drift)))
    )
    return drift_df.groupBy("folder", "field", "drift").agg(
        count("*").alias("records"),
        count_distinct("path").alias("files"),
        F.min("path").alias("first_path"),
    )


def _keys_and_contents(folder: SnapshotFolder) -> Column:
    """Serialize the key and scalar fields of each record in the column named after ``folder``."""
    key_exprs = [
        "bigint(entity_id)" if name == folder.id_column else f"r.{name}"
        for name in folder.key
    ]
    scalar_exprs = [f"r.{name}" for name in scalar_fields(folder.schema.fields)]
    return expr(f"""transform(`{folder.name}`, r -> named_struct(
        'key_value', concat_ws(':', {", ".join(key_exprs)}),
        'content', to_json(struct({", ".join(scalar_exprs)}))
    ))""")


def batch_key_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate keys in each folder's next load.

    ``variants`` counts the distinct records per key, ignoring nested fields. With one variant the
    duplicates are harmless; with more, the load has to resolve the conflict.
    """
    keyed_folders = [folder for folder in FOLDERS if folder.key]
    files_df = payloads.filter_valid_files(
        snapshots.current_files(Warehouse(spark, input_dir), keyed_folders),
        keyed_folders,
    )
    typed_cols = {
        f.name: payloads.by_folder({f: payloads.typed_records(f)})
        for f in keyed_folders
    }
    return (
        files_df.withColumns(typed_cols)
        .select(
            "folder", "path", inline(coalesce(*map(_keys_and_contents, keyed_folders)))
        )
        .filter("key_value <> ''")
        .groupBy("folder", "key_value")
        .agg(
            count("*").alias("records"),
            count_distinct("path").alias("files"),
            count_distinct(unhex(sha2("content", 256))).alias("variants"),
        )
        .filter("records > 1")
    )


def canonical_nested_json(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every object or array field of the current match documents as canonical JSON.

    Equal values serialize identically, regardless of source indentation, key order or escaping.
    """
    files_df = payloads.parse_payloads(
        snapshots.current_files(Warehouse(spark, input_dir), [MATCHES])
    )
    nested_fields = transform(
        "records",
        lambda record: transform_values(
            map_filter(record, lambda _, value: is_nested(value)),
            lambda _, value: canonical_json(value),
        ),
    )
    return files_df.select(
        "path", posexplode(nested_fields).alias("position", "fields")
    ).select("path", "position", explode("fields").alias("field", "json_text"))


def load_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count total and selected files, bytes, records and fields for each folder's next load."""
    warehouse = Warehouse(spark, input_dir)
    totals_df = (
        snapshots.well_named(warehouse.read(SNAPSHOT_TABLE))
        .groupBy("folder")
        .agg(count("*").alias("files"), count_distinct("entity_id").alias("entities"))
    )
    files_df = payloads.parse_payloads(snapshots.current_files(warehouse)).selectExpr(
        "folder",
        "octet_length(payload) AS bytes",
        "array_size(records) AS records",
        "array_distinct(flatten(transform(records, record -> map_keys(record)))) AS names",
    )
    # An extra null-field row per file carries the file-level metrics, so each file is parsed once.
    fields_df = files_df.selectExpr(
        "*", "explode(array_append(nvl(names, array()), string(NULL))) AS field"
    )
    current_metrics_df = fields_df.groupBy("folder").agg(
        expr("count_if(field IS NULL) AS current_files"),
        expr("count_if(records IS NULL) AS unreadable_files"),
        expr("sum(bytes) FILTER (WHERE field IS NULL) AS payload_bytes"),
        expr("sum(records) FILTER (WHERE field IS NULL) AS records"),
        count_distinct("field").alias("fields"),
    )
    return totals_df.join(current_metrics_df, "folder", "left").fillna(0)


def fetch_backlog(
    spark: SparkSession,
    input_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    max_age_days: int = 30,
) -> DataFrame:
    """List the active IDs whose latest snapshot is 'missing', 'unreadable' or 'stale'."""
    warehouse = Warehouse(spark, input_dir)
    active_ids_df = active_ids(warehouse.read("id_registry"), FOLDERS_WITH_IDS)
    latest_df = payloads.parse_payloads(
        snapshots.current_files(warehouse, FOLDERS_WITH_IDS, all_if_none_active=False)
    )
    fetch_status_df = latest_df.selectExpr(
        "folder",
        "bigint(entity_id) AS entity_id",
        "file_time",
        "records IS NULL AS is_unreadable",
    )
    reason = (
        when(col("file_time").isNull(), "missing")
        .when(col("is_unreadable"), "unreadable")
        .when(
            col("file_time") < timestamp(run_time - timedelta(days=max_age_days)),
            "stale",
        )
    )
    return (
        active_ids_df.join(fetch_status_df, ["folder", "entity_id"], "left")
        .select(
            "folder",
            "entity_id",
            reason.alias("reason"),
            col("file_time").alias("last_fetched"),
        )
        .filter("reason IS NOT NULL")
    )
