"""Import and export jobs between the warehouse and a store of JSON files, one per API response."""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    map_filter,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from matchlake.folders import FOLDERS, MATCHES
from matchlake.functions.json_values import is_nested, opening_character
from matchlake.functions.times import timestamp
from matchlake.operators.merge import anti_join
from matchlake.operators.unions import union_all
from matchlake.plans.extracts import RATE_LIMITS, build_requests
from matchlake.plans.fetching import (
    REQUEST_COLUMNS,
    RateLimitPolicy,
    read_request_log,
    load_recorded_service,
)
from matchlake.session import (
    run_in_parallel,
    materialize,
    new_scratch_dir,
    register_pickle_by_value,
    staged,
)
from matchlake.sources import payloads, snapshots
from matchlake.sources.service import Response, Service
from matchlake.sources.snapshot_files import (
    FileStore,
    describe_files,
    get_file_store,
    list_files,
    read_files,
    write_files,
)
from matchlake.sources.snapshots import SNAPSHOT_TABLE, well_named
from matchlake.sources.warehouse import DEFAULT_RUN_TIME, Merge, Warehouse

register_pickle_by_value(__name__)


def import_snapshot_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str,
) -> DataFrame:
    """Upsert new and changed files into the snapshot table. Returns its file count per folder."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    file_metadata = describe_files(list_files(spark, files_dir), files_dir).drop(
        "file_bytes"
    )
    pending = anti_join(
        file_metadata, warehouse.read_or_empty(SNAPSHOT_TABLE), ["path", "landed_at"]
    )
    warehouse.commit(
        "import_snapshot_files",
        snapshots.build_snapshot_upsert(read_files(pending, files_dir)),
    )
    return (
        well_named(warehouse.read(SNAPSHOT_TABLE))
        .groupBy("folder")
        .agg(count("*").alias("files"))
    )


def export_new_answers(
    spark: SparkSession,
    input_dir: str,
    *,
    files_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export only the responses landed by one run's extracts to files. Returns their paths."""
    warehouse = Warehouse(spark, input_dir, run_time=run_time)
    paths = (
        read_request_log(warehouse).filter("path IS NOT NULL").select("path").distinct()
    )
    write_files(
        snapshots.filter_by_paths(warehouse.read(SNAPSHOT_TABLE), paths, paths.count()),
        files_dir,
    )
    return paths


def count_record_fields(files: DataFrame) -> DataFrame:
    """Count the total and nested fields of each record. A file with no records gets one row."""
    root_type = (
        when(col("records").isNull(), "unreadable")
        .when(opening_character(col("payload")) == "{", "object")
        .otherwise("array")
    )
    field_counts = transform(
        "records",
        lambda record: struct(
            size(record).alias("fields"),
            size(map_filter(record, lambda _, value: is_nested(value))).alias("nested"),
        ),
    )
    return (
        payloads.parse_payloads(files)
        .select("path", root_type.alias("root"), field_counts.alias("shapes"))
        .selectExpr("path", "root", "posexplode_outer(shapes) AS (position, shape)")
        .selectExpr(
            "path", "position", "root", "shape.fields", "shape.nested AS nested_fields"
        )
    )


def read_snapshot_files(
    spark: SparkSession, input_dir: str, *, files_dir: str | None = None
) -> DataFrame:
    """Export all snapshots as JSON files under ``files_dir`` and read their records back.

    ``root`` classifies each file as 'object', 'array' or 'unreadable'. The result shows what a
    downstream consumer will find in the files.
    """
    files_dir = files_dir or new_scratch_dir(spark)
    write_files(snapshots.read_all_snapshots(Warehouse(spark, input_dir)), files_dir)
    return count_record_fields(read_files(list_files(spark, files_dir), files_dir))


def import_current(warehouse: Warehouse, files_dir: str) -> None:
    """Upsert the current files in ``files_dir``, selected by file name, into ``imported_files``.

    Metadata is fetched only for these files, and only those with a new path, time or size are read.
    """
    imported = warehouse.read_or_empty("imported_files")
    listing = well_named(materialize(list_files(warehouse.spark, files_dir)))
    current_paths = snapshots.get_current_paths(
        listing, warehouse.read_or_empty("id_registry"), FOLDERS
    )
    file_metadata = describe_files(current_paths, files_dir)
    with staged(anti_join(file_metadata, imported, file_metadata.columns)) as pending:
        import_run = warehouse.commit_count("import_current_files") + 1
        rows = read_files(pending, files_dir).withColumn("import_run", lit(import_run))
        warehouse.commit(
            "import_current_files", {"imported_files": Merge(rows, ["path"], pending)}
        )


def import_current_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
    second_delivery: datetime = datetime(2023, 12, 1),
) -> DataFrame:
    """Incrementally load the current snapshots from a file store into ``imported_files``.

    Existing rows are kept, and a late-arriving file that is already superseded is never read.
    Without ``files_dir``, the job simulates two deliveries from the warehouse's own snapshots: it
    exports and imports those that landed before ``second_delivery``, then the rest. Returns each
    imported file with the number of the import run that added it.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    if files_dir:
        import_current(warehouse, files_dir)
    else:
        files_dir = new_scratch_dir(spark)
        is_first_delivery = col("landed_at") < timestamp(second_delivery)
        for delivery_filter in (is_first_delivery, ~is_first_delivery):
            write_files(
                snapshots.read_all_snapshots(warehouse).filter(delivery_filter),
                files_dir,
            )
            import_current(warehouse, files_dir)
    return snapshots.with_path_columns(warehouse.read("imported_files")).selectExpr(
        "path",
        "folder",
        "entity_id",
        "file_time",
        "import_run",
        "bigint(octet_length(payload)) AS payload_bytes",
    )


def _make_response_saver(store: FileStore) -> Callable[[Response], bool]:
    """Build a callback that saves a valid response at its snapshot path, returning True if so."""
    save = store.saver()

    def save_if_valid(response: Response) -> bool:
        if response["status"] is None or response["status"] >= 400:
            return False
        try:
            json.loads(
                response["body"], parse_int=len, parse_float=len, parse_constant=int
            )
        except (TypeError, ValueError, RecursionError):
            return False
        parts = (
            response["folder"],
            response["entity_id"],
            f"{response['responded_at']:%Y_%m_%d_%H_%M_%S}",
        )
        name = "-".join(str(part) for part in parts if part is not None)
        save(f"{response['folder']}/{name}.json", response["body"].encode())
        return True

    return save_if_valid


def fetch_into_files(
    requests: DataFrame,
    service: Service,
    files_dir: str,
    since: datetime,
    folders_by_policy: Mapping[RateLimitPolicy, Sequence[str]],
) -> DataFrame:
    """Send the ``requests`` that have no file dated ``since`` or later. Returns those that failed.

    Each task saves a response before sending its next request, so the files are the only checkpoint
    needed for a restart. ``folders_by_policy`` maps each rate limit policy to its folder names.
    """
    spark = requests.sparkSession
    saver_factory = partial(_make_response_saver, get_file_store(spark, files_dir))
    saved_files = well_named(list_files(spark, files_dir)).filter(
        col("file_time") >= timestamp(since)
    )
    remaining_requests = materialize(
        anti_join(
            requests.withColumn("id_text", col("entity_id").cast("string")),
            saved_files.withColumnRenamed("entity_id", "id_text"),
            ["folder", "id_text"],
            null_safe=True,
        )
    )

    def fetch_with_retries(
        policy: RateLimitPolicy, folders: Sequence[str]
    ) -> DataFrame:
        pending = remaining_requests.filter(col("folder").isin(list(folders)))
        for attempt in range(1, policy.attempts + 1):
            if attempt > 1:
                service.wait(policy.retry_wait_seconds)
            attempt_requests = pending.select(*REQUEST_COLUMNS)
            responses = service.ask(
                attempt_requests, attempt, policy.pause_seconds, saver_factory
            )
            pending = materialize(
                responses.filter("NOT is_kept").select(*REQUEST_COLUMNS, "status")
            )
        return pending

    return union_all(
        run_in_parallel(
            spark,
            [
                partial(fetch_with_retries, *group)
                for group in folders_by_policy.items()
            ],
        )
    )


def _is_after_interruption() -> Column:
    return (col("folder") == MATCHES.name) & (xxhash64("url") > 0)


def land_answer_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
    since: datetime = datetime(1, 1, 1),
    service: Service | None = None,
    pause_seconds: float = RATE_LIMITS[MATCHES].pause_seconds,
) -> DataFrame:
    """Fetch all seven folders into JSON files, saving each valid response as it arrives.

    Ids with a file dated ``since`` or later are skipped, so a crash loses only in-flight requests.
    The job demonstrates this by stopping partway through the matches and resuming from the files.
    ``pause_seconds`` is the delay after each live account or match request. Failures are written to
    ``failed_requests``. Reads the saved files back and returns each with its record count.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    requests = build_requests(warehouse, FOLDERS)
    service = service or load_recorded_service(warehouse)
    files_dir = files_dir or f"{warehouse.output_dir}/answer_files"
    folders_by_policy = defaultdict(list)
    for folder, policy in RATE_LIMITS.items():
        pause = pause_seconds if policy.pause_seconds else 0
        folders_by_policy[replace(policy, pause_seconds=pause)].append(folder.name)

    fetch_into_files(
        requests.filter(~_is_after_interruption()),
        service,
        files_dir,
        since,
        folders_by_policy,
    )
    failed_requests = fetch_into_files(
        requests, service, files_dir, since, folders_by_policy
    )
    warehouse.save("failed_requests", failed_requests)

    saved_files = well_named(list_files(spark, files_dir)).filter(
        col("file_time") >= timestamp(since)
    )
    return payloads.parse_payloads(read_files(saved_files, files_dir)).selectExpr(
        "path", "folder", "entity_id", "bigint(array_size(records)) AS records"
    )
