"""Shared load logic: parse and validate a batch of files once, before anything is written."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer, struct, when

from matchlake.errors import LoadCancelled, MissingSnapshot
from matchlake.folders import SnapshotFolder
from matchlake.functions.records import summarize_violations
from matchlake.operators.merge import find_duplicate_keys
from matchlake.operators.ranking import latest_per_key, latest_per_known_key
from matchlake.session import run_in_parallel, staged
from matchlake.sources.payloads import (
    build_expressions,
    with_typed_records,
    is_valid_file,
    stored_fields,
)
from matchlake.sources.snapshots import RECORD_ORDER, current_files
from matchlake.sources.warehouse import Change, Warehouse

FILE_COLUMNS = ["path", "entity_id", "file_time"]


@dataclass(frozen=True)
class ValidatedBatch:
    """Validated files from one folder. Any validation error rejects the entire file.

    ``rows`` has one row per accepted record, plus one for each file with no accepted records.
    """

    folder: SnapshotFolder
    rows: DataFrame

    def records(self) -> DataFrame:
        """Return the typed records from accepted files, with their source file and position."""
        records = self.rows.filter("position IS NOT NULL").drop("rejection")
        if self.folder.id_column:
            records = records.withColumn(
                self.folder.id_column, col("entity_id").cast("bigint")
            )
        return records

    def last_records(self) -> DataFrame:
        """Return the latest record per key, keeping all records with a null key."""
        non_null_cols = {*self.folder.schema.required, self.folder.id_column}
        deduplicate = (
            latest_per_key
            if non_null_cols.issuperset(self.folder.key)
            else latest_per_known_key
        )
        return deduplicate(self.records(), self.folder.key, RECORD_ORDER)

    def rejected(self) -> DataFrame:
        """Return the path, reason, validation errors and raw payload of each rejected file."""
        return self.rows.filter("rejection.reason IS NOT NULL").select(
            "path", "rejection.*"
        )

    def report(self) -> DataFrame:
        """Return one row with counts of files, rejected files, records and populated fields."""
        non_null_counts = ", ".join(
            f"count(`{name}`)" for name in self.folder.schema.known
        )
        return self.rows.selectExpr(
            "count_if(nvl(position, 0) = 0) AS files",
            "count(rejection.reason) AS rejected_files",
            "count(position) AS records",
            f"size(array_remove(array({non_null_counts}), 0L)) AS fields",
        )

    def log_entries(self, warehouse: Warehouse, step: str) -> dict[str, Change]:
        """Return the changes that quarantine rejected files and log the load metrics."""
        return {
            "rejected_files": warehouse.log_entry(step, self.rejected()),
            "load_reports": warehouse.log_entry(step, self.report()),
        }

    def require_a_file(self) -> None:
        if self.rows.isEmpty():
            raise MissingSnapshot(f"The folder {self.folder.name} holds no snapshot")

    def require_clean(self) -> None:
        """Raise ``LoadCancelled`` if the batch has a rejected file or a duplicate key."""
        for file in self.rejected().select("path", "reason").take(1):
            raise LoadCancelled(f"{file.path} is rejected: {file.reason}")
        for key in find_duplicate_keys(self.records(), self.folder.key).take(1):
            raise LoadCancelled(
                f"A key of {self.folder.name} is repeated: {key.asDict()}"
            )


@contextmanager
def checked_batch(files: DataFrame, folder: SnapshotFolder) -> Iterator[ValidatedBatch]:
    """Validate ``files``, all from ``folder``, and stage the result for the ``with`` block."""
    rejection = struct(
        summarize_violations(col("faults")).alias("reason"), "faults", "payload"
    )
    exploded_records = posexplode_outer("typed")
    # Drop the payload before exploding the records to avoid copying it into every row.
    validated_df = (
        with_typed_records(files, folder)
        .withColumn("rejection", when(~is_valid_file(), rejection))
        .select(
            *FILE_COLUMNS, "rejection", exploded_records.alias("position", "record")
        )
        .select(*FILE_COLUMNS, "rejection", "position", *stored_fields(folder))
    )
    with staged(validated_df) as staged_df:
        yield ValidatedBatch(folder, staged_df)


def open_current_batch(
    warehouse: Warehouse, folder: SnapshotFolder
) -> AbstractContextManager[ValidatedBatch]:
    """Return a ``checked_batch`` for the files in ``folder`` selected for the next load.

    Building the validation expressions takes about a thousand JVM calls, so it runs in parallel
    with file selection.
    """
    files, _ = run_in_parallel(
        warehouse.spark,
        [
            partial(current_files, warehouse, [folder]),
            partial(build_expressions, folder),
        ],
    )
    return checked_batch(files, folder)
