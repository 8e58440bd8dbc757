"""Named Parquet tables with atomic multi-table commits.

A job reads tables from an input directory and writes its changes to an output directory. New rows
are always written to new files and become visible when a small commit file listing each table's
paths is renamed into place. Readers therefore never see partial writes, a job can update several
tables atomically, and an interrupted run can tell which steps completed. Files are never modified
or deleted.
"""

import copy
import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchlake import schemas
from matchlake.errors import ConcurrentWrite, MissingTable
from matchlake.functions.times import timestamp
from matchlake.operators.merge import semi_join, anti_join
from matchlake.session import run_in_parallel, new_scratch_dir, configure_session
from matchlake.sources.filesystem import FileSystem

# Load time for jobs that do not specify one. Fixed so that those runs are reproducible.
DEFAULT_RUN_TIME = datetime(2024, 1, 1)

# A table's file and directory paths, keyed by the label of the write that created them.
Parts = dict[str, list[str]]

_SECTION_COLUMN = "table_section"


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class Append:
    """Append ``rows``, replacing any labeled ``label`` or ``label/...`` for idempotent retries."""

    rows: DataFrame
    label: str | None = None


@dataclass(frozen=True)
class Merge:
    """Upsert ``rows``, replacing all existing rows with the same ``key``.

    ``scope`` overrides which keys to delete. Use it when a key may end up with no rows, or when the
    keys are known before the rows. Null keys never match unless ``null_safe`` is set. Only files
    containing a deleted key are rewritten.

    ``section`` is a simple partition name derived from a row's key. Each section is written to
    separate files, which reads and merges of other sections skip.
    """

    rows: DataFrame
    key: Sequence[str]
    scope: DataFrame | None = None
    null_safe: bool = False
    section: Column | None = None


Change = Replace | Append | Merge


class Warehouse:
    """The tables in ``input_dir``, overlaid with the changes committed to ``output_dir``.

    ``input_dir`` contains tables as ``<name>.parquet``, or is a previous run's output directory.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``. Only one process may
    write to it at a time; threads within that process may share this object.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        run_time: datetime = DEFAULT_RUN_TIME,
    ):
        self.spark = configure_session(spark)
        self.run_time = run_time
        output_dir = output_dir or new_scratch_dir(spark)
        self._output = FileSystem(spark, output_dir)
        self.output_dir = self._output.qualified(output_dir)
        self.input_dir = FileSystem(spark, input_dir).qualified(input_dir)
        self._given_dir, self._inherited = _resolve_input_lineage(spark, self.input_dir)
        self._state = {"version": 0, "input": self.input_dir, "tables": {}, "steps": {}}
        self._state |= _read_latest_commit(spark, self.output_dir)
        if self.input_dir != self.output_dir:
            self._state["input"] = self.input_dir
        self._state_lock = threading.Lock()
        self._table_locks = defaultdict(threading.Lock)

    @property
    def now(self) -> Column:
        """The run time as a timestamp column."""
        return timestamp(self.run_time)

    def has(self, table: str) -> bool:
        return bool(self._parts(table))

    def paths(self, table: str, sections: Collection[str] | None = None) -> list[str]:
        """Return a table's current Parquet paths, optionally pruned to those ``sections`` need."""
        paths = [path for paths in self._parts(table).values() for path in paths]
        return (
            paths
            if sections is None
            else [p for p in paths if _parse_section(p) in (None, *sections)]
        )

    def size(self, table: str, sections: Collection[str] | None = None) -> int:
        """Return a table's storage size in bytes."""
        return sum(
            FileSystem(self.spark, path).size(path)
            for path in self.paths(table, sections)
        )

    def read(self, table: str, sections: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of a table that is unaffected by later commits.

        ``sections`` only prunes files, so the result may include rows from other sections.
        """
        if not self.has(table):
            raise MissingTable(
                f"No table {table} in {self.input_dir} or {self.output_dir}"
            )
        return self._scan(table, self.paths(table, sections))

    def read_files(self, table: str, file_uris: Collection[str]) -> DataFrame:
        """Read specific files of a table, identified by their ``_metadata.file_path`` values."""
        return self._scan(table, sorted(map(_uri_to_path, file_uris)))

    def read_or_empty(
        self, table: str, sections: Collection[str] | None = None
    ) -> DataFrame:
        """Read a declared table, or return an empty DataFrame if it does not exist yet."""
        return self.read(table, sections) if self.has(table) else self.empty(table)

    def empty(self, table: str) -> DataFrame:
        """Return an empty DataFrame with the table's declared schema."""
        return self.spark.createDataFrame(
            [], schemas.to_ddl(schemas.TABLES[table])
        ).limit(0)

    def is_done(
        self, step: str, run: str | None = None, after: Sequence[str] = ()
    ) -> bool:
        """Return whether ``step`` last committed in ``run``, later than every step in ``after``.

        The run ID defaults to the run time. Callers such as streams can supply their own.
        """
        steps = self._state["steps"]
        if step not in steps or steps[step]["run"] != (
            run or self.run_time.isoformat()
        ):
            return False
        return all(
            steps[upstream]["version"] < steps[step]["version"] for upstream in after
        )

    def commit_count(self, step: str) -> int:
        """Return the number of commits ``step`` has made to the output directory in all runs."""
        return self._state["steps"].get(step, {}).get("count", 0)

    def before(self, steps: Collection[str]) -> "Warehouse":
        """Return a snapshot, for reading only, from before this run committed any of ``steps``."""
        entries = [self._state["steps"][step] for step in steps if self.is_done(step)]
        versions = [entry.get("first_version", entry["version"]) for entry in entries]
        snapshot = copy.copy(self)
        if versions and min(versions) > 1:
            snapshot._state = json.loads(
                self._output.read_text(self._commit_path(min(versions) - 1))
            )
        elif versions:
            snapshot._state = {**self._state, "version": 0, "tables": {}, "steps": {}}
        return snapshot

    def commit(
        self, step: str, changes: Mapping[str, Change], run: str | None = None
    ) -> None:
        """Atomically apply ``changes`` to their tables and mark ``step`` as done."""
        with ExitStack() as locks:
            for table in sorted(changes):
                if not isinstance(changes[table], Append):
                    locks.enter_context(self._table_locks[table])
            written_parts = run_in_parallel(
                self.spark, [partial(self._apply, *c) for c in changes.items()]
            )
            with self._state_lock:
                tables = dict(self._state["tables"])
                for (table, change), parts in zip(changes.items(), written_parts):
                    retained_parts = (
                        self._outlasting(table, change)
                        if isinstance(change, Append)
                        else {}
                    )
                    schema = change.rows.schema.toNullable().toDDL()
                    tables[table] = {
                        "schema": schema,
                        "parts": {**retained_parts, **parts},
                    }
                version = self._state["version"] + 1
                steps = {
                    **self._state["steps"],
                    step: self._step_entry(step, run, version),
                }
                self._publish(
                    {
                        **self._state,
                        "version": version,
                        "tables": tables,
                        "steps": steps,
                    }
                )

    def save(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        self.commit(f"save_{table}", {table: Replace(df, partition_by)})
        return self.read(table)

    def log_entry(self, step: str, df: DataFrame) -> Append:
        """Build an append of ``df`` with step and run time columns, replacing any prior attempt."""
        log_df = df.select(lit(step).alias("step"), self.now.alias("run_time"), "*")
        return Append(log_df, label=f"{step}@{self.run_time.isoformat()}")

    def _outlasting(self, table: str, append: Append) -> Parts:
        parts = self._parts(table).items()
        return {
            label: paths for label, paths in parts if dirname(label) != append.label
        }

    def _step_entry(self, step: str, run: str | None, version: int) -> dict:
        current_run_entry = (
            self._state["steps"][step] if self.is_done(step, run) else {}
        )
        return {
            "run": run or self.run_time.isoformat(),
            "first_version": current_run_entry.get("first_version", version),
            "version": version,
            "count": self.commit_count(step) + 1,
        }

    def _entry(self, table: str) -> dict | None:
        return self._state["tables"].get(table) or self._inherited.get(table)

    def _parts(self, table: str) -> Parts:
        if entry := self._entry(table):
            return entry["parts"]
        input_path = f"{self._given_dir}/{table}.parquet"
        return (
            {"given": [input_path]}
            if FileSystem(self.spark, input_path).exists(input_path)
            else {}
        )

    def _scan(self, table: str, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read
        if table in schemas.TABLES:
            reader = reader.schema(schemas.to_ddl(schemas.TABLES[table]))
        elif entry := self._entry(table):
            reader = reader.schema(entry["schema"])
        return reader.parquet(*paths)

    def _write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"{self.output_dir}/{table}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def _apply(self, table: str, change: Change) -> Parts:
        """Write a change's data files. Return all table parts, or only an append's new part."""
        label = uuid.uuid4().hex
        if isinstance(change, Replace):
            return {label: [self._write(table, change.rows, change.partition_by)]}
        write_rows = partial(self._write, table, change.rows)
        if isinstance(change, Append):
            return {change.label or label: [write_rows()]}
        if change.section is not None:
            return self._merge_sections(table, change, label)
        if not self.has(table):
            return {label: [write_rows()]}
        delete_keys = partial(self._cleared, table, change)
        if change.scope is None:
            new_path = write_rows()
            retained_parts = delete_keys(
                self.spark.read.schema(change.rows.schema).parquet(new_path)
            )
        else:
            new_path, retained_parts = run_in_parallel(
                self.spark, [write_rows, partial(delete_keys, change.scope)]
            )
        return {**retained_parts, label: [new_path]}

    def _merge_sections(self, table: str, merge: Merge, label: str) -> Parts:
        folder = self._write(
            table,
            merge.rows.withColumn(_SECTION_COLUMN, merge.section),
            [_SECTION_COLUMN],
        )
        new_paths = [f"{folder}/{name}" for name in self._output.names(folder)]
        if not (new_paths and self.has(table)):
            return self._parts(table) or {label: new_paths}
        keys = self.spark.read.schema(merge.rows.schema).parquet(*new_paths)
        return {
            **self._cleared(table, merge, keys, list(map(_parse_section, new_paths))),
            label: new_paths,
        }

    def _cleared(
        self,
        table: str,
        merge: Merge,
        keys: DataFrame,
        sections: Collection[str] | None = None,
    ) -> Parts:
        """Delete rows matching ``keys`` using copy-on-write and return the resulting parts."""
        target_df = self.read(table, sections)
        paths = set(self.paths(table))
        files = set(map(_uri_to_path, target_df.inputFiles()))
        # Files in partition directories omit the partition columns, so they cannot be read alone.
        if all(file in paths or dirname(file) in paths for file in files):
            matched_files = _find_files_with_keys(target_df, merge, keys)
            if not matched_files:
                return self._parts(table)
            unchanged_parts = _exclude_files(
                self._parts(table), matched_files, files - matched_files
            )
            target_df = self._scan(table, sorted(matched_files))
        else:
            unchanged_parts, target_df = {}, self.read(table)
        retained_df = _drop_matched_rows(target_df, merge, keys)
        return {**unchanged_parts, uuid.uuid4().hex: [self._write(table, retained_df)]}

    def _commit_path(self, version: int) -> str:
        return f"{self.output_dir}/_commits/{version:012d}.json"

    def _publish(self, state: dict) -> None:
        temp_path = f"{self.output_dir}/_commits/_{uuid.uuid4().hex}"
        self._output.write_text(temp_path, json.dumps(state, indent=1))
        try:
            self._output.rename(temp_path, self._commit_path(state["version"]))
        except FileExistsError as error:
            raise ConcurrentWrite(
                f"{self.output_dir} has changed since it was opened"
            ) from error
        self._state = state


def _read_latest_commit(spark: SparkSession, folder: str) -> dict:
    fs = FileSystem(spark, folder)
    commits = fs.names(f"{folder}/_commits")
    return (
        json.loads(fs.read_text(f"{folder}/_commits/{commits[-1]}")) if commits else {}
    )


def _resolve_input_lineage(spark: SparkSession, folder: str) -> tuple[str, dict]:
    """Trace outputs back to the base input directory. Return it and the tables committed since."""
    tables, seen = {}, set()
    while folder not in seen and (commit := _read_latest_commit(spark, folder)):
        seen.add(folder)
        folder = commit["input"]
        tables = {**commit["tables"], **tables}
    return folder, tables


def _uri_to_path(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format of ``FileSystem.qualified``."""
    return unquote(uri).replace(":///", ":/", 1)


def _parse_section(path: str) -> str | None:
    _, separator, suffix = path.rpartition(f"/{_SECTION_COLUMN}=")
    return suffix.split("/")[0] if separator else None


def _find_files_with_keys(
    target_df: DataFrame, merge: Merge, keys: DataFrame
) -> set[str]:
    file_keys = target_df.select(*merge.key, "_metadata.file_path").distinct()
    matched_files = (
        semi_join(file_keys, keys, merge.key, merge.null_safe)
        .select("file_path")
        .distinct()
    )
    return {_uri_to_path(row.file_path) for row in matched_files.collect()}


def _drop_matched_rows(
    target_df: DataFrame, merge: Merge, keys: DataFrame
) -> DataFrame:
    """Drop rows matching ``keys``. Null keys that cannot match bypass the join to avoid skew."""
    if merge.null_safe:
        return anti_join(target_df, keys, merge.key, null_safe=True)
    has_null_key = " OR ".join(f"`{name}` IS NULL" for name in merge.key)
    unmatched_df = anti_join(target_df.filter(f"NOT ({has_null_key})"), keys, merge.key)
    return unmatched_df.union(target_df.filter(has_null_key))


def _exclude_files(
    parts: Parts, excluded_files: set[str], retained_files: set[str]
) -> Parts:
    """Exclude files from ``parts``, expanding each affected directory into its remaining files."""
    replacements = {
        path: [] for file in excluded_files for path in (file, dirname(file))
    }
    for file in sorted(retained_files):
        if dirname(file) in replacements:
            replacements[dirname(file)].append(file)
    retained_parts = {
        label: [
            retained_path
            for path in paths
            for retained_path in replacements.get(path, [path])
        ]
        for label, paths in parts.items()
    }
    return {label: paths for label, paths in retained_parts.items() if paths}
