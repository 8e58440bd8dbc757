"""Read and write snapshots as one file per response, for exchange with tools that use that layout.

Spark's built-in file sources are a poor fit: they collect the full listing on the driver, skip
empty files, and launch a task for every few dozen small files. Tasks therefore open the files
directly. Listing, fetching metadata and reading are separate steps, to allow filtering in between.
"""

import os
import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchlake.session import register_pickle_by_value
from matchlake.sources.filesystem import FileSystem

register_pickle_by_value(__name__)

_BATCH_NAMES = 10_000
_BATCH_BYTES = 8 << 20

# Maps PyArrow S3 options to their Hadoop configuration keys.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class FileStore:
    """Executor-side access to the snapshot folders under ``root``."""

    root: str
    s3_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _open(self) -> tuple[pyarrow.fs.FileSystem, str]:
        scheme, _, base_path = self.root.partition("://")
        if scheme in ("s3", "s3a"):
            return pyarrow.fs.S3FileSystem(**self.s3_settings), base_path
        return pyarrow.fs.FileSystem.from_uri(quote(self.root, safe=":/@"))

    def saver(self) -> Callable[[str, bytes], None]:
        """Return a function that writes a file atomically."""
        fs, base_path = self._open()
        # Object store uploads are atomic. Other file systems need a temporary file and a rename.
        needs_temp_file = fs.type_name in ("local", "hdfs")

        def save(path: str, content: bytes) -> None:
            if ".." in path.split("/"):
                raise ValueError(f"A snapshot path leads out of {self.root}")
            target_path = write_path = f"{base_path}/{path}"
            if needs_temp_file:
                fs.create_dir(posixpath.dirname(target_path))
                write_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(write_path, compression=None) as file:
                file.write(content)
            if needs_temp_file:
                fs.move(write_path, target_path)

        return save

    def write(self, batches: Batches) -> Batches:
        save = self.saver()
        for batch in batches:
            for path, payload in zip(batch["path"].to_pylist(), batch["payload"]):
                save(path, payload.as_buffer())
            yield batch.select(["path"])

    def list_folders(self, batches: Batches) -> Batches:
        for folder in (name for batch in batches for name in batch[0].to_pylist()):
            paths = (
                f"{folder}/{name}"
                for name in self._names(folder)
                if not name.startswith(".")
            )
            while chunk := list(islice(paths, _BATCH_NAMES)):
                yield pa.record_batch({"path": chunk})

    def _names(self, folder: str) -> Iterator[str]:
        """Yield a folder's file names. Only local listings stream; PyArrow lists others eagerly."""
        fs, base_path = self._open()
        folder_path = f"{base_path}/{folder}"
        if fs.get_file_info(folder_path).is_file:
            return
        if fs.type_name == "local":
            with os.scandir(folder_path) as entries:
                yield from (entry.name for entry in entries if entry.is_file())
        else:
            entries = fs.get_file_info(pyarrow.fs.FileSelector(folder_path))
            yield from (entry.base_name for entry in entries if entry.is_file)

    def describe(self, batches: Batches) -> Batches:
        fs, base_path = self._open()
        for batch in batches:
            file_infos = fs.get_file_info(
                [f"{base_path}/{path}" for path in batch["path"].to_pylist()]
            )
            mtimes = pa.array(
                [info.mtime_ns // 1000 for info in file_infos], pa.timestamp("us")
            )
            sizes = pa.array([info.size for info in file_infos], pa.int64())
            yield batch.append_column("landed_at", mtimes).append_column(
                "file_bytes", sizes
            )

    def read(self, batches: Batches) -> Batches:
        fs, base_path = self._open()
        for batch in batches:
            payloads, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), start=1):
                with fs.open_input_file(f"{base_path}/{path}") as file:
                    payloads.append(file.read())
                buffered_bytes += len(payloads[-1])
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    chunk = batch[end - len(payloads) : end]
                    yield chunk.append_column("payload", pa.array(payloads))
                    payloads, buffered_bytes = [], 0


def get_file_store(spark: SparkSession, root: str) -> FileStore:
    """Return the store at ``root``. On S3 it uses the session's credentials and endpoint."""
    fs = FileSystem(spark, root)
    root = fs.qualified(root)
    settings = {name: fs.setting(key) for name, key in _S3_SETTINGS.items()}
    return FileStore(
        root, {k: v for k, v in settings.items() if v and root.startswith("s3")}
    )


def write_files(snapshots: DataFrame, root: str) -> None:
    """Write each row's ``payload`` to its ``path`` under ``root``, leaving other files untouched.

    Writes are idempotent: a retried task writes the same bytes to the same paths.
    """
    payloads = snapshots.select("path", col("payload").cast("binary"))
    written_paths = payloads.mapInArrow(
        get_file_store(snapshots.sparkSession, root).write, "path string"
    )
    written_paths.write.save(format="noop", mode="append")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``path`` of every file in the folders of ``root``, with no per-file open or stat."""
    folders = FileSystem(spark, root).names(root)
    return (
        spark.range(0, len(folders), 1, max(len(folders), 1))
        .select(
            lit(folders).cast("array<string>")[col("id").cast("int")].alias("folder")
        )
        .mapInArrow(get_file_store(spark, root).list_folders, "path string")
    )


def describe_files(paths: DataFrame, root: str) -> DataFrame:
    """Return each file's ``path``, ``landed_at`` (modification time) and ``file_bytes``."""
    spark = paths.sparkSession
    repartitioned = paths.select("path").repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return repartitioned.mapInArrow(
        get_file_store(spark, root).describe,
        "path string, landed_at timestamp_ntz, file_bytes bigint",
    )


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Read each row's ``path`` into a ``payload`` column, repartitioning to read in parallel."""
    spark = files.sparkSession
    return (
        files.repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(
            get_file_store(spark, root).read, f"{files.schema.toDDL()}, payload binary"
        )
        .withColumn("payload", col("payload").cast("string"))
    )
