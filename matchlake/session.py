"""Spark session configuration, and helpers for checkpointing and staging intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.errors import MatchlakeError
from matchlake.sources.filesystem import FileSystem

T = TypeVar("T")

_CHECKPOINT_DIR = "spark.checkpoint.dir"

_DEFAULT_SPARK_CONF = {
    # Duplicate keys are valid in a JSON object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep batches small: several copies of each are held across JVM off-heap and Python memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the ``spark-submit`` setting."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A full run has several hundred stages, many of which can reuse generated code.
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Capturing the Python call site of every expression makes large plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("matchlake").config(
        map={**defaults, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the defaults that the library relies on, without overriding existing settings."""
    for key, value in _DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on a cluster."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise MatchlakeError(
                f"Set {_CHECKPOINT_DIR} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="matchlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/matchlake-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _materialize_as_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def staged(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> Iterator[DataFrame]:
    """Stage ``rows`` in a temporary Parquet table for the duration of a ``with`` block.

    Unlike a checkpoint, the table supports column pruning.
    """
    checkpoint_dir = _get_checkpoint_dir(rows.sparkSession)
    with FileSystem(rows.sparkSession, checkpoint_dir).temporary_folder(
        checkpoint_dir
    ) as staging_dir:
        yield _materialize_as_parquet(rows, staging_dir, partition_by, compression)


@contextmanager
def successive_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages each iteration's result and then deletes the previous one.

    A checkpoint would inherit the size estimate of its plan, which grows without bound in a loop.
    """
    with ExitStack() as stack:

        def stage_next(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(staged(rows))

        yield stage_next


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block, preserving their partitioning."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module by value so that it does not have to be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_in_parallel(spark: SparkSession, actions: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
