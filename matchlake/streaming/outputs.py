"""Streaming sinks that write micro-batches to warehouse tables with exactly-once semantics.

These streams have no watermark because snapshots and matches can arrive months late and must still
be processed. State therefore grows with the number of keys and is stored on disk in RocksDB.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from matchlake.operators.merge import semi_join
from matchlake.operators.ranking import latest_per_key
from matchlake.session import overriding
from matchlake.sources.warehouse import Append, Change, Replace, Warehouse

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store row count requires a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": "64",
}


@dataclass(frozen=True)
class MicroBatch:
    """The ``rows`` produced by one trigger of the stream ``name``."""

    warehouse: Warehouse
    name: str
    rows: DataFrame
    number: int

    @property
    def is_first(self) -> bool:
        return self.number == 0

    @property
    def is_committed(self) -> bool:
        return self.warehouse.is_done(f"stream/{self.name}", run=f"batch {self.number}")

    def commit(self, changes: Mapping[str, Change]) -> None:
        """Commit all of the batch's changes atomically. The first batch overwrites its tables."""
        if self.is_first:
            changes = {table: Replace(change.rows) for table, change in changes.items()}
        self.warehouse.commit(
            f"stream/{self.name}", changes, run=f"batch {self.number}"
        )


@dataclass(frozen=True)
class Output:
    """A streaming DataFrame with its output ``mode`` and per-micro-batch ``write`` callback."""

    name: str
    rows: DataFrame
    write: Callable[[MicroBatch], None]
    mode: str = "append"


def create_append_sink(table: str, rows: DataFrame) -> Output:
    """Create a sink that appends each micro-batch to ``table``."""
    return Output(table, rows, lambda batch: batch.commit({table: Append(batch.rows)}))


@dataclass(frozen=True)
class ChangeLog:
    """A keyed, merge-on-read table to which each micro-batch appends only the changed rows.

    Write cost scales with batch size rather than table size. Readers take the latest row per key,
    and compaction drops superseded rows every ``compact_every`` batches.
    """

    warehouse: Warehouse
    table: str
    key: Sequence[str]
    compact_every: int = 100

    def write(self, batch: MicroBatch, updates: DataFrame | None = None) -> None:
        """Write ``updates`` to the change log, defaulting to the batch's rows."""
        rows = (batch.rows if updates is None else updates).withColumn(
            "batch", lit(batch.number)
        )
        change = Append(rows)
        if not batch.is_first and batch.number % self.compact_every == 0:
            all_versions = rows.unionByName(self.warehouse.read(self.table))
            change = Replace(latest_per_key(all_versions, self.key, ["batch"]))
        batch.commit({self.table: change})

    def current(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to ``keys``."""
        rows = self.warehouse.read(self.table)
        if keys is not None:
            rows = semi_join(rows, keys, self.key)
        return latest_per_key(rows, self.key, ["batch"]).drop("batch")

    def output(self, aggregates: DataFrame) -> Output:
        """Create an update-mode sink that writes the changed groups of a streaming aggregation."""
        return Output(self.table, aggregates, self.write, mode="update")


def _write_batch_idempotently(
    warehouse: Warehouse, output: Output, rows: DataFrame, number: int
) -> None:
    batch = MicroBatch(warehouse, output.name, rows, number)
    if batch.is_committed:
        # The stream stopped between commit and checkpoint, so only the state store needs updating.
        rows.write.save(format="noop", mode="append")
    else:
        output.write(batch)


@contextmanager
def running(
    warehouse: Warehouse, outputs: Sequence[Output], state_partitions: int, **trigger
) -> Iterator[list[StreamingQuery]]:
    """Start ``outputs`` from their checkpoints, and stop them when the ``with`` block exits.

    ``trigger`` is passed to ``DataStreamWriter.trigger``. ``state_partitions`` cannot be changed
    after a stream's first start.
    """
    spark_conf = {
        **_STATE_STORE_CONF,
        "spark.sql.shuffle.partitions": str(state_partitions),
    }
    with ExitStack() as stack:
        queries = []
        with overriding(warehouse.spark, spark_conf):
            for sink in outputs:
                query = (
                    sink.rows.writeStream.outputMode(sink.mode)
                    .option(
                        "checkpointLocation",
                        f"{warehouse.output_dir}/_streams/{sink.name}",
                    )
                    .foreachBatch(partial(_write_batch_idempotently, warehouse, sink))
                    .trigger(**trigger)
                    .start()
                )
                stack.callback(query.stop)
                queries.append(query)
        yield queries
