"""Replay stored tables through a streaming job for backfills or testing."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from matchlake.functions.digests import row_digest
from matchlake.session import run_in_parallel, staged
from matchlake.sources.filesystem import FileSystem
from matchlake.sources.warehouse import Warehouse
from matchlake.streaming.outputs import Output, running

DEFAULT_DELIVERIES = 3

_BYTES_PER_STATE_PARTITION = 64 << 20


class _ReplaySource:
    """A file source that stages rows in ``folder`` and moves them to its inbox batch by batch."""

    def __init__(self, df: DataFrame, folder: str):
        self._rows, self._folder = df, folder
        self._files = FileSystem(df.sparkSession, folder)
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"

    def stream(self) -> DataFrame:
        self._files.make_folder(self._inbox)
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.parquet(self._inbox, recursiveFileLookup=True)

    def catch_up(self, num_deliveries: int) -> bool:
        """Stage any new rows. Return False if a previously staged row was updated or deleted."""
        source_df = self._rows
        if not self._files.names(self._waiting):
            self._deal(source_df, num_deliveries)
            return True
        staged_df = source_df.sparkSession.read.schema(source_df.schema).parquet(
            self._folder, recursiveFileLookup=True
        )
        digest = row_digest(source_df.columns).alias("_digest")
        count_diffs = (
            source_df.select(digest, lit(1).alias("_sign"))
            .union(staged_df.select(digest, lit(-1)))
            .groupBy("_digest")
            .agg(F.sum("_sign").alias("_surplus"))
        )
        with staged(count_diffs.filter("_surplus != 0")) as count_diffs:
            if not count_diffs.filter("_surplus < 0").isEmpty():
                return False
            if not count_diffs.isEmpty():
                distinct_new_rows = (
                    source_df.select("*", digest)
                    .join(count_diffs, "_digest")
                    .distinct()
                )
                new_rows = distinct_new_rows.withColumn(
                    "_copy", expr("explode(sequence(1, _surplus))")
                )
                self._deal(new_rows.select(*source_df.columns), num_deliveries)
        return True

    def _deal(self, df: DataFrame, num_deliveries: int) -> None:
        write_id = uuid.uuid4().hex
        temp_dir = f"{self._folder}/_{write_id}"
        bucketed_df = df.withColumn(
            "delivery", pmod(xxhash64(*df.columns), lit(num_deliveries))
        )
        bucketed_df.write.partitionBy("delivery").parquet(temp_dir)
        if not self._files.names(temp_dir):
            # A stream needs at least one file, even an empty one, to run and create its tables.
            df.write.parquet(f"{temp_dir}/delivery=0")
        self._files.make_folder(self._waiting)
        self._files.rename(temp_dir, f"{self._waiting}/{write_id}")

    def deliver(self) -> bool:
        """Move the next batch, if any, to the inbox. Return whether more are pending."""
        pending = [
            (write_id, partition)
            for write_id in self._files.names(self._waiting)
            for partition in self._files.names(f"{self._waiting}/{write_id}")
        ]
        for write_id, partition in pending[:1]:
            target_dir = (
                f"{self._inbox}/{write_id}-{partition.removeprefix('delivery=')}"
            )
            self._files.rename(f"{self._waiting}/{write_id}/{partition}", target_dir)
        return len(pending) > 1


def replay(
    warehouse: Warehouse,
    job: Callable[..., Sequence[Output]],
    tables: Mapping[str, DataFrame],
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> None:
    """Run ``job(warehouse, *streams)`` over the given rows of stored ``tables``.

    Rows are hash-partitioned into ``num_deliveries`` batches, so they arrive out of order. For each
    batch, the job resumes from its checkpoints, processes new data and stops, like a scheduled run.

    Rerunning completes an interrupted replay and delivers any rows added to the tables. A stream
    cannot retract rows, so if any were updated or deleted, the replay restarts as a new
    *generation* with new checkpoints. In both cases the result matches a replay from scratch.
    """
    spark = warehouse.spark
    replay_dir = f"{warehouse.output_dir}/_replays/{job.__name__}"
    latest_generation = max(
        map(int, filter(str.isdigit, FileSystem(spark, replay_dir).names(replay_dir))),
        default=1,
    )
    for generation in (latest_generation, latest_generation + 1):
        sources = [
            _ReplaySource(df, f"{replay_dir}/{generation}/{name}")
            for name, df in tables.items()
        ]
        if all(
            run_in_parallel(
                spark, [partial(source.catch_up, num_deliveries) for source in sources]
            )
        ):
            break
    sinks = [
        replace(sink, name=f"{sink.name}-{generation}")
        for sink in job(warehouse, *(source.stream() for source in sources))
    ]
    total_bytes = sum(map(warehouse.size, tables))
    state_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_STATE_PARTITION
    )
    has_more = True
    while has_more:
        has_more = any([source.deliver() for source in sources])
        with running(warehouse, sinks, state_partitions, availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()
