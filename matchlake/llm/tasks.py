"""Helpers for broadcasting models to Python workers and processing text in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from matchlake.llm.ragged import batch_slices
from matchlake.session import configure_session

_BATCH_BYTES = 1 << 20

# Minimum size counted per row, which caps the row count in a batch of very short texts.
_ROW_BYTES = 1 << 10


class _DeferredCall:
    """A function call that runs on unpickling and is replaced by its result."""

    def __init__(self, func: Callable, *args: Any):
        self._call = func, args

    def __reduce__(self):
        return self._call


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size model along with its code. Each Python worker loads it once."""
    payload = _DeferredCall(cloudpickle.loads, cloudpickle.dumps(model))
    return configure_session(spark).sparkContext.broadcast(payload)


def init_per_worker(spark: SparkSession, factory: Callable, *args: Any) -> Broadcast:
    """Call ``factory`` once per Python worker and reuse the result across that worker's tasks."""
    return broadcast_model(spark, _DeferredCall(factory, *args))


def whole_text(column: str = "text") -> Column:
    """Sanitise text for Python tasks: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit(""))).alias(column)


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, sanitised ``text`` and any extra columns as input for Python tasks."""
    configure_session(docs.sparkSession)
    return docs.select(col("doc_id").cast("bigint"), whole_text(), *extra_cols)


def text_batch_slices(
    texts: pa.Array, max_bytes: int = _BATCH_BYTES
) -> Iterator[slice]:
    """Slice ``texts`` into batches of up to ``max_bytes``. An oversized text gets its own batch."""
    return batch_slices(
        np.maximum(pc.binary_length(texts).to_numpy(), _ROW_BYTES), max_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for rows in text_batch_slices(batch["text"], max_bytes):
            yield batch[rows]


def per_text(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column in size-limited batches, using an Arrow UDF."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in text_batch_slices(texts)]
        )

    return arrow_udf(apply_in_batches, return_type)(whole_text())
