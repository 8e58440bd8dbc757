"""Helpers for range partitioning and for joining per-document results back to documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, broadcast, count, get, lit, when

from matchlake.session import materialize

# Number of keys sampled per range. At this sample size, range sizes vary by about 20%.
SAMPLES_PER_RANGE = 32

# Broadcast row limit: about 100 MB as a hash table, assuming at most three numeric columns.
_MAX_BROADCAST_ROWS = 1_000_000


def choose_range_bounds(sample: Sequence, num_ranges: int) -> list:
    """Return the keys that split a sorted ``sample`` into at most ``num_ranges`` equal ranges."""
    split_indices = sorted(
        {len(sample) * i // num_ranges for i in range(1, num_ranges)} - {0}
    )
    return [sample[index] for index in split_indices]


def find_range_index(key: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key``, using binary search."""
    steps = array(*(lit(1 << bit) for bit in range(num_bounds.bit_length(), -1, -1)))

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= key, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the row limit, to avoid shuffling the texts.

    Expects a materialized DataFrame with a few numeric columns. Larger inputs fall back to a
    shuffle join, which gives the same result.
    """
    return broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def filter_documents(docs: DataFrame, flags: DataFrame) -> DataFrame:
    """Return the documents marked as kept in ``flags`` (``doc_id``, ``kept``), deduplicated.

    Only the ids of dropped or duplicated documents are joined to the texts. Rows with a null id
    are always kept.
    """
    per_id = flags.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    affected_ids = broadcast_if_small(materialize(per_id.filter("NOT kept OR n > 1")))
    duplicates = docs.join(affected_ids.filter("kept"), "doc_id", "left_semi")
    filtered_docs = docs.join(affected_ids, "doc_id", "left_anti").unionByName(
        duplicates.dropDuplicates(["doc_id", "text"])
    )
    return filtered_docs.to(docs.schema)
