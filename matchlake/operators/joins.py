"""Join optimizations that Spark's planner misses: hot keys, null skew and wide-row prefiltering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from matchlake.functions.binding import with_computed_column

# The Bloom filter uses one 64-bit word per four keys, up to this limit (about 100 MB as a table).
_MAX_FILTER_WORDS = 1 << 22
_BITS_PER_KEY = 4


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``summary`` that was aggregated by ``key``.

    Spark's skew join optimization only applies if both sides come directly from a shuffle, and the
    summary is already partitioned by the join key. Hiding the key's lineage forces another shuffle,
    at the cost of one row per key.
    """
    return rows.join(with_computed_column(summary, key, col(key)), key, how)


def left_join_salting_nulls(
    rows: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    """Left join on an integer ``key``, salting null keys to spread them across tasks.

    The salt is a hash of the row. The result keeps the join columns ``_place`` and ``_is_keyless``,
    so a downstream aggregation whose grouping columns include both needs no extra shuffle.
    """
    salted_left = rows.withColumns(
        {
            "_place": coalesce(key, xxhash64(*rows.columns)),
            "_is_keyless": isnull(key),
        }
    )
    keyed_right = right_df.withColumn("_is_keyless", isnull(key)).withColumnRenamed(
        key, "_place"
    )
    return salted_left.join(keyed_right, ["_place", "_is_keyless"], "left")


def bloom_filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Prefilter ``rows`` on ``key`` with a Bloom filter of about ``key_count`` keys.

    Use this before an exact join to avoid shuffling wide rows that cannot match. The filter is
    bounded in size and broadcast, so ``rows`` is not shuffled. Every matching row is retained. The
    false positive rate is 1 in 200 for up to 16 million keys and rises gradually beyond that.
    """
    word_index = pmod(xxhash64(key), lit(min(key_count // 4 + 1, _MAX_FILTER_WORDS)))
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, (hash(`{key}`) >> {6 * i}) & 63)"
            for i in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")
