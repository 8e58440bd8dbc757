"""Top-N selection and deduplication by key.

Spark applies a ``row_number`` limit within each task before the shuffle, so each task shuffles at
most N rows for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per key by ``order``, with a one-based rank in ``place``."""
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("place", rank).filter(f"place <= {count}")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls lowest). Null keys are treated as equal."""
    return top_n_per_key(rows, key, [desc(name) for name in order], 1).drop("place")


def latest_per_known_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``latest_per_key``, but keep every row with a null in any key column."""
    key_not_null = " AND ".join(f"`{name}` IS NOT NULL" for name in key)
    null_key_rows = rows.filter(f"NOT ({key_not_null})")
    return latest_per_key(rows.filter(key_not_null), key, order).unionByName(
        null_key_rows
    )
