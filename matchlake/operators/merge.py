"""Upsert helpers for tables that do not support ``MERGE INTO``.

A merge has two parts: the inserted or updated rows (``build_upsert_rows``) and the untouched target
rows (``anti_join``). Unlike a full outer join, neither part needs to shuffle the wide target rows
when the batch is small.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from matchlake.functions.binding import with_computed_column
from matchlake.functions.digests import row_digest

# Surrogate keys are generated in this many hash buckets, each with its own residue class.
_SURROGATE_KEY_BUCKETS = 4096


def semi_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key is in ``right_df``. Null keys match only if ``null_safe``."""
    return _filter_by_keys(left_df, right_df, key, null_safe, "left_semi")


def anti_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows with no matching key in ``right_df`` (the complement of ``semi_join``)."""
    return _filter_by_keys(left_df, right_df, key, null_safe, "left_anti")


def _filter_by_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    null_safe: bool,
    how: str,
) -> DataFrame:
    eq_op = "<=>" if null_safe else "="
    right_keys = right_df.selectExpr(*(f"`{name}` AS `_other_{name}`" for name in key))
    return left_df.join(
        right_keys, [expr(f"`{name}` {eq_op} `_other_{name}`") for name in key], how
    )


def build_upsert_rows(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    on_insert: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build the rows to upsert by adding the target-only columns to ``batch``.

    ``batch`` must be unique on ``key``. Its values overwrite existing ones, even when null.
    Target-only columns keep their existing values, including nulls. For inserted rows, they come
    from ``on_insert`` or default to null.
    """
    target_only_cols = [name for name in target.columns if name not in batch.columns]
    if not target_only_cols:
        return batch
    existing = target.select(*key, *target_only_cols, lit(True).alias("_is_stored"))
    default_exprs = {
        name: when(col("_is_stored"), col(name)).otherwise(value)
        for name, value in (on_insert or {}).items()
        if name in target_only_cols
    }
    return (
        batch.join(existing, list(key), "left")
        .withColumns(default_exprs)
        .drop("_is_stored")
    )


def fill_surrogate_keys(
    df: DataFrame, id_col: str, max_id: Column | int, natural_key: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``id_col`` with unique surrogate keys greater than ``max_id``.

    Rows are bucketed by a hash of ``natural_key``, so numbering is distributed across tasks and
    deterministic for the same input. The generated keys are not consecutive. Rows that already
    have a surrogate key are not shuffled.
    """
    # Block predicate pushdown so that both branches reuse the upstream shuffles.
    flagged = with_computed_column(df, "_is_new", isnull(id_col))
    bucket = pmod(xxhash64(*natural_key), lit(_SURROGATE_KEY_BUCKETS))
    window = Window.partitionBy("_counter").orderBy(*natural_key)
    offset = (
        row_number().over(window).cast("bigint") - 1
    ) * _SURROGATE_KEY_BUCKETS + col("_counter")
    new_rows = flagged.filter("_is_new").withColumn("_counter", bucket)
    new_rows = new_rows.withColumn(id_col, offset + max_id + 1).drop("_counter")
    return flagged.filter("NOT _is_new").union(new_rows).drop("_is_new")


def get_changed_rows(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` that are new or differ from their match in ``target``.

    Only the target's keys and row digests are shuffled or broadcast. Null keys never match.
    """
    digest = row_digest([name for name in batch.columns if name not in key]).alias(
        "_digest"
    )
    target_digests = target.select(*key, digest)
    return anti_join(
        batch.select("*", digest), target_digests, target_digests.columns
    ).drop("_digest")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``copies``, ignoring keys containing nulls."""
    key_counts = (
        df.dropna(subset=list(key)).groupBy(*key).agg(count("*").alias("copies"))
    )
    return key_counts.filter("copies > 1")
