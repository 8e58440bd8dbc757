"""Order-dependent computations per key that stay parallel under heavy key skew.

A standard window sends all rows of a key to one task. These operators first range-partition by
both the key *and* the sort columns, which spreads a hot key over as many partitions as needed.
They process each partition independently and exchange only a few summary rows across boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from matchlake.functions.json_values import json_literal
from matchlake.session import materialize

# ``monotonically_increasing_id`` stores a row's index within its partition in this many low bits.
_INDEX_BITS = 33


def _with_range_id(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` and add ``_range``, a partition id monotonic in that order."""
    return df.repartitionByRange(*order).withColumn("_range", spark_partition_id())


def with_sequence(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global zero-based row number by ``order``, collecting only one count per partition."""
    local_index = monotonically_increasing_id().bitwiseAND((1 << _INDEX_BITS) - 1)
    indexed = materialize(
        _with_range_id(df, order)
        .sortWithinPartitions(*order)
        .withColumn(output_col, local_index)
    )
    row_counts = dict(indexed.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset = json_literal(list(offsets), "array<bigint>")[col("_range")]
    return indexed.withColumn(output_col, offset + col(output_col)).drop("_range")


def ordered_window(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    *,
    row_number: str | None = None,
    columns: Callable[[WindowSpec], Mapping[str, Column]] | None = None,
    look_back: int = 0,
    block_rows: int = 10_000,
) -> DataFrame:
    """Add columns over ``Window.partitionBy(key).orderBy(order)``, computed in bounded blocks.

    ``row_number`` names an output column that numbers each key's rows from 1. ``columns`` builds
    additional window expressions, which may reference up to ``look_back`` preceding rows. Each
    block of ``block_rows`` rows is processed together with a copy of those preceding rows.
    """
    numbered = with_sequence(df, [*key, *order], "_row")
    block_id_sql = f"_row DIV {block_rows}"
    blocks = numbered.withColumn(
        "_block",
        expr(
            f"explode(sequence({block_id_sql}, (_row + {look_back}) DIV {block_rows}))"
        ),
    )
    window = Window.partitionBy("_block", *key).orderBy("_row")
    window_cols = dict(columns(window)) if columns else {}
    if row_number:
        blocks = blocks.join(
            _find_keys_spanning_blocks(numbered, key, block_rows), "_block", "left"
        )
        window_cols[row_number] = when(
            col("_row") <= col("_last"), col("_row") - col("_first") + 1
        ).otherwise(F.row_number().over(window))
    return (
        blocks.withColumns(window_cols)
        .filter(f"_block = {block_id_sql}")
        .select(*df.columns, *window_cols)
    )


def _find_keys_spanning_blocks(
    numbered: DataFrame, key: Sequence[str], block_rows: int
) -> DataFrame:
    """For each block that starts partway through a key, return the key's min and max ``_row``."""
    first_block = f"_first DIV {block_rows}"
    last_block = f"_last DIV {block_rows}"
    return (
        numbered.groupBy(*key)
        .agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"))
        .filter(f"{first_block} < {last_block}")
        .selectExpr(
            "_first",
            "_last",
            f"explode(sequence({first_block} + 1, {last_block})) _block",
        )
    )


def collapse_runs(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    is_same_run: Callable[[Column, Column], Column],
) -> DataFrame:
    """Collapse each maximal run of a key's consecutive rows into one row (gaps and islands).

    ``order`` must be unique within a key. ``is_same_run(previous, current)`` receives two adjacent
    rows as structs and returns whether they belong to the same run. The result has the key, the
    run's ``first`` and ``last`` rows as structs, its ``length``, and ``is_final``, which is true
    for the key's last run.
    """
    row_struct = struct(
        *order, *(name for name in df.columns if name not in (*key, *order))
    )
    single_row_runs = _with_range_id(df, [*key, *order]).select(
        *key,
        "_range",
        row_struct.alias("first"),
        row_struct.alias("last"),
        lit(1).alias("length"),
    )

    def continues_run(window: WindowSpec) -> Column:
        return is_same_run(lag("last").over(window), col("first"))

    # Only the first and last partial runs in a range can merge across a boundary. Group those by
    # key, and keep interior runs grouped by their range.
    partial_runs = _merge_partial_runs(
        single_row_runs, [*key, "_range"], order, continues_run
    ).withColumn("_inside", expr("CASE WHEN _run > 1 AND NOT is_final THEN _range END"))
    runs = _merge_partial_runs(
        partial_runs,
        [*key, "_inside"],
        order,
        lambda window: (lag("_range").over(window) != col("_range"))
        & continues_run(window),
    )
    is_final = expr("is_final AND _inside IS NULL").alias("is_final")
    return runs.select(*key, "first", "last", "length", is_final)


def _merge_partial_runs(
    partial_runs: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    continues_run: Callable[[WindowSpec], Column],
) -> DataFrame:
    start_cols = {f"_start_{name}": col("first")[name] for name in order}
    window = Window.partitionBy(*group_cols).orderBy(*start_cols)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = partial_runs.withColumns(start_cols).withColumns(
        {
            "_opens": when(continues_run(window), 0).otherwise(1),
            "is_final": lead("length").over(window).isNull(),
        }
    )
    return (
        flagged.withColumn("_run", F.sum("_opens").over(cumulative_window))
        .groupBy(*group_cols, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
            F.max("is_final").alias("is_final"),
        )
    )


def as_of_join(
    events: DataFrame, observations: DataFrame, key: Sequence[str], time_col: str
) -> DataFrame:
    """Join each event to the latest observation for its key at or before its ``time_col``.

    ``observations`` must have one row per key and time. The added columns are null if there is no
    such observation, or if the event has a null key or time.
    """
    value_cols = [name for name in observations.columns if name not in (*key, time_col)]
    observation_structs = observations.dropna(subset=[*key, time_col]).select(
        *key, time_col, struct(time_col, *value_cols).alias("_seen")
    )
    # ``_event`` is null for observations, so they sort first. It also salts events with equal times.
    timeline = events.withColumn("_event", xxhash64(*events.columns)).unionByName(
        observation_structs, allowMissingColumns=True
    )
    timeline = materialize(_with_range_id(timeline, [*key, time_col, "_event"]))

    prior_ranges_window = (
        Window.partitionBy(*key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_observations = (
        timeline.groupBy(*key, "_range")
        .agg(F.max("_seen").alias("_seen"))
        .withColumn("_seen", F.max("_seen").over(prior_ranges_window))
        .filter("_seen IS NOT NULL")
    )
    forward_fill_window = (
        Window.partitionBy(*key, "_range")
        .orderBy(time_col, "_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(prior_observations, allowMissingColumns=True)
        .withColumn("_seen", last("_seen", ignorenulls=True).over(forward_fill_window))
        .filter("_event IS NOT NULL")
        .select(
            *events.columns, *(col("_seen")[name].alias(name) for name in value_cols)
        )
    )
