"""Sort-based exact deduplication using only built-in Spark functions.

Rows are range-partitioned on sampled bounds, a single external sort makes equal texts adjacent, and
each text is compared in full with the previous one. Equality never relies on a hash alone.

Rows are sorted by prefix, digest, full content and id. The digest keeps range bounds small and
spreads out texts with a common prefix. The id lets a large duplicate group span several partitions;
its runs are merged afterwards by comparing one text from each.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc_nulls_last,
    expr,
    get,
    inline,
    lag,
    lit,
    regexp_replace,
    row_number,
    sha2,
    struct,
    substring,
    trim,
    xxhash64,
)

from matchlake.functions.json_values import json_literal
from matchlake.llm.placement import (
    SAMPLES_PER_RANGE,
    choose_range_bounds,
    filter_documents,
    find_range_index,
)
from matchlake.session import materialize

Normalizer = Callable[[Column], Column]

_LEADING_BYTES = 8

# Maps each ``keep`` option to the sort order that ranks the retained id first, and its aggregate.
_KEEP_STRATEGIES = {
    "smallest": (asc_nulls_last, F.min),
    "largest": (desc_nulls_last, F.max),
}


def unchanged(text: Column) -> Column:
    return text


def ignoring_case_and_spacing(text: Column) -> Column:
    return trim(regexp_replace(F.lower(text), r"(?U)\s+", " "))


def exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = unchanged,
    keep: str = "smallest",
    ranges: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are byte-identical after normalization. ``keep`` selects whether
    the ``"smallest"`` or ``"largest"`` id of each group is retained. Texts are shuffled once into
    ``ranges`` range partitions, which defaults to ``spark.sql.shuffle.partitions``.

    Null text is treated as empty. Exactly one row per group is kept, even among identical rows. A
    row with a null id is kept only if no other row has its text. Empty input produces an empty
    result.
    """
    if keep not in _KEEP_STRATEGIES:
        raise ValueError(f"keep must be one of {sorted(_KEEP_STRATEGIES)}")
    id_order, id_agg = _KEEP_STRATEGIES[keep]
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    content = normalize(coalesce("text", lit(""))).cast("binary")
    prefix = F.hex(substring("content", 1, _LEADING_BYTES))
    keyed_df = (
        docs.select(col("doc_id").cast("bigint"), content.alias("content"))
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("key", concat(prefix, "text_sha256"))
    )

    sort_window = Window.partitionBy("range").orderBy(
        "key", "content", id_order("doc_id")
    )
    ranked_df = _partition_by_range(keyed_df, ranges).withColumns(
        {
            "place": row_number().over(sort_window),
            "opens": ~lag("content").over(sort_window).eqNullSafe(col("content")),
        }
    )
    cumulative_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy("range", "run")
    runs = materialize(
        ranked_df.withColumn(
            "cut_content", expr("CASE WHEN opens AND at_cut THEN content END")
        )
        .withColumn("run", count_if("opens").over(cumulative_window))
        .select(
            "doc_id",
            "text_sha256",
            "range",
            "run",
            "opens",
            "cut_content",
            id_agg("doc_id").over(run_window).alias("run_id"),
            count("*").over(run_window).alias("run_size"),
        )
    )
    return runs.join(
        broadcast(_merge_boundary_runs(runs, id_agg)), ["range", "run"], "left"
    ).selectExpr(
        "doc_id",
        "nvl(whole_id, run_id) AS keep_id",
        "nvl(whole_size, run_size) AS group_size",
        "opens AND doc_id <=> nvl(whole_id, run_id) AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = unchanged, keep: str = "smallest"
) -> DataFrame:
    """Keep one document per ``exact_duplicates`` group, preserving all columns."""
    return filter_documents(docs, exact_duplicates(docs, normalize, keep))


def _partition_by_range(df: DataFrame, ranges: int) -> DataFrame:
    """Partition by ``range``. ``at_cut`` flags rows that may have duplicates in another partition."""
    rows_per_sample = max(df.count() // (SAMPLES_PER_RANGE * ranges), 1)
    is_sampled = col("doc_id").isNotNull() & (xxhash64("doc_id") % rows_per_sample == 0)
    sample = sorted(df.filter(is_sampled).select("key", "doc_id").distinct().collect())
    bounds = [row.asDict() for row in choose_range_bounds(sample, ranges)]
    bounds_col = json_literal(bounds, "array<struct<key string, doc_id bigint>>")
    lower, upper = (get(bounds_col, col("range") - offset)["key"] for offset in (1, 0))
    return (
        df.withColumn(
            "range", find_range_index(struct("key", "doc_id"), bounds_col, len(bounds))
        )
        .repartitionById(ranges, "range")
        .withColumn("at_cut", col("key").isin(lower, upper))
    )


def _merge_boundary_runs(runs: DataFrame, id_agg: Callable[[str], Column]) -> DataFrame:
    """Return the full group's retained id and size for each boundary run (two per partition)."""
    return (
        runs.filter("cut_content IS NOT NULL")
        .groupBy("cut_content")
        .agg(
            id_agg("run_id").alias("whole_id"),
            F.sum("run_size").alias("whole_size"),
            collect_list(struct("range", "run")).alias("pieces"),
        )
        .select(inline("pieces"), "whole_id", "whole_size")
    )
