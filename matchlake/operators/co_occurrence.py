"""Item co-occurrence counts and the item-based recommendations derived from them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, size

from matchlake.operators.ordered import with_sequence
from matchlake.operators.set_blocks import (
    Batches,
    split_into_blocks,
    distinct_items,
    build_membership_matrix,
)
from matchlake.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum matrix dimension. A square item-by-item matrix of this size takes 32 MB.
_MAX_MATRIX_DIM = 2000


def count_co_occurrences(sets: DataFrame) -> DataFrame:
    """Count the ``sets`` containing each (``item``, ``other``) pair, including self-pairs."""
    item_type = _get_item_type(sets)
    partial_counts = sets.select("items").mapInArrow(
        _count_item_pairs, f"item {item_type}, other {item_type}, sets bigint"
    )
    return partial_counts.groupBy("item", "other").agg(F.sum("sets").alias("sets"))


def _get_item_type(sets: DataFrame) -> str:
    return sets.schema["items"].dataType.elementType.simpleString()


def _count_item_pairs(batches: Batches) -> Batches:
    for batch in batches:
        items = distinct_items(batch)
        if len(items) > _MAX_MATRIX_DIM and len(batch) > 1:
            yield from _count_item_pairs(split_into_blocks(batch, len(batch) // 2))
            continue
        membership = build_membership_matrix(batch, items)
        counts = (membership.T @ membership).astype(np.int64)
        rows, cols = counts.nonzero()
        yield pa.record_batch(
            {
                "item": items.take(rows),
                "other": items.take(cols),
                "sets": counts[rows, cols],
            }
        )


def recommend_items(
    sets: DataFrame, top_k: int, sets_per_block: int = 2000
) -> DataFrame:
    """Recommend ``top_k`` new items for each (id, items) row, returned as (id, place, item).

    An item's score is the sum of its cosine similarities to the set's items, based on co-occurrence
    (Deshpande and Karypis, 2004). Ties go to the more popular item. Sets are hash-partitioned into
    blocks of about ``sets_per_block``, and each block receives similarities only for its own items.
    """

    def recommend(block: pa.Table, candidates: pa.Table) -> pa.Table:
        return _top_recommendations(block, candidates, top_k)

    sets = materialize(sets.select(col("id").cast("bigint"), "items"))
    pair_counts = materialize(count_co_occurrences(sets))
    popularity = pair_counts.where("item = other").select("item", "sets")
    ranked = with_sequence(popularity, [desc("sets"), "item"], "rank")
    similarities = (
        pair_counts.join(
            ranked.selectExpr("item AS other", "sets AS other_sets"), "other"
        )
        .join(ranked.selectExpr("item", "rank", "sets AS item_sets"), "item")
        .selectExpr(
            "other",
            "item",
            "rank",
            "sets / sqrt(other_sets) / sqrt(item_sets) AS score",
        )
    )
    block_expr = f"pmod(xxhash64(id), {sets.count() // sets_per_block + 1}) AS block"
    related = (
        sets.selectExpr(block_expr, "explode(items) AS other")
        .distinct()
        .join(similarities, "other")
    )
    # Include enough of the most popular items as a fallback for sets with too few related items.
    fallback = (
        sets.groupBy(expr(block_expr))
        .agg(F.max(size("items")).alias("most"))
        .selectExpr("block", f"explode(sequence(0, most + {top_k})) AS rank")
        .join(ranked.drop("sets"), "rank")
    )
    candidates = related.unionByName(fallback, allowMissingColumns=True).groupBy(
        "block"
    )
    return (
        sets.selectExpr("*", block_expr)
        .groupBy("block")
        .cogroup(candidates)
        .applyInArrow(recommend, f"id bigint, place int, item {_get_item_type(sets)}")
    )


def _top_recommendations(sets: pa.Table, candidates: pa.Table, top_k: int) -> pa.Table:
    """Return the ``top_k`` highest-scoring new items for each set in a block.

    Each row of ``candidates`` has an ``item``, its popularity ``rank``, and the similarity
    ``score`` contributed by the ``other`` item.
    """
    _, first_rows, item_indices = np.unique(
        candidates["rank"].to_numpy(), return_index=True, return_inverse=True
    )
    items = candidates["item"].take(first_rows).to_pylist()
    similarities = candidates["score"].to_numpy()
    others = candidates.select(["other"]).to_pandas(integer_object_nulls=True)
    rows_by_other = others.groupby("other").indices
    results = []
    for set_id, set_items in zip(
        sets["id"].to_pylist(), map(set, sets["items"].to_pylist())
    ):
        rows = np.concatenate(
            [np.zeros(0, int), *(rows_by_other[item] for item in sorted(set_items))]
        )
        scores = np.bincount(item_indices[rows], similarities[rows], len(items)).round(
            9
        )
        top_indices = np.argsort(-scores, kind="stable")[: len(set_items) + top_k]
        new_items = [items[i] for i in top_indices if items[i] not in set_items][:top_k]
        results += [
            {"id": set_id, "place": n, "item": item}
            for n, item in enumerate(new_items, start=1)
        ]
    schema = pa.schema(
        {"id": pa.int64(), "place": pa.int32(), "item": candidates["item"].type}
    )
    return pa.Table.from_pylist(results, schema)
