"""Approximate nearest neighbour search by Jaccard similarity, without comparing all pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, expr

from matchlake.operators.ordered import with_sequence
from matchlake.operators.set_blocks import distinct_items, build_membership_matrix
from matchlake.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_PAIR_SCHEMA = "id bigint, other_id bigint, similarity double"


def find_nearest_sets(
    sets: DataFrame,
    k: int,
    min_gain: float = 0.004,
    max_sweeps: int = 64,
    block_rows: int = 1024,
) -> DataFrame:
    """Find up to ``k`` nearest overlapping sets for each (id, items) row.

    Sorting by MinHash signature places similar sets close together (Bawa et al., "LSH Forest",
    2005), and sets are compared within each block of that order. Similarities are exact, but a
    neighbour can be missed, so each sweep uses a new hash seed. The search stops once the relative
    gain in total similarity is at most ``min_gain``, or after ``max_sweeps`` sweeps.

    Returns (id, place, other_id, similarity), where ``place`` is the neighbour's rank.
    """
    sets = materialize(sets.select(col("id").cast("bigint"), "items"))
    neighbours, total_similarity = None, 0.0
    for sweep in range(max_sweeps):
        pairs = _run_sweep(sets, sweep, k, block_rows)
        if neighbours is not None:
            pairs = pairs.unionByName(neighbours.drop("place"))
        neighbours = materialize(_top_pairs_per_set(pairs, k))
        previous_total = total_similarity
        total_similarity = _sum_similarity(neighbours)
        if total_similarity - previous_total <= min_gain * total_similarity:
            break
    return neighbours.select("id", "place", "other_id", "similarity")


def _top_pairs_per_set(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct pairs for each set, ranked by similarity."""
    rank = dense_rank().over(
        Window.partitionBy("id").orderBy(desc("similarity"), "other_id")
    )
    return pairs.withColumn("place", rank).filter(f"place <= {k}").distinct()


def _sum_similarity(pairs: DataFrame) -> float:
    return round(pairs.agg(F.sum("similarity")).first()[0] or 0, 6)


def _run_sweep(sets: DataFrame, seed: int, k: int, block_rows: int) -> DataFrame:
    """Sort the sets by a seeded MinHash signature and find nearest neighbours within each block.

    Blocks are assigned by row number, so they do not depend on the input partitioning.
    """

    def find_neighbours(block: pa.Table) -> pa.Table:
        return _find_nearest_in_block(block.sort_by("id"), k)

    signature = expr(f"sort_array(transform(items, item -> hash(item, {seed})))")
    return (
        with_sequence(
            sets.withColumn("signature", signature), ["signature", "id"], "row"
        )
        .selectExpr("id", "items", f"row DIV {block_rows} AS block")
        .groupBy("block")
        .applyInArrow(find_neighbours, _PAIR_SCHEMA)
    )


def _find_nearest_in_block(sets: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` nearest neighbours for each set in a block, breaking ties by row order."""
    membership = build_membership_matrix(sets, distinct_items(sets))
    intersections = membership @ membership.T
    sizes = pc.list_value_length(sets["items"]).to_numpy()
    ids = sets["id"].to_numpy()
    unions = np.add.outer(sizes, sizes, dtype=intersections.dtype) - intersections
    intersections[ids[:, None] == ids] = 0

    scores = intersections / unions
    row_indices = np.arange(len(sets))
    top_indices = []
    for _ in range(min(k, len(sets))):
        top_indices.append(scores.argmax(axis=1))
        scores[row_indices, top_indices[-1]] = -1
    rows = np.tile(row_indices, len(top_indices))
    columns = np.concatenate(top_indices)
    similarity = np.divide(
        intersections[rows, columns], unions[rows, columns], dtype=np.float64
    )
    pairs = {"id": ids[rows], "other_id": ids[columns], "similarity": similarity}
    return pa.table(pairs).filter(similarity > 0)
