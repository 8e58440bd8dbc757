"""Frequent itemset mining over baskets, such as the heroes played by a side or an account."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchlake.operators.merge import semi_join
from matchlake.operators.unions import union_all
from matchlake.session import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return the itemsets of size 2 to ``max_size`` that occur in at least ``min_count`` baskets.

    ``baskets`` must have an ``items`` array without duplicates. Each result row has a sorted
    ``itemset`` and its ``count``. As in Apriori (Agrawal and Srikant, 1994), only frequent itemsets
    are extended, one item at a time, so a large basket is never expanded into all its subsets.
    Candidate counts are partially aggregated within each task before the shuffle.
    """
    candidates = baskets.selectExpr(
        "slice(items, 1, 0) AS itemset", "sort_array(items) AS later"
    )
    candidates = _extend_itemsets(candidates)
    levels = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(candidates)
        frequent = materialize(
            candidates.groupBy("itemset").count().filter(col("count") >= min_count)
        )
        levels.append(frequent)
        if frequent.isEmpty():
            break
        candidates = semi_join(
            candidates.filter("size(later) > 0"), frequent, ["itemset"]
        )
    return union_all(levels)


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each ``itemset`` by one item, emitting a row per remaining item in ``later``."""
    return itemsets.selectExpr("*", "posexplode(later) AS (nth, item)").selectExpr(
        "concat(itemset, array(item)) AS itemset",
        "slice(later, nth + 2, size(later)) AS later",
    )
