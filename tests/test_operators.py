"""Test the generic operators with many small partitions and skewed keys."""

import random
from collections import Counter
from itertools import combinations, groupby, product

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import avg, desc, lag, lit, row_number, spark_partition_id

from matchlake.operators.co_occurrence import count_co_occurrences, recommend_items
from matchlake.operators.constraints import count_constraint_violations
from matchlake.operators.graph import connected_components, page_rank
from matchlake.operators.itemsets import find_frequent_itemsets
from matchlake.operators.joins import join_summary, left_join_salting_nulls
from matchlake.operators.merge import fill_surrogate_keys, build_upsert_rows
from matchlake.operators.nearest_sets import find_nearest_sets
from matchlake.operators.ordered import (
    as_of_join,
    collapse_runs,
    ordered_window,
    with_sequence,
)
from matchlake.session import overriding
from tests.brute_force import group_by
from tests.support import assert_rows, collect_dicts, collect_sorted_tuples


@pytest.fixture(autouse=True)
def many_partitions(spark):
    conf = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, conf):
        yield


@pytest.fixture
def timeline(spark):
    """Return 600 (key, time, value) rows, half with key 0, containing runs of equal values."""
    return spark.range(600).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 31 END AS key",
        "id AS time",
        """CASE WHEN id BETWEEN 200 AND 400 THEN 5
                WHEN id % 13 > 0 THEN pmod(hash(id DIV 5), 2) END AS value""",
    )


def test_with_sequence_has_no_gaps(timeline):
    numbered_df = with_sequence(timeline, [desc("time")], "n")
    assert collect_sorted_tuples(numbered_df, "n", "time") == [
        (n, 599 - n) for n in range(600)
    ]


@pytest.mark.parametrize("block_rows", [3, 50])
def test_ordered_window_matches_native_window(timeline, block_rows):
    def build_window_columns(window):
        return {
            "before": lag("time").over(window),
            "recent": avg("value").over(window.rowsBetween(-10, -1)),
        }

    window = Window.partitionBy("key").orderBy("time")
    expected = timeline.withColumns(
        {**build_window_columns(window), "n": row_number().over(window)}
    )
    result = ordered_window(
        timeline,
        ["key"],
        ["time"],
        row_number="n",
        columns=build_window_columns,
        look_back=10,
        block_rows=block_rows,
    )
    assert_rows(result, collect_dicts(expected))


def test_collapse_runs_merges_runs_across_partitions(timeline):
    expected = []
    for key, rows in group_by(collect_dicts(timeline), lambda row: row["key"]).items():
        runs = [list(run) for _, run in groupby(rows, lambda row: row["value"])]
        expected += [
            {
                "key": key,
                "start": run[0]["time"],
                "end": run[-1]["time"],
                "length": len(run),
                "is_final": run is runs[-1],
            }
            for run in runs
        ]
    result = collapse_runs(
        timeline, ["key"], ["time"], lambda a, b: a["value"].eqNullSafe(b["value"])
    )
    assert_rows(
        result.selectExpr(
            "key", "first.time AS start", "last.time AS end", "length", "is_final"
        ),
        expected,
    )


def test_as_of_join_forward_fills_across_partitions(timeline):
    observations_df = timeline.filter("time % 170 < 6 AND time > 2")
    events_df = timeline.selectExpr(
        "time AS event", "key", "nullif(time DIV 4 * 4, 100) AS time"
    )
    observations = collect_dicts(observations_df)

    def get_value_as_of(event):
        prior_values = [
            row["value"]
            for row in observations
            if None not in event.values()
            and row["key"] == event["key"]
            and row["time"] <= event["time"]
        ]
        return prior_values[-1] if prior_values else None

    expected = [
        event | {"value": get_value_as_of(event)} for event in collect_dicts(events_df)
    ]
    assert_rows(as_of_join(events_df, observations_df, ["key"], "time"), expected)


def test_salted_join_distributes_null_keys_across_partitions(spark):
    left_df = spark.range(400).selectExpr("if(id < 390, NULL, id) AS key", "id AS a")
    right_df = spark.range(30).selectExpr(
        "if(id < 25, NULL, 370 + id) AS key", "id AS b"
    )
    joined_df = left_join_salting_nulls(left_df, right_df.hint("merge"), "key")

    assert collect_sorted_tuples(joined_df, "key", "a", "b") == collect_sorted_tuples(
        left_df.join(right_df, "key", "left")
    )
    partition_sizes = Counter(
        collect_sorted_tuples(joined_df.select(spark_partition_id()))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_join_summary_splits_skewed_partition(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "hash(id)"
    )
    joined_df = join_summary(df, df.groupBy("key").count(), "key")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with overriding(spark, skew_join_conf):
        rows = collect_dicts(joined_df.withColumn("task", spark_partition_id()))
    assert (
        len(rows) == 60_000
        and max(Counter(row["task"] for row in rows).values()) < 6000
    )


def test_upsert_overwrites_with_null_and_preserves_existing_nulls(spark):
    target_df = spark.sql(
        "VALUES (1, 'old', false), (2, 'old', NULL), (NULL, 'old', false) AS t(key, text, flag)"
    )
    batch_df = spark.sql(
        "VALUES (1, NULL), (2, 'new'), (3, 'new'), (NULL, 'new') AS t(key, text)"
    )
    assert collect_sorted_tuples(
        build_upsert_rows(target_df, batch_df, ["key"], on_insert={"flag": lit(True)})
    ) == [
        (None, "new", True),
        (1, None, False),
        (2, "new", None),
        (3, "new", True),
    ]


def test_surrogate_keys_are_distinct_and_do_not_depend_on_partitioning(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 100, id + 1, NULL) AS sk")
    keys = dict(collect_sorted_tuples(fill_surrogate_keys(df, "sk", 100, ["id"])))

    assert len(set(keys.values())) == 20_000
    assert all(sk == n + 1 if n < 100 else sk > 100 for n, sk in keys.items())
    assert keys == dict(
        collect_sorted_tuples(fill_surrogate_keys(df.repartition(7), "sk", 100, ["id"]))
    )


def test_constraint_violations(spark):
    df = spark.sql(
        "VALUES (1, 'abc'), (1, '😀😀'), (1, NULL), (NULL, ''), (NULL, 'abcd') AS t(id, name)"
    )
    violations_df = count_constraint_violations(
        df, ["id", "name"], {"name": 2}, [["id"], ["id", "name"]]
    )
    assert collect_sorted_tuples(violations_df) == [
        ("max_length", "name", 2),
        ("not_null", "id", 2),
        ("not_null", "name", 1),
        ("unique", "id", 2),
        ("unique", "id,name", 0),
    ]


def test_connected_components_handles_long_chains_hubs_and_self_loops(spark):
    shuffled = random.Random(2).sample(range(1000, 1300), 300)
    edges = [
        *((n, n + 1) for n in range(300)),
        *zip(shuffled, shuffled[1:]),
        *((2500, n) for n in range(2000, 2300)),
        (-1, -1),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "source bigint, target bigint")
    )
    nodes = sorted({node for edge in edges for node in edge})
    assert collect_sorted_tuples(components_df) == [
        (node, max(node // 1000 * 1000, -1)) for node in nodes
    ]


def test_page_rank_is_the_same_with_sharded_hubs(spark):
    edges_df = spark.range(200).selectExpr(
        "if(id < 100, 0, id % 17) AS source", "id % 41 AS target"
    )
    unsharded_df, sharded_df = (
        page_rank(edges_df, 3, 0.85, shard_size) for shard_size in (1000, 4)
    )
    assert_rows(sharded_df, collect_dicts(unsharded_df))


def test_find_frequent_itemsets_handles_large_basket(spark):
    rng = random.Random(3)
    small_baskets = [rng.sample(range(9), rng.randint(1, 6)) for _ in range(60)]
    counts = Counter(
        s
        for basket in small_baskets
        for n in range(2, 6)
        for s in combinations(sorted(basket), n)
    )
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in [*small_baskets, list(range(150))]], "items array<int>"
    )

    actual = {
        tuple(row["itemset"]): row["count"]
        for row in collect_dicts(find_frequent_itemsets(baskets_df, 3, 5))
    }
    assert actual == {
        itemset: count + 1 for itemset, count in counts.items() if count >= 2
    }


def test_find_nearest_sets_iterates_until_convergence(spark):
    rng = random.Random(4)
    sets = (
        [set(rng.sample(range(40), 6)) for _ in range(200)] + [{50, 51}] * 100 + [{99}]
    )
    sets_df = spark.createDataFrame(
        [(n, list(s)) for n, s in enumerate(sets)], "id bigint, items array<int>"
    )

    neighbors = collect_dicts(find_nearest_sets(sets_df, 3, block_rows=8))

    optimal_total = sum(
        sum(sorted(len(a & b) / len(a | b) for m, b in enumerate(sets) if m != n)[-3:])
        for n, a in enumerate(sets)
    )
    assert (
        0.97 * optimal_total
        <= sum(row["similarity"] for row in neighbors)
        <= optimal_total + 1e-9
    )
    assert_rows(find_nearest_sets(sets_df.repartition(5), 3, block_rows=8), neighbors)


def test_co_occurrence_counts_when_items_exceed_matrix_size(spark):
    sets_df = spark.range(0, 2500, 1, 1).selectExpr("array(id, id + 1, -1L) AS items")
    pair_counts = Counter(
        pair for n in range(2500) for pair in product([n, n + 1, -1], repeat=2)
    )
    assert collect_sorted_tuples(count_co_occurrences(sets_df)) == sorted(
        (*pair, n) for pair, n in pair_counts.items()
    )


def test_recommendations_match_reference_cosine_ranking_for_any_block_size(spark):
    rng = random.Random(5)
    sets = [rng.sample(range(12), rng.randint(1, 5)) for _ in range(80)] + [
        [20],
        list(range(11)),
    ]
    sets_df = spark.createDataFrame(
        list(enumerate(sets)), "id bigint, items array<int>"
    )

    pair_counts = Counter(pair for items in sets for pair in product(items, repeat=2))

    def get_sort_key(basket, item):
        cosines = (
            pair_counts[item, b] / (pair_counts[b, b] * pair_counts[item, item]) ** 0.5
            for b in basket
        )
        return -round(sum(cosines), 9), -pair_counts[item, item], item

    expected = [
        (n, rank, item)
        for n, basket in enumerate(sets)
        for rank, (*_, item) in enumerate(
            sorted(
                get_sort_key(basket, item) for item in {*range(12), 20} - set(basket)
            )[:4],
            start=1,
        )
    ]
    for block_size in (1, 2000):
        assert (
            collect_sorted_tuples(recommend_items(sets_df, 4, block_size)) == expected
        )
