"""Graph algorithms on edge DataFrames. Each iteration is saved to the shared checkpoint folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit

from matchlake.operators.joins import join_summary
from matchlake.session import cached, materialize, staged, successive_tables

_EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected (source, target) edges with its ``component``'s minimum id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shrink even long chains geometrically. The neighbours of a
    high-degree node are never collected: each step is a per-node minimum followed by a join.
    """
    pairs = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    with staged(pairs.distinct()) as pairs, successive_tables() as checkpoint:
        links = pairs.filter("high > low")
        while not _is_star_forest(links):
            links = checkpoint(_small_star(_large_star(links)))
        nodes = pairs.selectExpr("explode(array(high, low)) AS node")
        labels = nodes.selectExpr("node", "node AS other").union(
            links.select("high", "low")
        )
        return materialize(
            labels.groupBy("node").agg(F.min("other").alias("component"))
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return join_summary(edges, min_neighbors, "low", "left").selectExpr(
        "high", "nvl(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        join_summary(edges, min_neighbors, "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only larger neighbours or a single smaller one."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_high)")
    roles = endpoints.groupBy("node").agg(
        expr("sum(is_high) + max(1 - is_high) AS roles")
    )
    return roles.filter("roles > 1").isEmpty()


def _build_sharded_edges(edges: DataFrame, edges_per_shard: int) -> DataFrame:
    """Return each distinct edge with its ``share`` of the source's out-degree and its ``shard``.

    A source has one shard per ``edges_per_shard`` edges; ``target_shards`` is the target's shard
    count. Each source also gets a zero-weight self-loop, so that every node appears as a target.
    """
    sources = edges.groupBy("source").agg(
        count("*").alias("total"), ceil(count("*") / edges_per_shard).alias("shards")
    )
    targets = sources.selectExpr("source AS target", "shards AS target_shards")
    links = edges.groupBy("source", "target").agg(count("*").alias("weight"))
    links = links.unionByName(
        sources.selectExpr("source", "source AS target", "0 AS weight")
    )
    links = join_summary(
        join_summary(links, sources, "source"), targets, "target", "left"
    )
    return links.selectExpr(
        "source",
        "target",
        "weight / total AS share",
        "pmod(xxhash64(target), shards) AS shard",
        "nvl(target_shards, 1) AS target_shards",
    )


def _aggregate_by_target(edges: DataFrame, incoming_score: Column) -> DataFrame:
    return edges.groupBy(expr("target AS node")).agg(
        F.max("target_shards").alias("shards"), incoming_score.alias("received")
    )


def page_rank(
    edges: DataFrame, iterations: int, damping: float, edges_per_shard: int = 10_000
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from (source, target) edges.

    Duplicate edges add weight. Dangling nodes distribute their score evenly across all nodes, so
    scores sum to 1. Edges are partitioned once, with high-degree nodes split across several shards,
    and only scores are shuffled after that.
    """
    links = materialize(_build_sharded_edges(edges, edges_per_shard))
    node_count, link_count = links.selectExpr(
        "count(DISTINCT target)", "count(*)"
    ).first()
    if node_count == 0:
        return links.selectExpr("target AS node", "share AS score")
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        link_count // _EDGES_PER_TASK,
    )

    scores = _aggregate_by_target(links, lit(0.0)).withColumn(
        "score", lit(1 / node_count)
    )
    with cached(links.repartition(n_partitions, "source", "shard")) as partitioned:
        for _ in range(iterations):
            shard_scores = scores.selectExpr(
                "node AS source", "score", "explode(sequence(0, shards - 1)) AS shard"
            )
            contribs = partitioned.join(
                shard_scores.hint("shuffle_hash"), ["source", "shard"]
            )
            nodes = materialize(
                _aggregate_by_target(contribs, damping * expr("sum(share * score)"))
            )
            # Distribute the remaining mass (teleportation and dangling nodes) uniformly.
            residual_mass = 1 - nodes.agg(F.sum("received")).first()[0]
            scores = nodes.withColumn(
                "score", col("received") + residual_mass / node_count
            )
    return scores.select("node", "score")
