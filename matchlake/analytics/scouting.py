"""Scouting: playing style clusters, player similarity and hero recommendations.

The anonymous account id is shared by many players, so it is excluded here.
"""

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    lit,
    size,
)

from matchlake.analytics.win_models import DEFAULT_CUTOFF
from matchlake.functions.matches import is_identified_account, starts_before
from matchlake.operators.co_occurrence import recommend_items
from matchlake.operators.merge import semi_join
from matchlake.operators.nearest_sets import find_nearest_sets
from matchlake.session import run_in_parallel, materialize
from matchlake.sources.warehouse import Warehouse

STYLE_MEASURES = [
    "kills",
    "deaths",
    "assists",
    "gold_per_min",
    "xp_per_min",
    "last_hits",
    "denies",
    "hero_damage",
]
_MIN_PLAYS = 5
_MIN_HEROES = 5
_KMEANS_STARTS = 3


def _collect_hero_pools(plays: DataFrame) -> DataFrame:
    valid_plays = plays.filter(is_identified_account() & col("hero_id").isNotNull())
    return valid_plays.groupBy(col("account_id").alias("id")).agg(
        collect_set("hero_id").alias("items")
    )


def similar_hero_pools(
    spark: SparkSession, input_dir: str, *, places: int = 5
) -> DataFrame:
    """Find the nearest neighbours by hero pool among accounts with at least five heroes.

    ``similarity`` is the exact Jaccard index. The search is approximate; see ``find_nearest_sets``.
    """
    pools = _collect_hero_pools(Warehouse(spark, input_dir).read("match_stage"))
    neighbours = find_nearest_sets(pools.filter(size("items") >= _MIN_HEROES), places)
    return neighbours.toDF("account_id", "place", "other_account_id", "similarity")


def hero_recommendations(
    spark: SparkSession,
    input_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    places: int = 5,
) -> DataFrame:
    """Recommend unplayed heroes to each account, using all accounts' plays before ``cutoff``."""
    warehouse = Warehouse(spark, input_dir)
    training = warehouse.read("match_league_stag").filter(starts_before(cutoff))
    pools = _collect_hero_pools(
        semi_join(warehouse.read("match_stage"), training, ["match_id"])
    )
    return recommend_items(pools, places).toDF("account_id", "place", "hero_id")


def _standardize_profiles(profiles: DataFrame) -> DataFrame:
    """Scale each measure to zero mean and unit variance across accounts, or to 0 if constant."""
    stats = profiles.selectExpr(
        *(
            f"struct(avg({m}), if(min({m}) < max({m}), 1 / stddev_pop({m}), 0))"
            for m in STYLE_MEASURES
        )
    ).first()
    z_scores = (
        f"({m} - {mean}D) * {scale}D AS {m}"
        for m, (mean, scale) in zip(STYLE_MEASURES, stats)
    )
    return profiles.selectExpr("account_id", "plays", *z_scores)


def _assign_style_clusters(profiles: DataFrame, styles: int) -> DataFrame:
    """Add a ``style`` label from the lowest-cost k-means run, numbered in centroid sort order."""
    points = profiles.withColumn("features", array_to_vector(array(*STYLE_MEASURES)))
    fit_tasks = [
        partial(KMeans(k=styles, seed=seed).fit, points)
        for seed in range(_KMEANS_STARTS)
    ]
    models = run_in_parallel(profiles.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    style_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(points).withColumn(
        "style", style_ids[col("prediction")]
    )


def player_style_clusters(
    spark: SparkSession, input_dir: str, *, styles: int = 5
) -> DataFrame:
    """Cluster accounts into playing styles with k-means on their standardized average statistics.

    Only plays with all eight measures count, and an account needs at least five such plays.
    ``distance`` is the Euclidean distance from an account to its cluster centroid.
    """
    plays = (
        Warehouse(spark, input_dir).read("match_stage").filter(is_identified_account())
    )
    profiles = materialize(
        plays.dropna(subset=STYLE_MEASURES)
        .distinct()
        .groupBy("account_id")
        .agg(count("*").alias("plays"), *(avg(m).alias(m) for m in STYLE_MEASURES))
        .filter(col("plays") >= _MIN_PLAYS)
    )
    if profiles.isEmpty():
        return profiles.selectExpr(
            "account_id", "plays", "0 AS style", "0D AS distance"
        )

    clustered = _assign_style_clusters(_standardize_profiles(profiles), styles)
    centroids = clustered.groupBy("style").agg(
        *(avg(m).alias(f"mean_{m}") for m in STYLE_MEASURES)
    )
    sum_of_squares = " + ".join(f"power({m} - mean_{m}, 2)" for m in STYLE_MEASURES)
    # There is one centroid per style, so this broadcast does not grow with the data.
    return clustered.join(broadcast(centroids), "style").selectExpr(
        "account_id", "plays", "style", f"sqrt({sum_of_squares}) AS distance"
    )
