"""Win probability models that train on matches before a cutoff and score the later ones."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asinh,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    try_element_at,
    when,
)

from matchlake.analytics.heroes import heroes_per_side
from matchlake.analytics.timelines import gold_leads
from matchlake.functions.binding import with_computed_column
from matchlake.functions.json_values import parse_scalar_array
from matchlake.functions.matches import starts_before
from matchlake.session import materialize
from matchlake.sources.warehouse import Warehouse

DEFAULT_CUTOFF = datetime(2023, 4, 1)

_PROBABILITY_COLUMN = "radiant_win_probability"
_MINUTES = (10, 20, 30)
_TREND_MINUTES = 5
# The largest vocabulary size Spark accepts, so that no hero is dropped.
_MAX_VOCAB_SIZE = 2**31 - 1


def _predict(train_df: DataFrame, test_df: DataFrame, prior_rows: float) -> DataFrame:
    """Fit a logistic regression of ``radiant_win`` on ``features`` and score ``test_df``.

    L2 regularization shrinks the weights toward 0 like ``prior_rows`` pseudo-observations, so its
    effect decreases as the training set grows. The probability is rounded because its last digits
    depend on the order in which partial sums are merged.
    """
    labelled_df = materialize(
        train_df.selectExpr("features", "double(radiant_win) AS label")
    )
    estimator = LogisticRegression(
        fitIntercept=False,
        standardization=False,
        regParam=prior_rows / labelled_df.count(),
    )
    probability = F.round(vector_to_array(col("probability"))[1], 9)
    clipped = least(greatest(probability, lit(1e-9)), lit(1 - 1e-9))
    return (
        estimator.fit(labelled_df)
        .transform(test_df)
        .withColumn(_PROBABILITY_COLUMN, clipped)
    )


def _is_before_cutoff(cutoff: datetime) -> Column:
    return starts_before(cutoff).alias("is_early")


def _draft_terms(side: str, other: str) -> Column:
    """Encode a draft as feature terms from the perspective of ``side``."""
    return expr(f"""concat(
        array('as {side}'),
        transform({side}, hero -> 'with ' || hero),
        transform({other}, hero -> 'against ' || hero)
    ) AS terms""")


def draft_win_model(
    spark: SparkSession, input_dir: str, *, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Score matches from ``cutoff`` onward with a logistic regression on their ten heroes alone.

    Each training match is mirrored from Dire's perspective so that a hero has the same weight on
    either side. Matches without five distinct heroes per side are excluded.
    """
    warehouse = Warehouse(spark, input_dir)
    matches = warehouse.read("match_league_stag").filter("start_time IS NOT NULL")
    drafts = materialize(
        heroes_per_side(warehouse.read("match_stage"))
        .filter("size(radiant) = 5 AND size(dire) = 5")
        .join(matches, "match_id")
        .select("match_id", "radiant", "dire", "radiant_win", _is_before_cutoff(cutoff))
    )
    train_df = drafts.filter("is_early AND radiant_win IS NOT NULL")
    test_df = drafts.filter("NOT is_early").select("*", _draft_terms("radiant", "dire"))
    if train_df.isEmpty():
        return test_df.select(
            "match_id", "radiant_win", lit(0.5).alias(_PROBABILITY_COLUMN)
        )

    augmented_df = train_df.select(
        _draft_terms("radiant", "dire"), "radiant_win"
    ).union(train_df.select(_draft_terms("dire", "radiant"), ~col("radiant_win")))
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )
    encoder = vectorizer.fit(augmented_df)
    predictions = _predict(
        encoder.transform(augmented_df), encoder.transform(test_df), prior_rows=50
    )
    return predictions.select("match_id", "radiant_win", _PROBABILITY_COLUMN)


def _lead_at(leads_column: str, minute: Column) -> Column:
    """Return the last non-null lead up to ``minute`` (0 if none), asinh-scaled to damp outliers."""
    non_null_leads = array_compact(F.slice(leads_column, 1, minute + 1))
    return asinh(coalesce(try_element_at(non_null_leads, lit(-1)), lit(0)) / 5000)


def _build_minute_features(minute: Column) -> Column:
    """Build a bias term plus three features per minute, zeroed for all but the row's minute."""
    gold = _lead_at("gold", minute)
    features = array(
        gold, _lead_at("xp", minute), gold - _lead_at("gold", minute - _TREND_MINUTES)
    )
    feature_blocks = (
        when(minute == m, features).otherwise(lit([0.0] * 3)) for m in _MINUTES
    )
    return array_to_vector(concat(lit([1.0]), *feature_blocks)).alias("features")


def live_win_model(
    spark: SparkSession, input_dir: str, *, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Score matches from ``cutoff`` onward at minutes 10, 20 and 30, using the leads so far.

    A logistic regression fits separate weights at each of the three minutes for the gold lead,
    the experience lead and the recent change in gold lead.
    """
    matches = Warehouse(spark, input_dir).read("match_league_stag")
    matches = matches.filter("start_time IS NOT NULL AND radiant_gold_adv IS NOT NULL")
    matches = with_computed_column(matches, "gold", gold_leads())
    matches = with_computed_column(
        matches, "xp", parse_scalar_array(col("radiant_xp_adv"), "int")
    )
    minute = col("minute")
    features_df = materialize(
        matches.withColumn("minute", explode(lit(list(_MINUTES))))
        .select(
            "match_id",
            "minute",
            get("gold", minute).alias("gold_lead"),
            "radiant_win",
            _is_before_cutoff(cutoff),
            _build_minute_features(minute),
        )
        .filter("gold_lead IS NOT NULL")
    )
    train_df = features_df.filter("is_early AND radiant_win IS NOT NULL")
    test_df = features_df.filter("NOT is_early")
    if train_df.isEmpty():
        predictions = test_df.withColumn(_PROBABILITY_COLUMN, lit(0.5))
    else:
        predictions = _predict(train_df, test_df, prior_rows=5)
    return predictions.select(
        "match_id", "minute", "gold_lead", "radiant_win", _PROBABILITY_COLUMN
    )
