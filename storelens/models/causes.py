"""Predict the cause of shrinkage incidents recorded without a valid cause code."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    floor,
    lit,
    log2,
    signum,
    when,
)

from storelens.functions.text import normalise_upper
from storelens.operators.joins import lookup_join, flag_known_keys
from storelens.schema import Star
from storelens.sources.scratch import checkpoint_rows

CAUSES = ("STOLEN", "EXPIRED", "BROKEN", "MISCOUNT", "SHORT_DELIVERY")
FEATURES = ("detected_by", "category", "value_band", "units_band")

# Smoothing pseudo-count for each feature value, split across causes by their prior probabilities.
PRIOR_INCIDENTS = 20


def shrinkage_cause_classifier(
    star: Star, train_before: date, causes: Sequence[str] = CAUSES
) -> DataFrame:
    """Predict a cause and confidence for every incident outside the training set.

    The training set is the incidents with a known cause dated before ``train_before``. Later ones
    keep their ``known_cause`` in the result, so they can be used to measure accuracy. The model is
    count-based naive Bayes, so fitting is deterministic and takes a single aggregation.
    """
    incidents = _build_incident_features(star, train_before, causes)
    train_df = incidents.filter("trains")
    scoring_df = incidents.filter("NOT trains")
    cause_counts = dict(sorted(train_df.groupBy("known_cause").count().collect()))
    if not cause_counts:
        null_predictions = (
            "string(NULL) AS predicted_cause",
            "double(NULL) AS confidence",
        )
        return scoring_df.selectExpr("shrinkage_id", "known_cause", *null_predictions)

    priors = {
        cause: count / sum(cause_counts.values())
        for cause, count in cause_counts.items()
    }
    model = checkpoint_rows(_compute_likelihood_ratios(train_df, priors))
    scores = [lit(prior) for prior in priors.values()]
    for feature in FEATURES:
        lifts_df = model.filter(col("feature") == feature).select(
            col("value").alias(feature), col("lifts").alias(f"{feature}_lifts")
        )
        scoring_df = lookup_join(scoring_df, lifts_df, feature, "left")
        lifts = col(f"{feature}_lifts")
        scores = [
            score * coalesce(lifts[i], lit(1.0)) for i, score in enumerate(scores)
        ]

    max_score = array_max("odds")
    predicted_cause = element_at(
        lit(list(priors)), array_position("odds", max_score).cast("int")
    )
    total_score = sum(col("odds")[i] for i in range(len(priors)))
    return scoring_df.withColumn("odds", array(*scores)).select(
        "shrinkage_id",
        "known_cause",
        predicted_cause.alias("predicted_cause"),
        (max_score / total_score).alias("confidence"),
    )


def _build_incident_features(
    star: Star, train_before: date, causes: Sequence[str]
) -> DataFrame:
    def to_log2_band(amount_col: str) -> Column:
        return floor(
            signum(amount_col) * log2(1 + F.abs(col(amount_col).cast("double")))
        )

    training_dates = star.dim_date.filter(col("full_date") < lit(train_before))
    incidents = flag_known_keys(
        star.fact_shrinkage, training_dates, "date_id", "is_early"
    )
    categories = star.dim_product.select("product_id", "category")
    cause = normalise_upper("cause_code")
    return (
        lookup_join(incidents, categories, "product_id", "left")
        .withColumn("known_cause", when(cause.isin(*causes), cause))
        .withColumns(
            {
                "trains": col("is_early") & col("known_cause").isNotNull(),
                "value_band": to_log2_band("shrinkage_value").cast("string"),
                "units_band": to_log2_band("shrinkage_units").cast("string"),
            }
        )
    )


def _compute_likelihood_ratios(
    train_df: DataFrame, priors: Mapping[str, float]
) -> DataFrame:
    """Compute each cause's smoothed lift, P(cause | value) / P(cause), for every feature value."""

    def compute_lift(cause: str, prior: float) -> Column:
        smoothed_count = count_if(col("known_cause") == cause) + PRIOR_INCIDENTS * prior
        return smoothed_count / (F.count("*") + PRIOR_INCIDENTS) / prior

    return (
        train_df.unpivot("known_cause", list(FEATURES), "feature", "value")
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(
            array(
                *(compute_lift(cause, prior) for cause, prior in priors.items())
            ).alias("lifts")
        )
    )
