"""Unusual stock loss, judged against each store's own history and never the chain's.

Everything here works on ``weekly_shrinkage``, so a store's window or array holds one row per
calendar week however many incidents it had. Weeks without incidents are skipped, not zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from storelens.functions.labels import ALERT_LEVELS, alert_level
from storelens.functions.moments import Baseline, moments_over
from storelens.functions.money import decimal_literal, money_sum
from storelens.operators.joins import lookup_join
from storelens.operators.ranking import first_per_key
from storelens.operators.shrinkage import weekly_shrinkage
from storelens.schema import STORE_WEEK, WEEK, Star

LOOKBACK_WEEKS = 12
MIN_HISTORY_WEEKS = 4
HIGH_LEVELS = ("CRITICAL", "HIGH", "ELEVATED")

_LOSS_COLUMN = "shrinkage_value"
_STORE_WEEK_COLUMNS = ("store_id", "fiscal_week", "year", "store_name", "region")


def rolling_baseline(weekly: DataFrame, lookback: int = LOOKBACK_WEEKS) -> DataFrame:
    """Add the mean, sample deviation and count of each store's previous weeks of loss."""
    history, baseline = _with_rolling_moments(weekly, lookback)
    return history.withColumns(
        {
            f"rolling_avg_{lookback}w": baseline.mean,
            f"rolling_stddev_{lookback}w": baseline.stddev,
            "weeks_of_history": baseline.count,
        }
    ).drop("moments", "shrinkage_units", "incident_count")


def rolling_zscores(
    weekly: DataFrame,
    lookback: int = LOOKBACK_WEEKS,
    min_history: int = MIN_HISTORY_WEEKS,
    levels: tuple[float, float, float] = ALERT_LEVELS,
) -> DataFrame:
    """Score each week with enough history against its baseline, and grade the rounded score.

    ``z_score`` is null for a null loss or a flat history, and ``alert_level`` for ordinary weeks.
    """
    history, baseline = _with_rolling_moments(weekly, lookback)
    # As a generator's output the score is computed once, not again in each filter and label.
    z_score = explode(array(baseline.rounded_z_score(_LOSS_COLUMN)))
    return (
        history.filter(baseline.count >= min_history)
        .withColumn("z_score", z_score)
        .withColumns(
            {
                "this_week_gbp": col(_LOSS_COLUMN),
                "normal_gbp": F.round(baseline.mean, 2),
                "baseline_weeks": baseline.count,
                "alert_level": alert_level(col("z_score"), levels),
            }
        )
        .drop("moments")
    )


def rolling_zscore_alerts(
    star: Star,
    lookback: int = LOOKBACK_WEEKS,
    min_history: int = MIN_HISTORY_WEEKS,
    levels: tuple[float, float, float] = ALERT_LEVELS,
) -> DataFrame:
    """Store-weeks whose loss is unusually high or low against the store's previous weeks."""
    scored = rolling_zscores(weekly_shrinkage(star), lookback, min_history, levels)
    return scored.filter("alert_level IS NOT NULL").select(
        *_STORE_WEEK_COLUMNS,
        "this_week_gbp",
        "normal_gbp",
        (col("this_week_gbp") - col("normal_gbp")).alias("variance_vs_baseline_gbp"),
        "z_score",
        "baseline_weeks",
        "alert_level",
    )


def static_zscore_alerts(
    star: Star, levels: tuple[float, float, float] = ALERT_LEVELS
) -> DataFrame:
    """Store-weeks whose loss is unusually high against all of the store's weeks.

    Unlike the rolling alerts, this uses the population deviation and grades the unrounded score.
    """
    moments = moments_over(_LOSS_COLUMN, Window.partitionBy("store_id"))
    baseline = Baseline(col("moments"), sample=False)
    return (
        weekly_shrinkage(star)
        .withColumn("moments", moments)
        .withColumn("z", baseline.z_score(_LOSS_COLUMN))
        .filter(col("z") >= levels[0])
        .select(
            *_STORE_WEEK_COLUMNS,
            col(_LOSS_COLUMN).alias("shrinkage_gbp"),
            F.round(baseline.mean, 2).alias("store_baseline_gbp"),
            F.round(col(_LOSS_COLUMN) - baseline.mean, 2).alias("variance_gbp"),
            baseline.rounded_z_score(_LOSS_COLUMN).alias("z_score"),
            alert_level(col("z"), levels).alias("alert_level"),
        )
    )


def alert_counts(alerts: DataFrame) -> DataFrame:
    """One row with the number of alerts in total and at each high level, zeros included."""
    return alerts.agg(
        count("*").alias("total"),
        *(
            count_if(col("alert_level") == level).alias(level.lower())
            for level in HIGH_LEVELS
        ),
    )


def alert_cause_drilldown(star: Star) -> DataFrame:
    """Each high rolling alert with the cause and the product that cost most in that week."""
    high = rolling_zscore_alerts(star).filter(col("alert_level").isin(*HIGH_LEVELS))
    alerts = high.select(*STORE_WEEK, "alert_level", "this_week_gbp")
    valued = star.fact_shrinkage.filter(col(_LOSS_COLUMN).isNotNull())
    incidents = lookup_join(valued, star.dim_date.select("date_id", *WEEK), "date_id")

    def costliest(column: str, name: str, amount: str) -> DataFrame:
        totals = incidents.groupBy(*STORE_WEEK, col(column).alias(name)).agg(
            money_sum(_LOSS_COLUMN).alias(amount)
        )
        return first_per_key(totals, STORE_WEEK, [desc(amount), asc_nulls_last(name)])

    causes = costliest("cause_code", "top_cause", "top_cause_gbp")
    products = costliest("product_id", "top_product_id", "top_product_gbp")
    return alerts.join(causes, list(STORE_WEEK)).join(products, list(STORE_WEEK))


def shrinkage_drift(
    weekly: DataFrame, slack: float = 0.5, alarm_at: float = 4.0
) -> DataFrame:
    """A one-sided cumulative sum (CUSUM) of rolling z-scores, to catch loss that stays raised.

    Each scored week adds its z-score less ``slack``. The sum never falls below 0, and it starts
    again after it reaches ``alarm_at``.
    """
    sum_type = "decimal(30,2)"

    def extend(drifts: Column, week: Column) -> Column:
        last = try_element_at(drifts, lit(-1))
        carry = when(last < decimal_literal(alarm_at), last).otherwise(0)
        drift = greatest(carry + week["z_score"] - decimal_literal(slack), lit(0))
        return concat(drifts, array(drift.cast(sum_type)))

    drifts = aggregate("week", array().cast(f"array<{sum_type}>"), extend)
    return (
        rolling_zscores(weekly)
        .filter("z_score IS NOT NULL")
        .groupBy("store_id")
        .agg(sort_array(collect_list(struct(*WEEK, "z_score"))).alias("week"))
        .select("store_id", inline(arrays_zip("week", drifts.alias("drift"))))
        .select(
            "store_id",
            "week.*",
            "drift",
            (col("drift") >= decimal_literal(alarm_at)).alias("alarm"),
        )
    )


def clipped_shrinkage_baseline(
    weekly: DataFrame, clip_at: float = ALERT_LEVELS[-1]
) -> DataFrame:
    """Each store's normal weekly loss, after repeatedly setting its critical weeks aside.

    A pass only ever removes the largest losses, so the kept weeks are a prefix of the store's
    sorted losses and all passes run within one row, without a job per pass.
    """
    losses = col("losses")

    def is_critical(loss: Column, kept: Column) -> Column:
        z_score = try_divide(loss - kept["mean"], sqrt(kept["scatter"] / kept["weeks"]))
        return coalesce(F.round(z_score, 6) >= clip_at, lit(False))

    def clip(kept: Column, _: Column) -> Column:
        calm = F.filter(
            F.slice(losses, 1, kept["weeks"]), lambda loss: ~is_critical(loss, kept)
        )
        unsettled = is_critical(element_at(losses, kept["weeks"]), kept)
        return when(unsettled, _welford_stats(calm, kept["passes"] + 1)).otherwise(kept)

    kept = col("kept")
    return (
        weekly.filter(col(_LOSS_COLUMN).isNotNull())
        .groupBy("store_id")
        .agg(sort_array(collect_list(col(_LOSS_COLUMN).cast("double"))).alias("losses"))
        .withColumn("kept", aggregate(losses, _welford_stats(losses, lit(0)), clip))
        .select(
            "store_id",
            kept["weeks"].cast("long").alias("kept_weeks"),
            (size(losses) - kept["weeks"]).cast("long").alias("removed_weeks"),
            kept["passes"].alias("rounds"),
            kept["mean"].alias("baseline_mean"),
            sqrt(kept["scatter"] / kept["weeks"]).alias("baseline_stddev"),
        )
    )


def _with_rolling_moments(
    weekly: DataFrame, lookback: int
) -> tuple[DataFrame, Baseline]:
    weeks = Window.partitionBy("store_id").orderBy(*WEEK)
    earlier = weeks.rowsBetween(Window.unboundedPreceding, -1)
    too_old = weeks.rowsBetween(Window.unboundedPreceding, -1 - lookback)
    history = weekly.withColumn(
        "moments", moments_over(_LOSS_COLUMN, earlier, without=too_old)
    )
    return history, Baseline(col("moments"), sample=True)


def _welford_stats(losses: Column, passes: Column) -> Column:
    """Count, mean and squared deviations by Welford's update, which gives 0 for equal values."""

    def summary(weeks: Column, mean: Column, scatter: Column) -> Column:
        fields = {"weeks": weeks, "mean": mean, "scatter": scatter, "passes": passes}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def add(so_far: Column, loss: Column) -> Column:
        weeks = so_far["weeks"] + 1
        step = loss - so_far["mean"]
        mean = so_far["mean"] + step / weeks
        return summary(weeks, mean, so_far["scatter"] + step * (loss - mean))

    return aggregate(losses, summary(lit(0), lit(0.0), lit(0.0)), add)
