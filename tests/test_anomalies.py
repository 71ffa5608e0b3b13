"""Test z-scores, drift detection and sigma clipping on short series with known results."""

from __future__ import annotations

import random
import statistics
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from storelens.operators import anomalies
from storelens.operators.shrinkage import weekly_shrinkage
from tests.support import assert_rows, make_star


def make_shrinkage_star(*series):
    """Build a star with one store per series and one incident a week from fiscal week 2 of 2024."""
    incidents = [
        (store_id, int(f"{date(2024, 1, 15) + timedelta(weeks=week):%Y%m%d}"), loss)
        for store_id, losses in enumerate(series)
        for week, loss in enumerate(losses)
    ]
    return make_star(
        dim_store=("store_id", [(store_id,) for store_id in range(len(series))]),
        fact_shrinkage=("store_id date_id shrinkage_value", incidents),
    )


def test_rolling_alert_level_uses_rounded_zscore():
    boundary_cases = [[10, 12, 14, 16, last] for last in (18.15, 18.16, 19.46, 21, 7.8)]
    too_short = [10, 12, 14, 99]
    flat = [10, 10, 10, 10, 99]
    with_gap = [10, 12, None, 14, 99]
    assert_rows(
        anomalies.rolling_zscore_alerts(
            make_shrinkage_star(*boundary_cases, too_short, flat, with_gap)
        ),
        "store_id z_score alert_level",
        [
            (1, 2, "ELEVATED"),
            (2, 2.5, "HIGH"),
            (3, 3.1, "CRITICAL"),
            (4, -2.01, "UNUSUALLY_LOW"),
        ],
    )


def test_zscores_round_half_away_from_zero():
    # The history has a standard deviation of exactly 2, so odd pence produce a rounding tie.
    history = [Decimal("1000.10")] * 3 + [Decimal("1004.10")]
    offsets = [Decimal(pence) / 100 for pence in range(-601, 602, 8)]
    star = make_shrinkage_star(
        *([*history, Decimal("1001.10") + offset] for offset in offsets)
    )
    scores = (
        anomalies.rolling_zscores(weekly_shrinkage(star)).orderBy("store_id").collect()
    )
    expected = [
        (offset / 2).quantize(Decimal("0.01"), ROUND_HALF_UP) for offset in offsets
    ]
    assert [row.z_score for row in scores] == expected


def test_large_spike_on_low_variance_history_does_not_overflow():
    alerts = anomalies.rolling_zscore_alerts(
        make_shrinkage_star([0, 0, 0, 0.01, 99_999_999.99])
    )
    assert_rows(alerts, "z_score", [(19_999_999_997.5,)])


def test_baseline_excludes_current_week_and_weeks_outside_lookback():
    weekly = weekly_shrinkage(make_shrinkage_star([100, 4, 4, 7]))
    assert_rows(
        anomalies.rolling_baseline(weekly, lookback=2).filter(
            "fiscal_week IN (2, 3, 5)"
        ),
        "rolling_avg_2w rolling_stddev_2w weeks_of_history",
        [(None, None, 0), (100, None, 1), (4, 0, 2)],
    )


def test_static_zscore_alerts_are_one_sided():
    star = make_shrinkage_star(
        [10] * 5 + [70], [10] * 7 + [90], [10] * 10 + [120], [90] * 10 + [0], [5] * 9
    )
    alerts = anomalies.static_zscore_alerts(star)
    assert_rows(
        alerts,
        "z_score alert_level",
        [(2.24, "ELEVATED"), (2.65, "HIGH"), (3.16, "CRITICAL")],
    )
    assert_rows(
        anomalies.alert_counts(alerts.filter("z_score < 3")), "", [(2, 0, 1, 1)]
    )


def test_drift_resets_after_alarm():
    drift = anomalies.shrinkage_drift(
        weekly_shrinkage(make_shrinkage_star([10, 12, 14, 16, 21, 24, 23, 5]))
    )
    assert_rows(
        drift,
        "z_score drift alarm",
        [(3.1, 2.6, False), (2.23, 4.33, True), (1.27, 0.77, False), (-2.19, 0, False)],
    )


def test_sigma_clipping_matches_python_reference():
    rng = random.Random(1)
    series = [[round(rng.paretovariate(0.9), 2) for _ in range(48)] for _ in range(25)]
    series.append([0.1] * 30 + [500])
    result = anomalies.clipped_shrinkage_baseline(
        weekly_shrinkage(make_shrinkage_star(*series))
    ).collect()
    assert len(result) == len(series) and max(row.rounds for row in result) > 3
    for row in result:
        losses, iterations = series[row.store_id], 0
        while stddev := statistics.pstdev(losses):
            mean = statistics.fmean(losses)
            inliers = [loss for loss in losses if round((loss - mean) / stddev, 6) < 3]
            if len(inliers) == len(losses):
                break
            losses, iterations = inliers, iterations + 1
        assert (row.kept_weeks, row.rounds) == (len(losses), iterations)
        assert row.baseline_mean == pytest.approx(statistics.fmean(losses))
        assert row.baseline_stddev == pytest.approx(stddev, rel=1e-9, abs=0)
