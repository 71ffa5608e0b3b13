"""Test fitted models against brute-force solutions, their defining equations or held-out data."""

from __future__ import annotations

import itertools
import random
from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from storelens.models import (
    causes,
    forecast,
    labour_hours,
    outliers,
    peers,
    seasonality,
)
from storelens.queries import fitted, snapshot
from tests.support import assert_rows, collect_multiset, connect_duckdb, make_star


@pytest.fixture(params=["chain", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def transform_star_table(star, table_name, transform):
    return star.with_tables(**{table_name: transform(star[table_name])})


def test_seasonal_factors_reproduce_marginal_totals(spark, folder):
    store_days = connect_duckdb(folder).sql("""
        SELECT store_id AS "STORE", month_number AS "MONTH", day_number AS "WEEKDAY", date_id,
               count(*) AS lines
        FROM fact_transactions JOIN (SELECT DISTINCT * FROM dim_date) USING (date_id)
        JOIN dim_store USING (store_id) WHERE full_date <= DATE '2024-12-31' GROUP BY ALL
    """)
    store_days = store_days.df()
    result = fitted.seasonal_factor_fit(spark, folder).toPandas()
    fits = dict(
        list(result.set_index("factor_key").sort_index().groupby("factor_type"))
    )
    store_days["fitted"] = np.prod(
        [store_days[factor_type].map(fit.factor) for factor_type, fit in fits.items()],
        axis=0,
    )
    for factor_type in ("STORE", "MONTH", "WEEKDAY"):
        grouped, fit = store_days.groupby(factor_type), fits[factor_type]
        assert fit.observed_days.to_dict() == grouped.size().to_dict()
        assert fit.observed_lines.to_dict() == grouped.lines.sum().to_dict()
        np.testing.assert_allclose(grouped.fitted.sum(), fit.observed_lines, rtol=1e-8)
        assert factor_type == "STORE" or fit.factor.mean() == pytest.approx(
            1, rel=1e-12
        )


def test_seasonal_fit_converges_quickly_when_stores_overlap_by_one_day():
    lines = []
    for store in range(1, 12):
        start, end = date(2024, store, 1), date(2024, store + 1, 1)
        for day in (
            start + timedelta(offset) for offset in range((end - start).days + 1)
        ):
            lines += [(store, int(f"{day:%Y%m%d}"))] * (1 + store % 3) * day.month
    star = make_star(
        dim_store=("store_id", zip(range(1, 12))),
        fact_transactions=("store_id date_id", lines),
    )
    with patch.object(
        seasonality, "_fitted_totals", wraps=seasonality._fitted_totals
    ) as totals_spy:
        result = seasonality.seasonal_factor_fit(star, date(2024, 12, 31))
    month_factors = (
        result.where("factor_type = 'MONTH'").select("factor_key", "factor").collect()
    )
    assert dict(month_factors) == pytest.approx(
        {month: month / 6.5 for month in range(1, 13)}
    )
    assert totals_spy.call_count <= 15


def test_labour_hours_match_least_squares(spark, folder):
    store_days = connect_duckdb(folder).sql("""
        WITH sales AS (
            SELECT store_id, date_id, sum(quantity * unit_price) / 1000 AS value, count(*) AS lines
            FROM fact_transactions
            WHERE quantity > 0 AND unit_price > 0 AND quantity * unit_price <= 10000 GROUP BY ALL
        ), labour AS (
            SELECT store_id, date_id, max(hours_worked) AS worked FROM fact_labour
            GROUP BY ALL HAVING count(*) = 1 AND worked > 0
        )
        SELECT store_format, list([1, value, lines, is_weekend::INT, worked]::DOUBLE[])
        FROM sales JOIN labour USING (store_id, date_id) JOIN dim_store USING (store_id)
        JOIN (SELECT DISTINCT * FROM dim_date) USING (date_id) GROUP BY ALL
    """)
    observed = {
        store_format: np.array(rows) for store_format, rows in store_days.fetchall()
    }
    result = fitted.labour_hours_model(spark, folder).collect()
    assert len(result) == len(observed)
    for row in result:
        predictors = observed[row.store_format][:, :4]
        hours = observed[row.store_format][:, 4]
        coefficients, (residual,), *_ = np.linalg.lstsq(predictors, hours)
        expected = [
            len(hours),
            *coefficients,
            1 - residual / (hours.var() * len(hours)),
        ]
        assert list(row[1:]) == pytest.approx(expected, rel=1e-8)


def test_labour_model_handles_collinear_predictors_and_constant_target():
    days = [20240102, 20240103, 20240104, 20240106, 20240107]
    # Store 1 has a constant price, so its sales value and line count are collinear.
    prices = {1: [0.1] * 5, 2: [3, 1, 4, 1, 5]}
    lines = [
        (store, day, 1, prices[store][i])
        for store in prices
        for i, day in enumerate(days)
        for _ in range(i + 1)
    ]
    hours = [(1, day, day % 7 + 1) for day in days] + [(2, day, 8) for day in days]
    star = make_star(
        dim_store=("store_id store_format", [(1, "Collinear"), (2, "Flat")]),
        fact_transactions=("store_id date_id quantity unit_price", lines),
        fact_labour=("store_id date_id hours_worked", hours),
    )
    expected = [("Collinear", 5, *[None] * 5), ("Flat", 5, 8, 0, 0, 0, None)]
    assert_rows(labour_hours.labour_hours_model(star), "", expected)


def test_forecast_beats_baseline_without_data_leakage(spark, chain):
    star = snapshot.star(spark, chain)
    result = forecast.weekly_sales_forecast(star, 2024, 44)
    held_out = snapshot.cast_decimals_to_double(result).toPandas().dropna()
    assert len(held_out) >= 80
    error = (held_out.forecast_sales - held_out.actual_sales).abs().sum()
    assert error <= 0.9 * (held_out.baseline_sales - held_out.actual_sales).abs().sum()

    (cutoff,) = (
        star.dim_date.where("year = 2024 AND fiscal_week = 44")
        .agg(F.max("date_id"))
        .first()
    )
    training_star = transform_star_table(
        star, "fact_transactions", lambda df: df.where(col("date_id") <= cutoff)
    )
    training_only_result = forecast.weekly_sales_forecast(training_star, 2024, 44)
    assert collect_multiset(
        training_only_result.drop("actual_sales")
    ) == collect_multiset(result.drop("actual_sales"))


def test_forecast_is_flat_without_prior_year_data():
    star = make_star(
        dim_store=("store_id", [(1,), (2,)]),
        fact_transactions=(
            "store_id date_id quantity unit_price",
            [(1, 20240311, 7, 10)],
        ),
    )
    result = forecast.weekly_sales_forecast(star, 2024, last_week=12, horizon=2)
    assert_rows(result, "", [(1, 2024, week, 70, 70, None) for week in (13, 14)])


def test_cause_classifier_beats_majority_class_without_label_leakage(spark, chain):
    star = snapshot.star(spark, chain)
    split_date = date(2024, 7, 1)
    result = causes.shrinkage_cause_classifier(star, split_date)
    predictions = result.toPandas()
    assert (
        predictions.shrinkage_id.is_unique
        and predictions.confidence.between(0.2, 1).all()
    )
    held_out = predictions.dropna()
    accuracy = (held_out.known_cause == held_out.predicted_cause).mean()
    assert accuracy >= held_out.known_cause.value_counts(normalize=True).max() + 0.25
    assert held_out.confidence.mean() == pytest.approx(accuracy, abs=0.1)

    training_label = when(col("date_id") < 20240701, col("cause_code"))
    masked_star = transform_star_table(
        star, "fact_shrinkage", lambda df: df.withColumn("cause_code", training_label)
    )
    masked_result = causes.shrinkage_cause_classifier(masked_star, split_date)
    assert collect_multiset(masked_result.drop("known_cause")) == collect_multiset(
        result.drop("known_cause")
    )


def test_cause_classifier_returns_every_incident_outside_training_set():
    incidents = [(1, 20240102, " stolen "), (2, 20240102, "note")]
    incidents += [(3, None, "BROKEN"), (4, 7, None)]
    star = make_star(fact_shrinkage=("shrinkage_id date_id cause_code", incidents))
    assert_rows(
        causes.shrinkage_cause_classifier(star, date(2024, 7, 1)),
        "",
        [(2, None, "STOLEN", 1), (3, "BROKEN", "STOLEN", 1), (4, None, "STOLEN", 1)],
    )
    untrained = causes.shrinkage_cause_classifier(star, date(2024, 1, 1))
    assert_rows(untrained, "predicted_cause confidence", [(None, None)] * 4)


def make_category_sales_star(counts):
    """Build a star schema where store i has counts[i][j] sales lines in category j."""
    lines = [index for index, count in np.ndenumerate(counts) for _ in range(count)]
    return make_star(
        dim_store=("store_id", [(store,) for store in range(len(counts))]),
        dim_product=(
            "product_id category",
            [(j, f"c{j}") for j in range(len(counts[0]))],
        ),
        fact_transactions=("store_id product_id", lines),
    )


def scatter(profiles, labels):
    clusters = (profiles[np.equal(labels, label)] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_peer_groups_are_close_to_optimal_clustering():
    counts = np.random.default_rng(5).integers(1, 12, (8, 3))
    profiles = counts / counts.sum(axis=1, keepdims=True)
    result = (
        peers.store_peer_groups(make_category_sales_star(counts))
        .toPandas()
        .sort_values("store_id")
    )
    assert list(result.peer_group.unique()) == [1, 2, 3, 4]
    assert (result.distance**2).sum() == pytest.approx(
        scatter(profiles, list(result.peer_group))
    )
    assignments = ((0, *rest) for rest in itertools.product(range(4), repeat=7))
    assert (result.distance**2).sum() <= 1.05 * min(
        scatter(profiles, labels) for labels in assignments
    )


def test_peer_groups_converge_and_are_independent_of_partitioning():
    counts = np.random.default_rng(6).integers(1, 12, (90, 4))
    profiles = counts / counts.sum(axis=1, keepdims=True)
    star = make_category_sales_star(counts)
    result = peers.store_peer_groups(star)
    labels = result.toPandas().sort_values("store_id").peer_group.to_numpy()
    centroids = np.array(
        [profiles[labels == group].mean(axis=0) for group in (1, 2, 3, 4)]
    )
    assert (
        ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) + 1 == labels
    ).all()
    repartitioned_result = peers.store_peer_groups(
        transform_star_table(star, "fact_transactions", lambda df: df.repartition(5))
    )
    assert collect_multiset(repartitioned_result) == collect_multiset(result)


def test_peer_groups_recover_four_clusters_from_5000_stores_and_categories(spark):
    ids = spark.range(5000)
    skewed_product_expr = "explode(array(id % 4, id % 4, id % 4, id)) AS product_id"
    star = make_star(
        dim_store=ids.toDF("store_id"),
        dim_product=ids.selectExpr("id AS product_id", "string(id) AS category"),
        fact_transactions=ids.selectExpr("id AS store_id", skewed_product_expr),
    )
    expected = [(store, store % 4 + 1) for store in range(5000)]
    assert_rows(
        peers.store_peer_groups(star, starts=8), "store_id peer_group", expected
    )


def test_peer_group_count_does_not_exceed_distinct_profiles():
    result = peers.store_peer_groups(
        make_category_sales_star([[1, 2], [3, 0], [2, 4], [0, 0]])
    )
    assert_rows(
        result, "store_id line_count peer_group", [(0, 3, 1), (1, 3, 2), (2, 6, 1)]
    )
    assert result.where("distance > 1e-9").isEmpty()


def test_outlier_model_detects_multivariate_outliers():
    rng = random.Random(2)
    sales = []
    labour = []
    shrinkage = []
    for store, week in itertools.product(range(12), range(40)):
        day = int(f"{date(2024, 1, 15) + timedelta(weeks=week):%Y%m%d}")
        seasonal_factor = 2 if week == 30 else 1
        sales_factor = rng.uniform(0.7, 1.3)
        labour_factor = sales_factor * rng.uniform(0.98, 1.02)
        loss = rng.uniform(8, 12)
        if (store, week) == (3, 10):
            sales_factor, labour_factor = 0.75, 1.25
        if (store, week) == (5, 20):
            loss = 80
        scale = (store + 1) * seasonal_factor
        sales.append((store, day, 1, round(1000 * scale * sales_factor)))
        labour.append((store, day, round(100 * scale * labour_factor)))
        if (store, week) != (
            8,
            5,
        ):  # Incident-free weeks and constant write-offs are not outliers
            shrinkage.append((store, day, 25 if store == 7 else round(scale * loss, 2)))
    star = make_star(
        dim_store=("store_id", [(store,) for store in range(13)]),
        fact_transactions=(
            "store_id date_id quantity unit_price",
            [*sales, (12, 20240115, 1, 9)],
        ),
        fact_labour=("store_id date_id total_labour_cost", labour),
        fact_shrinkage=("store_id date_id shrinkage_value", shrinkage),
    )
    result = outliers.store_week_outlier_model(star)
    assert_rows(result.where("is_outlier"), "store_id fiscal_week", [(3, 12), (5, 22)])
    multivariate, spike = result.where("is_outlier").orderBy("store_id").collect()
    assert (
        max(
            abs(multivariate.sales_z),
            abs(multivariate.labour_z),
            abs(multivariate.shrinkage_z),
        )
        < 2
    )
    assert spike.main_measure == "SHRINKAGE"
    assert_rows(
        result.where("store_id = 12"), "is_outlier status", [(None, "SHORT_HISTORY")]
    )


def test_outlier_model_has_low_false_positive_rate_and_skips_incomplete_weeks():
    rng = np.random.default_rng(7)
    sales = []
    labour = []
    shrinkage = []
    for store, week in itertools.product(range(40), range(80)):
        day = int(f"{date(2024, 1, 15) + timedelta(weeks=week):%Y%m%d}")
        sales_factor = (0.5 + store / 30) * (1 + 0.3 * np.sin(week / 8))
        revenue = rng.lognormal(2.5, 1, rng.poisson(70 * sales_factor)).sum()
        sales.append((store, day, 1, round(revenue, 2)))
        labour.append((store, day, round(150 * sales_factor * rng.normal(1, 0.05), 2)))
        incident_values = rng.lognormal(1, 0.8, rng.poisson(4 * sales_factor))
        shrinkage += [(store, day, round(value, 2)) for value in incident_values]
    star = make_star(
        dim_store=("store_id", zip(range(40))),
        fact_transactions=(
            "store_id date_id quantity unit_price",
            [*sales, (3, 20251110, 1, 9)],
        ),
        fact_labour=("store_id date_id total_labour_cost", labour),
        fact_shrinkage=("store_id date_id shrinkage_value", shrinkage),
    )
    status_counts = collect_multiset(
        outliers.store_week_outlier_model(star), "status is_outlier"
    )
    assert (
        status_counts.pop(("INCOMPLETE", None)) == 1 and status_counts.total() == 3200
    )
    assert status_counts["SCORED", True] < 3200 / 200
