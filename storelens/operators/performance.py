"""Weekly store performance reports. Duplicate calendar days are counted once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, try_divide, when

from storelens.functions.dates import date_id
from storelens.functions.labels import LABOUR_TARGET, labour_status
from storelens.functions.money import decimal_literal, zero_if_null, percent, ratio
from storelens.functions.text import normalise_lower
from storelens.operators.calendar import (
    index_weeks,
    store_period_grid,
    week_anchors,
    day_to_week_lookup,
)
from storelens.operators.joins import lookup_join
from storelens.operators.quality import as_of_date, filter_valid_sales
from storelens.operators.ranking import rank_within, with_run_id
from storelens.operators.totals import (
    store_totals,
    store_week_totals,
    join_store_attributes,
)
from storelens.schema import STORE_WEEK, WEEK, Star
from storelens.sources.scratch import checkpoint_rows


def all_weekly_totals(star: Star) -> DataFrame:
    """Aggregate sales, labour and shrinkage for each store-week present in any fact table."""
    return store_week_totals(
        day_to_week_lookup(star.dim_date),
        sales=star.fact_transactions,
        labour=star.fact_labour,
        loss=star.fact_shrinkage,
    )


def store_week_grid(star: Star) -> DataFrame:
    """Return every store and fiscal week combination, zero-filling weeks with no sales."""
    grid = store_period_grid(
        week_anchors(star.dim_date), star.dim_store.select("store_id")
    )
    sales = store_week_totals(
        day_to_week_lookup(star.dim_date), sales=star.fact_transactions
    )
    return grid.join(sales, list(STORE_WEEK), "left").withColumns(
        {name: zero_if_null(name) for name in ("line_count", "net_sales")}
    )


def store_week_scorecard(star: Star) -> DataFrame:
    """Return sales, labour and shrinkage per store-week, ranked by contribution within region."""
    contribution = (
        zero_if_null("net_sales")
        - zero_if_null("labour_cost")
        - zero_if_null("shrinkage_value")
    )
    scorecard = join_store_attributes(
        all_weekly_totals(star), star.dim_store, "region"
    ).select(
        *STORE_WEEK,
        "region",
        "net_sales",
        "labour_cost",
        col("shrinkage_value").alias("shrinkage_gbp"),
        percent("labour_cost", "net_sales").alias("labour_pct"),
        percent("shrinkage_value", "net_sales").alias("shrinkage_pct"),
        contribution.alias("contribution_gbp"),
    )
    return rank_within(scorecard, ["region", *WEEK], "contribution_gbp", "region_rank")


def weekly_costs(star: Star, band: tuple[float, float] = LABOUR_TARGET) -> DataFrame:
    """Return the labour KPI and shrinkage for store-weeks with both sales and labour."""
    staffed_weeks = all_weekly_totals(star).filter(
        "line_count > 0 AND booking_count > 0"
    )
    return join_store_attributes(staffed_weeks, star.dim_store).select(
        *STORE_WEEK,
        "net_sales",
        "labour_cost",
        col("shrinkage_value").alias("shrinkage_gbp"),
        F.round(percent("labour_cost", "net_sales"), 2).alias("labour_cost_pct"),
        labour_status(ratio("labour_cost", "net_sales"), band).alias("labour_status"),
    )


def overspend_streaks(
    star: Star, min_weeks: int = 3, limit: float = LABOUR_TARGET[1]
) -> DataFrame:
    """Find consecutive weeks with a labour-to-sales ratio above ``limit``, and the excess cost."""
    excess = col("labour_cost") - col("net_sales") * decimal_literal(limit)
    weeks = store_week_totals(
        day_to_week_lookup(star.dim_date),
        sales=star.fact_transactions,
        labour=star.fact_labour,
    ).filter((col("net_sales") > 0) & (excess > 0))
    overspend_weeks = join_store_attributes(
        lookup_join(weeks, index_weeks(star.dim_date), WEEK), star.dim_store
    )
    return (
        with_run_id(overspend_weeks, "week_index")
        .groupBy("store_id", "run")
        .agg(
            F.min("year").alias("start_year"),
            min_by("fiscal_week", "week_index").alias("start_week"),
            F.max("year").alias("end_year"),
            max_by("fiscal_week", "week_index").alias("end_week"),
            count("*").alias("week_count"),
            F.sum("net_sales").alias("net_sales"),
            F.sum("labour_cost").alias("labour_cost"),
        )
        .filter(col("week_count") >= min_weeks)
        .withColumn("excess_gbp", excess)
        .drop("run")
    )


def sales_vs_target(
    bronze_sales: DataFrame,
    stores: DataFrame,
    dim_date: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Compare weekly bronze sales with each store's target, including the year-to-date gap."""
    sales = bronze_sales.filter(col("transaction_date") <= as_of_date(as_of))
    weeks = store_week_totals(
        day_to_week_lookup(dim_date),
        sales=sales.withColumn("date_id", date_id("transaction_date")),
    )
    targets = stores.select("store_id", col("target_weekly_sales").alias("target_gbp"))
    ytd_window = Window.partitionBy("store_id", "year").orderBy("fiscal_week")
    return (
        join_store_attributes(
            weeks.select(*STORE_WEEK, "net_sales"), targets.distinct(), "target_gbp"
        )
        .withColumn("gap_gbp", col("net_sales") - col("target_gbp"))
        .withColumn("attainment_pct", percent("net_sales", "target_gbp"))
        .withColumn("ytd_gap_gbp", F.sum("gap_gbp").over(ytd_window))
    )


def normalize_manager_email(email: Column) -> Column:
    """Trim and lowercase a manager's email, returning UNASSIGNED if it is null or blank."""
    normalised_email = normalise_lower(email)
    return when(normalised_email != "", normalised_email).otherwise("UNASSIGNED")


def manager_weeks(star: Star) -> DataFrame:
    """Return weekly sales and labour cost per store, with the manager authorised to view them."""
    weeks = store_week_totals(
        day_to_week_lookup(star.dim_date),
        sales=star.fact_transactions,
        labour=star.fact_labour,
    )
    stores = star.dim_store.withColumn(
        "manager", normalize_manager_email(col("manager_email"))
    )
    return join_store_attributes(weeks, stores, "manager").select(
        "manager", *STORE_WEEK, "net_sales", "labour_cost"
    )


def peer_benchmark(star: Star, peer_groups: DataFrame) -> DataFrame:
    """Benchmark each store's labour and shrinkage, as percentages of sales, against its peers.

    ``peer_groups`` maps ``store_id`` to ``peer_group``. Peer totals exclude the store itself, so
    single-store groups have no benchmark. ``excess_gbp`` is the potential saving at peer rates.
    """
    measures = ("net_sales", "labour_cost", "shrinkage_value")
    totals = store_totals(
        sales=filter_valid_sales(star.fact_transactions),
        labour=star.fact_labour,
        loss=star.fact_shrinkage,
    )
    stores = checkpoint_rows(
        totals.join(peer_groups.select("store_id", "peer_group"), "store_id").select(
            "store_id",
            "peer_group",
            *(zero_if_null(name).alias(name) for name in measures),
        )
    )
    groups = stores.groupBy("peer_group").agg(
        *(F.sum(n).alias(f"group_{n}") for n in measures)
    )
    sales, labour, shrinkage = map(col, measures)
    peer_sales, peer_labour, peer_shrinkage = (
        col(f"group_{n}") - col(n) for n in measures
    )
    benchmark_cost = try_divide(sales * (peer_labour + peer_shrinkage), peer_sales)
    return lookup_join(stores, checkpoint_rows(groups), "peer_group").select(
        "store_id",
        "peer_group",
        "net_sales",
        F.round(percent(labour, sales), 2).alias("labour_pct"),
        F.round(percent(peer_labour, peer_sales), 2).alias("peer_labour_pct"),
        F.round(percent(shrinkage, sales), 2).alias("shrinkage_pct"),
        F.round(percent(peer_shrinkage, peer_sales), 2).alias("peer_shrinkage_pct"),
        F.round(labour + shrinkage - benchmark_cost.cast("decimal(28,6)"), 2).alias(
            "excess_gbp"
        ),
    )
