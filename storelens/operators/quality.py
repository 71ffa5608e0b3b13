"""Data quality checks for the star schema. Run them before relying on any KPI.

The first four checks return one row per rule, even on empty tables, and block publication. The
others are advisory. Three of them have a ``_corrected`` variant that removes a known bias.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    current_date,
    datediff,
    lag,
    lit,
    row_number,
    substring_index,
)

from storelens.functions.dates import is_trading_day
from storelens.functions.labels import LABOUR_PLAUSIBLE_RANGE, labour_plausibility
from storelens.functions.money import (
    MONEY,
    WIDE_MONEY,
    line_pence,
    money_sum,
    zero_if_null,
    percent,
    to_pounds,
    ratio,
)
from storelens.operators.calendar import distinct_days
from storelens.operators.distinct import count_distinct_by, aggregate_by_each_key
from storelens.operators.joins import lookup_join, union_all
from storelens.operators.rules import (
    ForbiddenKeyRule,
    ForeignKeyRule,
    ForbiddenConditionRule,
    Rule,
    UniqueKeyRule,
    count_violations,
)
from storelens.operators.totals import store_day_totals
from storelens.schema import Star

MAX_LINE_VALUE = 10_000
MIN_COVERAGE_PCT = 90


class ForeignKey(NamedTuple):
    """A foreign key from a fact table to a dimension table."""

    fact: str
    key: str
    dimension: str


REQUIRED_COLUMNS = {
    "fact_transactions": ("date_id", "store_id", "unit_price"),
    "fact_labour": ("total_labour_cost",),
}
FOREIGN_KEYS = {
    "transaction_store": ForeignKey("fact_transactions", "store_id", "dim_store"),
    "transaction_product": ForeignKey("fact_transactions", "product_id", "dim_product"),
    "transaction_date": ForeignKey("fact_transactions", "date_id", "dim_date"),
    "shrinkage_store": ForeignKey("fact_shrinkage", "store_id", "dim_store"),
}
UNIQUE_KEYS = {
    "transaction_id": ("fact_transactions", ("transaction_id",)),
    "labour_store_date": ("fact_labour", ("store_id", "date_id")),
    "calendar_date_id": ("dim_date", ("date_id",)),
}

# Report column names for each blocking check: (rule name, violation count).
BLOCKING_CHECKS = {
    "dq_nulls": ("column_name", "null_count"),
    "dq_orphans": ("issue_type", "record_count"),
    "dq_duplicates": ("issue", "duplicate_count"),
    "dq_impossible_values": ("issue", "count"),
}


def as_of_date(as_of: date | None) -> Column:
    """Return the cutoff for future-dated records: ``as_of``, or the current date if it is None."""
    return current_date() if as_of is None else lit(as_of)


def impossible_line_rules(max_line_value: float = MAX_LINE_VALUE) -> dict[str, Column]:
    """Return the conditions that make a sales line invalid, by name. Nulls are not violations."""
    return {
        "non_positive_price": col("unit_price") <= 0,
        "non_positive_quantity": col("quantity") <= 0,
        "line_value_outlier": line_pence() > round(max_line_value * 100),
    }


def filter_valid_sales(
    sales_df: DataFrame, max_line_value: float = MAX_LINE_VALUE
) -> DataFrame:
    """Keep sales lines that have a non-null price and quantity and pass every line rule."""
    for is_invalid in impossible_line_rules(max_line_value).values():
        sales_df = sales_df.filter(~is_invalid)
    return sales_df


def dq_nulls(
    star: Star, columns: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> DataFrame:
    """Count nulls in the columns required by the KPIs."""
    return build_check_report(count_violations(star, _null_rules(columns)), "dq_nulls")


def dq_orphans(
    star: Star, relations: Mapping[str, ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count fact rows with no matching store, product or date. Null keys count as orphans."""
    return build_check_report(
        count_violations(star, _orphan_rules(star, relations)), "dq_orphans"
    )


def dq_duplicates(
    star: Star, keys: Mapping[str, tuple[str, Sequence[str]]] = UNIQUE_KEYS
) -> DataFrame:
    """Count duplicates as rows minus distinct keys. Each row with a null key counts as one."""
    return build_check_report(
        count_violations(star, _duplicate_rules(keys)), "dq_duplicates"
    )


def dq_impossible_values(
    star: Star, as_of: date | None = None, max_line_value: float = MAX_LINE_VALUE
) -> DataFrame:
    """Count invalid prices, quantities and labour costs, outlier lines and future-dated sales.

    Sale dates come from ``dim_date``, so a sale with an unknown date counts as an orphan instead.
    """
    rules = _impossible_value_rules(star, as_of, max_line_value)
    return build_check_report(count_violations(star, rules), "dq_impossible_values")


def blocking_rules(star: Star, as_of: date | None = None) -> DataFrame:
    """Evaluate the sixteen rules of the four blocking checks together and flag which passed."""
    rules = [
        *_null_rules(REQUIRED_COLUMNS),
        *_orphan_rules(star, FOREIGN_KEYS),
        *_duplicate_rules(UNIQUE_KEYS),
        *_impossible_value_rules(star, as_of, MAX_LINE_VALUE),
    ]
    return count_violations(star, rules).withColumn("passed", col("violations") == 0)


def build_check_report(counts_df: DataFrame, check: str) -> DataFrame:
    """Build one blocking check's report from violation counts, e.g. from ``blocking_rules``."""
    rule_col, count_col = BLOCKING_CHECKS[check]
    check_df = counts_df.filter(col("check_name") == check).withColumnRenamed(
        "violations", count_col
    )
    if check != "dq_nulls":
        return check_df.select(col("rule_name").alias(rule_col), count_col)
    return check_df.select(
        substring_index("rule_name", ".", 1).alias("table_name"),
        substring_index("rule_name", ".", -1).alias(rule_col),
        count_col,
        F.round(percent(count_col, "table_rows"), 2).alias("null_pct"),
    )


def dq_date_gaps(dim_date: DataFrame) -> DataFrame:
    """Find consecutive trading days more than one day apart, including ordinary weekends."""
    return _trading_day_intervals(dim_date).filter("gap_days > 1").drop("listed_days")


def dq_date_gaps_corrected(dim_date: DataFrame) -> DataFrame:
    """Find only the gaps between trading days that contain a date missing from the calendar."""
    return (
        _trading_day_intervals(dim_date)
        .filter("gap_days > listed_days")
        .drop("listed_days")
    )


def dq_store_coverage(star: Star) -> DataFrame:
    """Compare each store's days with sales to the calendar's weekday rows; can exceed 100%."""
    return _coverage(
        star.dim_store, star.fact_transactions, star.dim_date.filter("NOT is_weekend")
    )


def dq_store_coverage_corrected(
    star: Star, period_end: date, min_pct: float = MIN_COVERAGE_PCT
) -> DataFrame:
    """Compute the percentage of weekdays up to ``period_end`` on which each store had sales."""
    in_period = ~col("is_weekend") & (col("full_date") <= lit(period_end))
    expected_days_df = distinct_days(star.dim_date.filter(in_period))
    sales_df = lookup_join(star.fact_transactions, expected_days_df, "date_id")
    return _coverage(star.dim_store, sales_df, expected_days_df).withColumn(
        "needs_investigation", coalesce(col("coverage_pct") < min_pct, lit(False))
    )


def dq_labour_sanity(
    star: Star, bounds: tuple[float, float] = LABOUR_PLAUSIBLE_RANGE
) -> DataFrame:
    """Find store-days with implausible labour cost, counting each booking once per sales line.

    The totals reproduce the fan-out of joining sales lines to bookings on store and day, using
    multiplication instead of a join. They overstate labour; prefer ``dq_labour_sanity_corrected``.
    """
    daily_df = store_day_totals(sales=star.fact_transactions, labour=star.fact_labour)
    fan_out_totals = {
        "net_sales": col("net_sales") * col("booking_count"),
        "labour_cost": col("labour_cost") * col("line_count"),
    }
    return _implausible_labour(daily_df.withColumns(fan_out_totals), bounds)


def dq_labour_sanity_corrected(
    star: Star, bounds: tuple[float, float] = LABOUR_PLAUSIBLE_RANGE
) -> DataFrame:
    """Find store-days whose actual labour cost is an implausible share of their sales."""
    daily_df = store_day_totals(sales=star.fact_transactions, labour=star.fact_labour)
    return _implausible_labour(daily_df, bounds)


def dq_summary(star: Star) -> DataFrame:
    """Compute the eight control totals of a load, scanning each fact table once."""

    def aggregate_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
        wide_df = df.agg(
            *(value.cast(MONEY).alias(name) for name, value in metrics.items())
        )
        return wide_df.unpivot([], list(metrics), "metric", "value")

    keys = ["date_id", "store_id", "product_id"]
    per_key_df = aggregate_by_each_key(
        star.fact_transactions, keys, lines=lit(1), pence=line_pence()
    )
    total_sales = to_pounds(F.sum("pence"))
    return union_all(
        [
            aggregate_metrics(
                per_key_df,
                transactions=zero_if_null(F.sum("lines")),
                stores=count("store_id"),
                products=count("product_id"),
                days=count("date_id"),
                net_sales_gbp=total_sales,
                avg_daily_sales_gbp=F.round(ratio(total_sales, count("pence")), 2),
            ),
            aggregate_metrics(
                star.fact_shrinkage, shrinkage_gbp=money_sum("shrinkage_value")
            ),
            aggregate_metrics(
                star.fact_labour, labour_cost_gbp=money_sum("total_labour_cost")
            ),
        ]
    )


def _null_rules(columns: Mapping[str, Sequence[str]]) -> list[Rule]:
    return [
        ForbiddenConditionRule("dq_nulls", f"{table}.{name}", table, col(name).isNull())
        for table, names in columns.items()
        for name in names
    ]


def _orphan_rules(star: Star, relations: Mapping[str, ForeignKey]) -> list[Rule]:
    return [
        ForeignKeyRule("dq_orphans", name, fact, star[dimension].select(key))
        for name, (fact, key, dimension) in relations.items()
    ]


def _duplicate_rules(keys: Mapping[str, tuple[str, Sequence[str]]]) -> list[Rule]:
    return [
        UniqueKeyRule("dq_duplicates", name, table, key)
        for name, (table, key) in keys.items()
    ]


def _impossible_value_rules(
    star: Star, as_of: date | None, max_line_value: float
) -> list[Rule]:
    check = "dq_impossible_values"
    sales_table = "fact_transactions"
    future_dates_df = star.dim_date.filter(col("full_date") > as_of_date(as_of)).select(
        "date_id"
    )
    line_rules = impossible_line_rules(max_line_value)
    return [
        *(
            ForbiddenConditionRule(check, name, sales_table, is_invalid)
            for name, is_invalid in line_rules.items()
        ),
        ForbiddenConditionRule(
            check, "negative_labour_cost", "fact_labour", col("total_labour_cost") < 0
        ),
        ForbiddenKeyRule(check, "future_dated", sales_table, future_dates_df),
    ]


def _trading_day_intervals(dim_date: DataFrame) -> DataFrame:
    """Compute the gap to the previous trading day, in elapsed days and in ``dim_date`` dates."""
    date_window = Window.orderBy("full_date")
    return (
        dim_date.groupBy("full_date")
        .agg(bool_or(is_trading_day()).alias("trading"))
        .withColumn("position", row_number().over(date_window))
        .filter("trading")
        .select(
            col("full_date").alias("gap_after_this_date"),
            lag("full_date").over(date_window).alias("prev_date"),
            (col("position") - lag("position").over(date_window)).alias("listed_days"),
        )
        .withColumn("gap_days", datediff("gap_after_this_date", "prev_date"))
    )


def _coverage(
    dim_store: DataFrame, sales_df: DataFrame, expected_days_df: DataFrame
) -> DataFrame:
    sales_days_df = count_distinct_by(sales_df, ["store_id"], "date_id", "days")
    coverage_pct = percent("days_with_transactions", "total_trading_days")
    return (
        dim_store.join(sales_days_df, "store_id", "left")
        .select(
            "store_id",
            "store_name",
            zero_if_null("days").alias("days_with_transactions"),
            expected_days_df.agg(count("*")).scalar().alias("total_trading_days"),
        )
        .withColumn("coverage_pct", F.round(coverage_pct, 1))
    )


def _implausible_labour(daily_df: DataFrame, bounds: tuple[float, float]) -> DataFrame:
    # Fan-out totals can overflow MONEY on days with many sales lines and many bookings.
    labour_ratio = ratio("labour_cost", "net_sales", WIDE_MONEY)
    return daily_df.select(
        "date_id",
        "store_id",
        "net_sales",
        "labour_cost",
        (F.round(labour_ratio, 4) * 100).cast(WIDE_MONEY).alias("labour_pct"),
        labour_plausibility(labour_ratio, bounds).alias("dq_flag"),
    ).filter("dq_flag <> 'OK'")
