"""Drill-down reports for the data quality audit: affected keys, ids, stores, days and amounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from storelens.functions.money import (
    line_pence,
    net_sales,
    zero_if_null,
    to_pence,
    to_pounds,
)
from storelens.operators.calendar import distinct_days, store_period_grid, trading_days
from storelens.operators.distinct import find_duplicate_candidates, bitmap_position
from storelens.operators.joins import lookup_join, flag_known_keys, union_all
from storelens.operators.quality import FOREIGN_KEYS
from storelens.operators.ranking import with_run_id
from storelens.schema import Star


def dq_orphan_keys(star: Star) -> DataFrame:
    """Return each orphan store, product and date key with its row count, amount and date range.

    Each fact table is scanned once and aggregated by foreign key before joining the dimensions.
    """
    indexed_fks = list(enumerate(FOREIGN_KEYS.values()))

    def build_key_struct(fk_index: int, key: str) -> Column:
        return struct(
            lit(fk_index).alias("relation"), col(key).cast("long").alias("key")
        )

    def aggregate_by_key(fact: str, amount: Column) -> DataFrame:
        key_structs = (
            build_key_struct(i, fk.key) for i, fk in indexed_fks if fk.fact == fact
        )
        return (
            star[fact]
            .select("date_id", amount.alias("pence"), inline(array(*key_structs)))
            .groupBy("relation", "key")
            .agg(
                count("*").alias("record_count"),
                to_pounds(F.sum("pence")).alias("amount_gbp"),
                F.min("date_id").alias("first_date_id"),
                F.max("date_id").alias("last_date_id"),
            )
        )

    amounts = {
        "fact_transactions": line_pence(),
        "fact_shrinkage": to_pence("shrinkage_value"),
    }
    fact_keys = union_all(
        aggregate_by_key(fact, amount) for fact, amount in amounts.items()
    )
    dimension_keys = union_all(
        star[fk.dimension].select(build_key_struct(i, fk.key).alias("entry"))
        for i, fk in indexed_fks
    )
    return (
        fact_keys.join(
            dimension_keys.select("entry.*"), ["relation", "key"], "left_anti"
        )
        .withColumn("relation", lit(list(FOREIGN_KEYS))[col("relation")])
        .withColumnsRenamed({"relation": "issue_type", "key": "missing_key"})
    )


def dq_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Return each duplicate transaction id and the sales overstated by its exact duplicates.

    COPY means identical rows, CONFLICT means different rows sharing an id, and MIXED means both.
    A bitmap of the ids prefilters the lines to duplicate candidates. These are aggregated by row
    version and then by id, so no single task has to hold all rows for an id.
    """
    n_rows = col("row_count")
    n_versions = col("version_count")
    kind = (
        when(n_versions == 1, "COPY")
        .when(n_versions == n_rows, "CONFLICT")
        .otherwise("MIXED")
    )
    return (
        find_duplicate_candidates(lines, "transaction_id")
        .groupBy(*lines.columns)
        .count()
        .groupBy("transaction_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("version_count"),
            F.sum((col("count") - 1) * line_pence()).alias("surplus"),
        )
        .filter(n_rows > 1)
        .withColumns(
            {"kind": kind, "inflated_sales_gbp": to_pounds(zero_if_null("surplus"))}
        )
        .drop("surplus")
    )


def sales_reconciliation(star: Star) -> DataFrame:
    """Break down total sales by whether the KPI joins keep, drop or fan out the rows."""
    lines = flag_known_keys(
        star.fact_transactions, star.dim_store, "store_id", "store_known"
    )
    lines = flag_known_keys(lines, star.dim_product, "product_id", "product_known")
    return (
        lookup_join(lines, star.dim_date.groupBy("date_id").count(), "date_id", "left")
        .groupBy(
            "store_known", "product_known", zero_if_null("count").alias("calendar_rows")
        )
        .agg(count("*").alias("line_count"), net_sales().alias("net_sales"))
    )


def store_feed_outages(star: Star, period_end: date) -> DataFrame:
    """Find runs of consecutive trading days on which an open store reported no sales.

    The likely cause is FEED_FAILURE if staff worked on any of those days, and CLOSED otherwise.
    """
    cause = when(col("staffed_days") > 0, "FEED_FAILURE").otherwise("CLOSED")
    return (
        with_run_id(_missing_sales_days(star, period_end), "position")
        .groupBy("store_id", "run")
        .agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            count("*").alias("missed_days"),
            count_if("staffed").alias("staffed_days"),
        )
        .withColumn("likely_cause", cause)
        .drop("run")
    )


def bronze_load_audit(bronze_sales: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Report late-arriving lines and mismatches between till and computed amounts per store."""
    delay_days = datediff(col("load_timestamp").cast("date"), "transaction_date")
    diff_pence = to_pence("net_sales_value") - line_pence()
    return bronze_sales.groupBy("store_id").agg(
        count("*").alias("line_count"),
        count_if(delay_days > late_after_days).alias("late_lines"),
        F.max(delay_days).alias("max_delay_days"),
        count_if(diff_pence != 0).alias("mismatched_lines"),
        to_pounds(zero_if_null(F.sum(diff_pence))).alias("difference_gbp"),
    )


def _missing_sales_days(star: Star, period_end: date) -> DataFrame:
    """Return each open store's trading days with no sales; ``position`` is the trading day index.

    Sales and staffing days are shuffled as bitmaps, and only missing days are emitted as rows.
    """
    period_days = trading_days(star.dim_date).filter(
        col("full_date") <= lit(period_end)
    )
    word, bit = bitmap_position(period_days, "date_id")
    days = distinct_days(period_days, "full_date", "year").withColumns(
        {"word": word, "position": row_number().over(Window.orderBy("full_date"))}
    )
    facts = {
        "sold": star.fact_transactions,
        "staffed": star.fact_labour.filter("hours_worked > 0"),
    }
    day_bits = union_all(
        df.select("store_id", word.alias("word"), bit.alias(name))
        for name, df in facts.items()
    )
    activity = day_bits.groupBy("store_id", "word").agg(
        *(bit_or(n).alias(n) for n in facts)
    )

    stores = star.dim_store.select("store_id", "open_date")
    expected = store_period_grid(days.select("year", "word").distinct(), stores)
    return (
        lookup_join(
            expected.join(activity, ["store_id", "word"], "left"),
            days,
            ["year", "word"],
        )
        .withColumns({name: zero_if_null(name).bitwiseAND(bit) != 0 for name in facts})
        .filter("NOT sold AND (open_date IS NULL OR open_date <= full_date)")
    )
