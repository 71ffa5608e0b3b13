"""Detect data quality issues that pass every blocking rule but still distort reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    first,
    greatest,
    lead,
    least,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import StringType

from storelens.functions.money import decimal_literal, net_sales, to_pence, to_pounds
from storelens.functions.text import normalise_lower, parse_till_id
from storelens.operators.distinct import (
    find_duplicate_candidates,
    find_consecutive_ranges,
)
from storelens.operators.joins import lookup_join, union_all
from storelens.operators.ranking import with_cumulative_weight
from storelens.operators.running import with_preceding_max, with_preceding_sum
from storelens.schema import Star
from storelens.sources.scratch import checkpoint_rows

LABEL_COLUMNS = {
    "dim_store": ("region", "store_format"),
    "dim_product": ("category", "subcategory"),
    "fact_shrinkage": ("cause_code", "detected_by"),
}

# Ids are sorted hierarchically in blocks of these bit widths, capping each window at 65,536 rows.
_BLOCK_BITS = (16, 32, 48, 63)
# Gaps and reused ids are sparse, so they can be reconciled in much larger id buckets.
_ID_BUCKET_BITS = 24


def dq_label_variants(
    star: Star, label_columns: Mapping[str, Sequence[str]] = LABEL_COLUMNS
) -> DataFrame:
    """Find labels that differ from their most frequent spelling only in case or padding.

    Reports match strings exactly, so each variant splits a region, category or cause in two.
    """
    spellings = union_all(
        star[table]
        .unpivot([], list(columns), "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy(lit(table).alias("table_name"), "column_name", "spelling")
        .agg(count("*").alias("row_count"))
        for table, columns in label_columns.items()
    )
    label_window = Window.partitionBy(
        "table_name", "column_name", normalise_lower("spelling")
    )
    most_frequent = first("spelling").over(
        label_window.orderBy(desc("row_count"), "spelling")
    )
    return spellings.withColumn("usual_spelling", most_frequent).filter(
        "spelling <> usual_spelling"
    )


def dq_price_outliers(star: Star, factor: float = 3) -> DataFrame:
    """Find unit prices more than ``factor`` times above or below a known product's median price.

    A misplaced decimal point on a cheap product stays well under the audit's per-line limit. The
    median is exact and is computed from line counts per product and price, not individual lines.
    """
    price = col("unit_price")
    median_price = col("usual_price")
    flag = when(price > median_price * decimal_literal(factor), "PRICE_HIGH").when(
        price * decimal_literal(factor) < median_price, "PRICE_LOW"
    )
    priced_lines = star.fact_transactions.filter(price > 0)
    matched_lines = lookup_join(
        priced_lines, star.dim_product.select("product_id"), "product_id", "left_semi"
    )
    price_counts = checkpoint_rows(
        matched_lines.groupBy("product_id", price).agg(
            count("*").alias("line_count"), net_sales().alias("net_sales")
        )
    )
    medians = (
        with_cumulative_weight(
            price_counts, ["product_id"], "unit_price", col("line_count")
        )
        .filter("2 * ahead <= group_total")
        .groupBy("product_id")
        .agg(F.min(price).alias("usual_price"))
    )
    with_medians = lookup_join(price_counts, checkpoint_rows(medians), "product_id")
    return with_medians.withColumn("dq_flag", flag).filter("dq_flag IS NOT NULL")


def dq_double_booked_incidents(incidents: DataFrame) -> DataFrame:
    """Find shrinkage incidents duplicated under a new id, and the resulting overstated loss.

    Duplicates match on every column except the id and have a non-null store, date and value.
    """
    match_columns = [name for name in incidents.columns if name != "shrinkage_id"]
    overstated_pence = (col("bookings") - 1) * to_pence("shrinkage_value")
    return (
        incidents.dropna(subset=["store_id", "date_id", "shrinkage_value"])
        .groupBy(*match_columns)
        .agg(
            F.min("shrinkage_id").alias("first_id"),
            F.max("shrinkage_id").alias("last_id"),
            count("*").alias("bookings"),
        )
        .filter("bookings > 1")
        .withColumn("overstated_gbp", to_pounds(overstated_pence))
    )


def dq_transaction_id_gaps(lines: DataFrame) -> DataFrame:
    """Find gaps in the transaction id sequence and break each one down by cause.

    A line received with the wrong id also leaves a gap, so ``missing_ids`` is split three ways:

    reused_ids        explained by distinct lines sharing an earlier id, ignoring exact duplicates
    blank_ids         explained by lines without a valid id, allocated to the shortest gaps first
    unexplained_ids   the remainder: lines that were never received

    An id may be a number or a till id such as T00000042. Negative ids are invalid.
    """
    numeric_id = col("transaction_id")
    if isinstance(lines.schema["transaction_id"].dataType, StringType):
        numeric_id = parse_till_id(numeric_id)
    lines = lines.withColumn("transaction_id", when(numeric_id >= 0, numeric_id))
    null_id_count = (
        lines.filter("transaction_id IS NULL").distinct().agg(count("*")).scalar()
    )

    # Keep a running balance of missing lines in id order: gaps add to it and reused ids subtract.
    # Any excess over the previous maximum is not explained by reuse.
    deltas = _find_id_gaps(lines).unionByName(_reused_id_adjustments(lines))
    bucketed = checkpoint_rows(
        deltas.withColumn("range", shiftright("id", _ID_BUCKET_BITS))
    )
    bucketed = with_preceding_sum(bucketed, [], ["id"], col("lines"), "owed")
    running_balance = col("owed") + col("lines")
    gaps = (
        with_preceding_max(bucketed, [], ["id"], running_balance, "peak")
        .filter("lines > 0")
        .withColumn("short", greatest(running_balance - col("peak"), lit(0)))
        .withColumn("range", struct("short", "range"))
    )
    allocated_nulls = least("short", greatest(null_id_count - col("served"), lit(0)))
    return with_preceding_sum(
        checkpoint_rows(gaps), [], ["id"], col("short"), "served"
    ).select(
        col("id").alias("first_missing_id"),
        expr("id + lines - 1").alias("last_missing_id"),
        col("lines").alias("missing_ids"),
        expr("lines - short").alias("reused_ids"),
        allocated_nulls.alias("blank_ids"),
        (col("short") - allocated_nulls).alias("unexplained_ids"),
    )


def _reused_id_adjustments(lines: DataFrame) -> DataFrame:
    """Return each reused id with an adjustment of -1 per distinct line after the first."""
    candidates = find_duplicate_candidates(lines, "transaction_id").distinct()
    by_id = candidates.groupBy(col("transaction_id").alias("id"))
    return by_id.agg((1 - count("*")).alias("lines")).filter("lines < 0")


def _find_id_gaps(lines: DataFrame) -> DataFrame:
    """Return the first missing id and the length of each gap in the id sequence."""
    lines_with_id = lines.filter("transaction_id IS NOT NULL")
    id_ranges = checkpoint_rows(
        find_consecutive_ranges(lines_with_id, "transaction_id")
    )
    boundaries = []
    for bits in _BLOCK_BITS:
        block = shiftright("first", bits)
        next_start = lead("first").over(Window.partitionBy(block).orderBy("first"))
        boundaries.append(id_ranges.select("last", next_start.alias("next")))
        id_ranges = id_ranges.groupBy(block).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    gaps = union_all(boundaries).filter("next - last > 1")
    return gaps.selectExpr("last + 1 AS id", "next - last - 1 AS lines")
