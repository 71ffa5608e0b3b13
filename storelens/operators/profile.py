"""Data profiling: row counts, ranges and totals, with no cleaning or filtering applied."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
)

from storelens.functions.money import (
    line_pence,
    money_sum,
    net_sales,
    zero_if_null,
    to_pounds,
    ratio,
)
from storelens.operators.distinct import aggregate_by_each_key
from storelens.operators.joins import union_all


def profile_overview(lines: DataFrame) -> DataFrame:
    """Return one row with line count, distinct stores and products, sales and date key range."""
    keys = ["date_id", "store_id", "product_id"]
    return aggregate_by_each_key(lines, keys, lines=lit(1), pence=line_pence()).agg(
        zero_if_null(F.sum("lines")).alias("total_transactions"),
        count("store_id").alias("stores"),
        count("product_id").alias("products"),
        to_pounds(F.sum("pence")).alias("total_sales_gbp"),
        F.min("date_id").alias("from_date"),
        F.max("date_id").alias("to_date"),
    )


def line_summary(lines: DataFrame) -> DataFrame:
    """Return one row with the aggregates used by ``profile_values`` and ``profile_totals``."""
    return lines.agg(
        count("*").alias("transactions"),
        net_sales().alias("total_sales"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        ratio(money_sum("unit_price"), count("unit_price")).alias("avg_price"),
        F.min("quantity").alias("min_qty"),
        F.max("quantity").alias("max_qty"),
        _mean_line_value().alias("avg_transaction_value"),
    )


def profile_values(lines: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Return one row with the price range and mean, quantity range and mean line value.

    Pass a precomputed ``line_summary`` as ``summary`` to avoid another scan.
    """
    summary = line_summary(lines) if summary is None else summary
    return summary.select(
        "min_price",
        "max_price",
        "avg_price",
        "min_qty",
        "max_qty",
        "avg_transaction_value",
    )


def profile_totals(lines: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Return one row with line count, total sales in pounds and millions, and mean line value.

    Pass a precomputed ``line_summary`` as ``summary`` to avoid another scan.
    """
    summary = line_summary(lines) if summary is None else summary
    return summary.select(
        "transactions",
        "total_sales",
        col("avg_transaction_value").alias("avg_basket"),
        F.round(ratio("total_sales", lit(1_000_000)), 3).alias("total_sales_millions"),
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def profile_columns(
    tables: Mapping[str, DataFrame], **measures: Callable[[str, str], Column]
) -> DataFrame:
    """Return row and null counts for every column, scanning each table once.

    Each extra measure takes a table name and a column name and returns an aggregate expression.
    """

    def build_stats(table: str, column: str) -> Column:
        return struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(column).isNull()).alias("null_count"),
            *(measure(table, column).alias(name) for name, measure in measures.items()),
        )

    return union_all(
        df.agg(
            array(*(build_stats(table, column) for column in df.columns)).alias(
                "columns"
            )
        )
        for table, df in tables.items()
    ).select(inline("columns"))


def distinct_counts(
    tables: Mapping[str, DataFrame], unique: Collection[str] = ()
) -> DataFrame:
    """Return the exact count of distinct non-null values in each column of each table.

    Columns are unpivoted into narrow (column, value) pairs and partially deduplicated before the
    shuffle. The high-cardinality columns in ``unique`` would make that step less effective for
    the others, so each is counted separately.
    """

    def count_batch(table: str, columns: list[str]) -> DataFrame:
        values = posexplode(array(*(col(name).cast("string") for name in columns)))
        grouped = tables[table].select(values).distinct().groupBy("pos")
        return grouped.agg(count("col").alias("distinct_count")).select(
            lit(table).alias("table_name"),
            lit(columns)[col("pos")].alias("column_name"),
            "distinct_count",
        )

    def split_into_batches(columns: list[str]) -> list[list[str]]:
        low_cardinality_cols = [name for name in columns if name not in unique]
        return [low_cardinality_cols, *([name] for name in columns if name in unique)]

    return union_all(
        count_batch(table, columns)
        for table, df in tables.items()
        for columns in filter(None, split_into_batches(df.columns))
    )


def _mean_line_value() -> Column:
    return F.round(ratio(net_sales(), count(line_pence())), 2)
