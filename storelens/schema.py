"""Schemas for bronze, as delivered by source systems, and the star tables that all reports read.

These schemas define no constraints. Every column is nullable and any key may be duplicated or
orphaned; integrity is audited, not enforced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame

WEEK = ("year", "fiscal_week")
STORE_WEEK = ("store_id", *WEEK)
STORE_DAY = ("store_id", "date_id")

STAR_SCHEMAS = {
    "dim_date": (
        "date_id bigint, full_date date, day_of_week string, day_number int, week_number int, "
        "fiscal_week int, month_number int, month_name string, quarter int, year int, "
        "is_weekend boolean, is_bank_holiday boolean"
    ),
    "dim_store": (
        "store_id bigint, store_name string, region string, store_format string, "
        "store_size_sqft int, manager_email string, open_date date"
    ),
    "dim_product": (
        "product_id bigint, product_name string, category string, subcategory string, "
        "unit_cost decimal(8,2), is_active boolean"
    ),
    "fact_transactions": (
        "transaction_id bigint, date_id bigint, store_id bigint, product_id bigint, "
        "quantity int, unit_price decimal(8,2), transaction_hour int, is_promotion boolean"
    ),
    "fact_labour": (
        "labour_id bigint, date_id bigint, store_id bigint, hours_scheduled decimal(6,1), "
        "hours_worked decimal(6,1), hourly_rate decimal(6,2), total_labour_cost decimal(10,2), "
        "headcount int"
    ),
    "fact_shrinkage": (
        "shrinkage_id bigint, date_id bigint, store_id bigint, product_id bigint, "
        "shrinkage_value decimal(10,2), shrinkage_units int, cause_code string, "
        "detected_by string"
    ),
}

# Schemas of the extract files delivered by source systems.
EXTRACT_SCHEMAS = {
    "dim_date": (
        "date_key bigint, full_date date, year int, month int, month_name string, quarter int, "
        "day_of_week int, day_name string, week_number int, fiscal_week int, fiscal_year int, "
        "is_weekend int, is_bank_holiday int"
    ),
    "dim_store": (
        "store_id bigint, store_name string, region string, format string, size_sqft int, "
        "manager_id bigint, opening_date date, target_weekly_sales decimal(12,2)"
    ),
    "dim_product": (
        "product_id bigint, product_name string, category string, subcategory string, "
        "unit_price decimal(8,2), cost_price decimal(8,2), margin_band string, "
        "supplier_id bigint, is_own_label int"
    ),
    "fact_transactions": (
        "transaction_id string, store_id bigint, product_id bigint, transaction_date date, "
        "transaction_hour int, quantity int, unit_price decimal(8,2), "
        "net_sales_value decimal(10,2), transaction_type string"
    ),
    "fact_labour": (
        "store_id bigint, shift_date date, fiscal_week int, contracted_hours decimal(6,1), "
        "actual_hours decimal(6,1), hourly_rate decimal(6,2), total_labour_cost decimal(10,2)"
    ),
    "fact_shrinkage": (
        "store_id bigint, shrinkage_date date, fiscal_week int, cause_code string, "
        "category string, shrinkage_value decimal(10,2)"
    ),
}

# Bronze adds two audit columns to each sales line; the load time is in UTC.
BRONZE_SCHEMAS = EXTRACT_SCHEMAS | {
    "fact_transactions": EXTRACT_SCHEMAS["fact_transactions"]
    + ", load_timestamp timestamp_ntz, data_quality_flag string"
}

# Raw till files, one row per line of text; line 1 is the header.
TILL_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def _table_property(name: str) -> property:
    return property(lambda star: star[name], doc=f"The {name} table.")


class Star(Mapping[str, DataFrame]):
    """A lazily loaded mapping of the three fact and three dimension tables, keyed by name."""

    dim_date = _table_property("dim_date")
    dim_store = _table_property("dim_store")
    dim_product = _table_property("dim_product")
    fact_transactions = _table_property("fact_transactions")
    fact_labour = _table_property("fact_labour")
    fact_shrinkage = _table_property("fact_shrinkage")

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        names: Iterable[str] = STAR_SCHEMAS,
    ):
        self._open_table = cache(open_table)
        self._names = tuple(names)

    @classmethod
    def of(cls, **tables: DataFrame) -> Star:
        """Wrap existing DataFrames. Unused tables may be omitted."""
        return cls(tables.__getitem__, tables)

    def with_tables(self, **tables: DataFrame) -> Star:
        """Return a new Star with the given tables replaced."""
        return Star(
            lambda name: tables[name] if name in tables else self[name], self._names
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
