"""Promote data from bronze through silver to gold. Bronze is never modified."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storelens.concurrency import run_concurrently
from storelens.operators.cleaning import (
    QUALITY_FLAG_COLUMN,
    OK,
    flag_labour,
    flag_shrinkage,
    flag_transactions,
)
from storelens.operators.conform import conform
from storelens.operators.joins import union_all
from storelens.operators.quality import blocking_rules
from storelens.plans.till_ingest import TillIngest
from storelens.schema import BRONZE_SCHEMAS, STAR_SCHEMAS, Star
from storelens.sources.catalog import Warehouse, register_tables
from storelens.sources.files import SharedPath
from storelens.sources.scratch import cached
from storelens.sources.tables import (
    resume_table_replacement,
    read_star,
    read_table,
    replace_tables,
    create_small_df,
    replace_table,
)

log = logging.getLogger(__name__)

_RULE_RESULT_SCHEMA = "check_name string, rule_name string, violations bigint, passed boolean, published boolean"


class QualityGateError(RuntimeError):
    """Raised when cleaned data still fails a blocking rule. Gold is left unchanged."""


def read_bronze(spark: SparkSession, warehouse: Warehouse) -> Star:
    """Read the bronze tables, unioning sales from the CSV extract and the ingested till files."""
    extracts = read_star(spark, warehouse.bronze)
    till_ingest = TillIngest(spark, warehouse)
    if not till_ingest.finished_loads():
        return extracts
    table = "fact_transactions"
    sales_sources = [till_ingest.lines().drop("file_name", "line_no")]
    if SharedPath(spark, f"{warehouse.bronze}/{table}").exists():
        sales_sources.append(
            read_table(spark, warehouse.bronze, table, BRONZE_SCHEMAS[table])
        )
    return extracts.with_tables(fact_transactions=union_all(sales_sources))


def split_by_flag(
    flagged_rows: DataFrame, table: str, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Write a fact table's OK rows to silver and the rest to quarantine, and return both tables.

    Silver uses the star schema and is sorted by date within each file so that date filters can
    skip data. Quarantined rows keep the source schema so they can be returned to the sender.
    """
    with cached(flagged_rows):
        valid_rows = conform(flagged_rows.filter(col(QUALITY_FLAG_COLUMN) == OK), table)
        rows_by_layer = {
            warehouse.silver: valid_rows.sortWithinPartitions("date_id"),
            warehouse.quarantine: flagged_rows.filter(col(QUALITY_FLAG_COLUMN) != OK),
        }
        written = run_concurrently(
            lambda layer: replace_table(rows_by_layer[layer], f"{layer}/{table}"),
            rows_by_layer,
        )
    return written[warehouse.silver], written[warehouse.quarantine]


def build_silver(bronze: Star, warehouse: Warehouse, as_of: date | None = None) -> Star:
    """Overwrite silver with distinct dimension rows and valid facts; quarantine invalid facts."""
    validators = {
        "fact_transactions": lambda: flag_transactions(bronze, as_of),
        "fact_labour": lambda: flag_labour(bronze),
        "fact_shrinkage": lambda: flag_shrinkage(bronze),
    }

    def promote_table(table: str) -> DataFrame:
        if table in validators:
            return split_by_flag(validators[table](), table, warehouse)[0]
        dimension = conform(bronze[table].distinct(), table)
        return replace_table(dimension, f"{warehouse.silver}/{table}")

    silver = Star.of(**run_concurrently(promote_table, STAR_SCHEMAS))
    register_tables(silver.dim_date.sparkSession, warehouse.silver, silver)
    return silver


def gold_publish(
    star: Star, warehouse: Warehouse, as_of: date | None = None
) -> DataFrame:
    """Overwrite gold with ``star`` if all blocking rules pass, and return each rule's result.

    All rules are evaluated and all six tables are staged before gold is modified, so ``star`` may
    be derived from gold itself. A publish interrupted while moving files is completed first.
    """
    resume_table_replacement(SparkSession.active(), warehouse.gold, star)
    rules = blocking_rules(star, as_of).drop("table_rows")
    rule_results = rules.collect()
    published = all(rule.passed for rule in rule_results)
    if published:
        replace_tables(star, warehouse.gold)
        register_tables(rules.sparkSession, warehouse.gold, star)
    log.info(
        "%s: %s",
        warehouse.gold,
        "published" if published else "refused, left as it was",
    )
    report_rows = [(*rule, published) for rule in rule_results]
    return create_small_df(rules.sparkSession, report_rows, _RULE_RESULT_SCHEMA)


def bronze_to_gold(
    bronze: Star, warehouse: Warehouse, as_of: date | None = None
) -> Star:
    """Clean bronze into silver, publish silver through the quality gate, and return gold."""
    rule_results = gold_publish(
        build_silver(bronze, warehouse, as_of), warehouse, as_of
    )
    if failed_rules := [
        rule.rule_name for rule in rule_results.filter("NOT passed").collect()
    ]:
        raise QualityGateError(f"silver breaks these rules: {', '.join(failed_rules)}")
    return read_star(rule_results.sparkSession, warehouse.gold)
