"""Declarative data quality rules, evaluated with as few scans of each table as possible.

A table's ``ForbiddenConditionRule``, ``ForeignKeyRule`` and ``ForbiddenKeyRule`` instances share
one scan and shuffle only their counts. A ``UniqueKeyRule`` rescans its key columns, since it must
group by key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from storelens.functions.money import zero_if_null
from storelens.operators.distinct import build_bitmaps, bitmap_cardinality
from storelens.operators.joins import lookup_join, union_all
from storelens.operators.sizing import fits_broadcast


@dataclass(frozen=True, eq=False)
class Rule:
    """A named constraint on a table, belonging to a named check."""

    check: str
    name: str
    table: str


@dataclass(frozen=True, eq=False)
class ForbiddenConditionRule(Rule):
    """No row may match the condition. A condition that evaluates to null is not a violation."""

    condition: Column


@dataclass(frozen=True, eq=False)
class ForeignKeyRule(Rule):
    """Every row's key must exist in ``keys``, a table of that one column. Null never matches."""

    keys: DataFrame


@dataclass(frozen=True, eq=False)
class ForbiddenKeyRule(Rule):
    """No row's key may exist in ``keys``. A row counts as one violation per match."""

    keys: DataFrame


@dataclass(frozen=True, eq=False)
class UniqueKeyRule(Rule):
    """The key must be unique. Each extra row, and each row with a null key part, is a violation."""

    key: Sequence[str]


def count_violations(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule: ``check_name``, ``rule_name``, ``violations`` and ``table_rows``."""
    count_dfs, row_rules = [], {}
    for rule in rules:
        if isinstance(rule, UniqueKeyRule):
            count_dfs.append(_count_duplicates(tables[rule.table], rule))
        else:
            row_rules.setdefault(rule.table, []).append(rule)
    count_dfs += [
        _count_in_one_scan(tables[table], table_rules)
        for table, table_rules in row_rules.items()
    ]
    return union_all(count_dfs).select(inline("outcomes"))


def _count_in_one_scan(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count violations, joining small lookups per row and large ones after aggregating by key."""
    rules_by_col = {f"_rule_{i}": rule for i, rule in enumerate(rules)}
    pre_agg_rules = {
        count_col: rule
        for count_col, rule in rules_by_col.items()
        if isinstance(rule, ForbiddenConditionRule) or fits_broadcast(rule.keys)
    }
    post_agg_rules = {
        count_col: rule
        for count_col, rule in rules_by_col.items()
        if count_col not in pre_agg_rules
    }

    counts_df = _with_violations(df.withColumn("_rows", lit(1)), pre_agg_rules)
    if post_agg_rules:
        keys = sorted(
            {key for rule in post_agg_rules.values() for key in rule.keys.columns}
        )
        sums = (
            F.sum(count_col).alias(count_col) for count_col in ("_rows", *pre_agg_rules)
        )
        counts_df = _with_violations(
            counts_df.groupBy(*keys).agg(*sums), post_agg_rules
        )
    results = (
        _rule_result(rule, F.sum(count_col)) for count_col, rule in rules_by_col.items()
    )
    return counts_df.agg(array(*results).alias("outcomes"))


def _with_violations(
    counts_df: DataFrame, rules_by_col: Mapping[str, Rule]
) -> DataFrame:
    """Add a violation count column per rule, weighted by the source row count in ``_rows``."""
    violations_per_row = {}
    for count_col, rule in rules_by_col.items():
        if isinstance(rule, ForbiddenConditionRule):
            violations_per_row[count_col] = rule.condition
            continue
        key_counts_df = rule.keys.groupBy(rule.keys.columns).agg(
            F.count("*").alias(count_col)
        )
        counts_df = lookup_join(counts_df, key_counts_df, rule.keys.columns, "left")
        violations_per_row[count_col] = (
            col(count_col).isNull()
            if isinstance(rule, ForeignKeyRule)
            else col(count_col)
        )
    return counts_df.withColumns(
        {
            count_col: count.cast("long") * col("_rows")
            for count_col, count in violations_per_row.items()
        }
    )


def _count_duplicates(df: DataFrame, rule: UniqueKeyRule) -> DataFrame:
    *leading_cols, last_col = rule.key
    bitmaps_df = build_bitmaps(df, leading_cols, last_col, _rows=lit(1))
    for column in leading_cols:
        bitmaps_df = bitmaps_df.withColumn(
            "bits", when(col(column).isNotNull(), col("bits"))
        )
    result = _rule_result(rule, F.sum("_rows") - bitmap_cardinality("bits"))
    return bitmaps_df.agg(array(result).alias("outcomes"))


def _rule_result(rule: Rule, violations: Column) -> Column:
    return struct(
        lit(rule.check).alias("check_name"),
        lit(rule.name).alias("rule_name"),
        zero_if_null(violations).alias("violations"),
        zero_if_null(F.sum("_rows")).alias("table_rows"),
    )
