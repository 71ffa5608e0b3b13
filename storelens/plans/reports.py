"""Jobs that compute a set of reports, write them and return a summary of the output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, lit

from storelens.functions.money import zero_if_null
from storelens.operators import anomalies, kpi, profile, quality, shrinkage
from storelens.operators.joins import union_all
from storelens.plans.loads import build_folder_manifest, load_from_manifest
from storelens.schema import STAR_SCHEMAS, Star
from storelens.sources.scratch import checkpoint_rows, staged
from storelens.sources.tables import read_star, replace_tables, replace_table

# Display sort columns for each report; a leading minus means descending.
REPORT_SORT_ORDER = {
    "dq_date_gaps": "gap_after_this_date",
    "dq_store_coverage": "coverage_pct",
    "dq_labour_sanity": "-labour_pct",
    "weekly_sales": "year fiscal_week -net_sales",
    "labour_cost_pct": "year fiscal_week -labour_cost_pct",
    "week_on_week": "year fiscal_week store_name",
    "category_region_sales": "year month_number region -net_sales",
    "top_products": "sales_rank",
    "labour_period_review": "-labour_pct",
    "rolling_zscore_alerts": "-z_score",
    "static_zscore_alerts": "-z_score",
    "shrinkage_by_cause": "year month_number -total_shrinkage_gbp",
    "shrinkage_pct_of_sales": "-shrinkage_pct",
}


def sort_for_display(name: str, report: DataFrame) -> DataFrame:
    """Sort a report for display. Reports are written unsorted to avoid a shuffle."""
    sort_keys = REPORT_SORT_ORDER.get(name.removesuffix("_corrected"), "").split()
    sort_order = [
        desc(key[1:]) if key.startswith("-") else asc(key) for key in sort_keys
    ]
    return report.orderBy(*sort_order) if sort_order else report


def quality_audit_run(
    star: Star, output_dir: str, as_of: date | None = None
) -> DataFrame:
    """Write the eight data quality reports and a pass/fail summary, and return the summary."""
    advisory_reports = {
        "dq_date_gaps": quality.dq_date_gaps(star.dim_date),
        "dq_store_coverage": quality.dq_store_coverage(star),
        "dq_labour_sanity": quality.dq_labour_sanity(star),
        "dq_summary": quality.dq_summary(star),
    }
    with staged(quality.blocking_rules(star, as_of)) as rule_results:
        blocking_reports = {
            check: quality.build_check_report(rule_results, check)
            for check in quality.BLOCKING_CHECKS
        }
        written = replace_tables(advisory_reports | blocking_reports, output_dir)

    finding_counts = {
        **{
            check: F.sum(count_col)
            for check, (_, count_col) in quality.BLOCKING_CHECKS.items()
        },
        "dq_date_gaps": count("*"),
        "dq_store_coverage": count_if(col("coverage_pct") < quality.MIN_COVERAGE_PCT),
        "dq_labour_sanity": count("*"),
        "dq_summary": lit(0),
    }
    summary = union_all(
        written[name].agg(
            *_report_summary_columns(name), zero_if_null(count_expr).alias("findings")
        )
        for name, count_expr in finding_counts.items()
    )
    return replace_table(
        summary.withColumn("passed", col("findings") == 0), f"{output_dir}/dq_verdict"
    )


def kpi_report_run(star: Star, output_dir: str) -> DataFrame:
    """Write the five KPI reports and return the row count and total sales of each.

    Totals differ because each report drops only the lines with no match in a dimension it uses.
    """
    product_reports = {
        "category_region_sales": kpi.category_region_sales(star),
        "top_products": kpi.top_products(star),
    }
    with kpi.weekly_reports(star) as weekly_reports:
        written = replace_tables(weekly_reports | product_reports, output_dir)
    sales_cols = dict.fromkeys(written, "net_sales") | {"top_products": "total_sales"}
    return union_all(
        report.agg(
            *_report_summary_columns(name), F.sum(sales_cols[name]).alias("sales_total")
        )
        for name, report in written.items()
    )


def shrinkage_report_run(star: Star, output_dir: str) -> DataFrame:
    """Write the shrinkage alert, cause and rate reports; return row counts and losses by label."""
    reports = {
        "rolling_zscore_alerts": anomalies.rolling_zscore_alerts(star),
        "shrinkage_by_cause": shrinkage.shrinkage_by_cause(star),
        "shrinkage_pct_of_sales": shrinkage.shrinkage_pct_of_sales(star),
    }
    written = replace_tables(reports, output_dir)

    def summarize_by_label(name: str, label: Column, loss_col: str) -> DataFrame:
        grouped = written[name].groupBy(lit(name).alias("report"), label.alias("label"))
        return grouped.agg(
            count("*").alias("result_rows"), F.sum(loss_col).alias("shrinkage_gbp")
        )

    return union_all(
        [
            summarize_by_label(
                "rolling_zscore_alerts", col("alert_level"), "this_week_gbp"
            ),
            summarize_by_label("shrinkage_by_cause", lit("ALL"), "total_shrinkage_gbp"),
            summarize_by_label(
                "shrinkage_pct_of_sales", col("benchmark_status"), "shrinkage_gbp"
            ),
        ]
    )


def store_review_run(
    spark: SparkSession, csv_folder: str, output_dir: str
) -> DataFrame:
    """Run the analyst review on the six star-schema CSV extracts; return alert counts by level.

    The tables are written to ``output_dir/star``. Three sales profiles, the early-year labour
    review and the full-history z-score alerts are written to ``output_dir/reports``.
    """
    load_results = load_from_manifest(
        spark, build_folder_manifest(csv_folder, STAR_SCHEMAS), f"{output_dir}/star"
    )
    if missing_tables := [
        row.table_name for row in load_results.filter("status = 'MISSING'").collect()
    ]:
        raise FileNotFoundError(
            f"{csv_folder} has no extract of {', '.join(missing_tables)}"
        )
    star = read_star(spark, f"{output_dir}/star")
    summary = checkpoint_rows(profile.line_summary(star.fact_transactions))
    reports = {
        "profile_overview": profile.profile_overview(star.fact_transactions),
        "profile_values": profile.profile_values(star.fact_transactions, summary),
        "profile_totals": profile.profile_totals(star.fact_transactions, summary),
        "labour_period_review": kpi.labour_period_review(star),
        "static_zscore_alerts": anomalies.static_zscore_alerts(star),
    }
    written = replace_tables(reports, f"{output_dir}/reports")
    return anomalies.alert_counts(written["static_zscore_alerts"])


def _report_summary_columns(name: str) -> list[Column]:
    return [lit(name).alias("report"), count("*").alias("result_rows")]
