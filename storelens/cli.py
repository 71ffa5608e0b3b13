"""Command-line interface. Each subcommand is a function whose parameters become its options.

The exit status is 1 if an audit or the quality gate fails, so that a scheduler can stop the run.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import calendar, performance
from storelens.plans import extracts, promotion, reports
from storelens.plans.loads import build_folder_manifest, load_from_manifest
from storelens.plans.quarantine import SalesQuarantine
from storelens.plans.refresh import WeeklySalesTable
from storelens.plans.till_ingest import TillIngest
from storelens.plans.upserts import History
from storelens.queries.listing import all_queries
from storelens.schema import BRONZE_SCHEMAS, STAR_SCHEMAS
from storelens.session import build_session
from storelens.sources import catalog
from storelens.sources.catalog import Warehouse
from storelens.sources.csv import write_csv, export_tables
from storelens.sources.files import SharedPath
from storelens.sources.tables import read_star
from storelens.sources.text import read_numbered_lines
from storelens.streaming.feeds import read_file_stream
from storelens.streaming.labour import LabourRatioCheck
from storelens.streaming.sales import DailySales, SalesLineDeduplicator, QualityCounters
from storelens.streaming.shrinkage import ShrinkageAlerts
from storelens.streaming.silences import FeedGapMonitor
from storelens.streaming.tills import start_till_folder_stream

_OPTIONS = {
    "as_of": {
        "type": date.fromisoformat,
        "help": "today's date (default: the current date)",
    },
    "batch": {
        "help": "a name for this delivery; a name that was applied before is skipped"
    },
    "bronze": {"help": "folder of tables in the bronze layout"},
    "csv": {"help": "folder of CSV extracts, one TABLE.csv per table"},
    "data": {"help": "snapshot folder, as described in the README"},
    "end": {"type": date.fromisoformat, "help": "last day"},
    "every": {
        "help": "keep running at this interval, such as '10 minutes' (default: catch up)"
    },
    "feed": {"help": "folder in which the feed's Parquet files land"},
    "files": {"help": "folder of raw till CSV files"},
    "infer": {"action": "store_true", "help": "infer types from the text"},
    "layout": {
        "choices": ("star", "bronze"),
        "help": "the calendar's columns and week rule",
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "now": {
        "type": datetime.fromisoformat,
        "help": "the time in UTC (default: the current time)",
    },
    "output": {"help": "where the results are stored"},
    "payroll": {"help": "folder in which the payroll feed's Parquet files land"},
    "period_end": {
        "type": date.fromisoformat,
        "help": "last loaded day (default: today's date)",
    },
    "star": {"help": "folder of the six star tables, such as WAREHOUSE/gold"},
    "start": {"type": date.fromisoformat, "help": "first day, a 1 January"},
    "text": {"help": "the Spark SQL to run"},
    "warehouse": {"type": Warehouse, "help": "root folder of the layers"},
}
_TRANSACTIONS_SCHEMA = BRONZE_SCHEMAS["fact_transactions"]
_COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def _command(run: Callable[..., DataFrame | None]) -> Callable[..., DataFrame | None]:
    _COMMANDS[run.__name__.replace("_", "-")] = run
    return run


@_command
def query(
    spark: SparkSession,
    name: str,
    data: str,
    as_of: date | None = None,
    period_end: date | None = None,
) -> DataFrame:
    """Run a predefined query on a snapshot."""
    query_fn = all_queries()[name]
    today = as_of or datetime.now(UTC).date()
    dates = {"as_of": today, "period_end": period_end or today}
    date_kwargs = {
        key: day
        for key, day in dates.items()
        if key in inspect.signature(query_fn).parameters
    }
    return reports.sort_for_display(name, query_fn(spark, data, **date_kwargs))


@_command
def sql(spark: SparkSession, star: str, text: str) -> DataFrame:
    """Run ad hoc SQL against the six star schema tables."""
    return catalog.run_sql(read_star(spark, star), text)


@_command
def create_layers(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Create the layers in the catalog and register the existing silver and gold tables."""
    catalog.create_layers(spark, warehouse)
    for layer in catalog.LAYERS:
        catalog.register_layer(spark, warehouse, layer)
    return catalog.describe_layer(spark, "bronze")


@_command
def build_calendar(
    spark: SparkSession, start: date, end: date, layout: str = "star"
) -> DataFrame:
    """Build a calendar; add --save-csv to export it."""
    build = calendar.star_calendar if layout == "star" else calendar.bronze_calendar
    return build(spark, start, end)


@_command
def load_bronze(spark: SparkSession, csv: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the bronze tables with the source extracts, skipping missing ones."""
    return load_from_manifest(
        spark, build_folder_manifest(csv), warehouse.bronze, datetime.now(UTC)
    )


@_command
def load_star(
    spark: SparkSession, csv: str, output: str, infer: bool = False
) -> DataFrame:
    """Overwrite the star schema tables with extracts in the star layout."""
    schemas = dict.fromkeys(STAR_SCHEMAS) if infer else STAR_SCHEMAS
    return load_from_manifest(spark, build_folder_manifest(csv, schemas), output)


@_command
def export_star(spark: SparkSession, star: str, csv: str) -> None:
    """Export the six star schema tables as CSV extracts."""
    export_tables(read_star(spark, star), csv, compressed=False)


@_command
def load_tills(spark: SparkSession, files: str, warehouse: Warehouse) -> DataFrame:
    """Load new till files into bronze and quarantine malformed lines."""
    ingest = TillIngest(spark, warehouse)
    ingest.load(read_numbered_lines(spark, files))
    return ingest.file_report()


@_command
def promote(
    spark: SparkSession, warehouse: Warehouse, as_of: date | None = None
) -> DataFrame:
    """Promote bronze to gold through cleaning and the quality gate; show the labour KPI."""
    gold = promotion.bronze_to_gold(
        promotion.read_bronze(spark, warehouse), warehouse, as_of
    )
    return performance.weekly_costs(gold)


@_command
def publish(
    spark: SparkSession, star: str, warehouse: Warehouse, as_of: date | None = None
) -> DataFrame:
    """Publish the star schema tables to gold if they pass every blocking rule."""
    if SharedPath(spark, star).uri() == SharedPath(spark, warehouse.gold).uri():
        raise ValueError(
            "gold cannot be published onto itself; use the audit command to check it"
        )
    return promotion.gold_publish(read_star(spark, star), warehouse, as_of)


@_command
def audit(
    spark: SparkSession, star: str, output: str, as_of: date | None = None
) -> DataFrame:
    """Write the eight data-quality reports and show which of them pass."""
    return reports.quality_audit_run(read_star(spark, star), output, as_of)


@_command
def report_kpis(spark: SparkSession, star: str, output: str) -> DataFrame:
    """Write the five sales and labour reports."""
    return reports.kpi_report_run(read_star(spark, star), output)


@_command
def report_shrinkage(spark: SparkSession, star: str, output: str) -> DataFrame:
    """Write the shrinkage alerts, causes and rates."""
    return reports.shrinkage_report_run(read_star(spark, star), output)


@_command
def report_managers(spark: SparkSession, star: str, output: str) -> None:
    """Write one weekly extract per manager."""
    extracts.write_manager_extracts(read_star(spark, star), output)


@_command
def review(spark: SparkSession, csv: str, output: str) -> DataFrame:
    """Load a star schema from CSV, write the five analyst reports and count the alerts."""
    return reports.store_review_run(spark, csv, output)


@_command
def merge(
    spark: SparkSession, star: str, bronze: str, output: str, batch: str
) -> DataFrame:
    """Merge all five feeds into a history seeded from the star schema; show the labour KPI."""
    history = History(spark, output)
    initial_star = read_star(spark, star)
    history.refresh(initial_star, read_star(spark, bronze), batch)
    return performance.weekly_costs(history.star(initial_star.dim_date))


@_command
def hold_sales(
    spark: SparkSession, star: str, bronze: str, output: str, batch: str
) -> None:
    """Accept sales lines that match the store and product dimensions; quarantine the rest."""
    tables = read_star(spark, star)
    transactions = read_star(spark, bronze).fact_transactions
    SalesQuarantine(spark, output).admit(
        transactions, tables.dim_store, tables.dim_product, batch
    )


@_command
def release_sales(spark: SparkSession, bronze: str, output: str) -> DataFrame:
    """Release quarantined lines that match the updated store and product dimensions."""
    quarantine = SalesQuarantine(spark, output)
    tables = read_star(spark, bronze)
    quarantine.replay(tables.dim_store, tables.dim_product)
    return quarantine.ever_held().groupBy("held_for", "status").count()


@_command
def refresh_weeks(
    spark: SparkSession, star: str, bronze: str, output: str, batch: str
) -> None:
    """Add the sales feed to a store-week table seeded from the star schema."""
    tables = read_star(spark, star)
    weekly_sales = WeeklySalesTable(output, tables.dim_date)
    weekly_sales.seed(tables.fact_transactions)
    weekly_sales.add(read_star(spark, bronze).fact_transactions, batch)


@_command
def follow_tills(
    spark: SparkSession, files: str, warehouse: Warehouse, every: str | None = None
) -> None:
    """Stream: load each raw till file into bronze once, as it lands."""
    start_till_folder_stream(
        spark, files, TillIngest(spark, warehouse), every
    ).awaitTermination()


@_command
def follow_lines(
    spark: SparkSession, feed: str, output: str, every: str | None = None
) -> None:
    """Stream: deduplicate sales lines."""
    SalesLineDeduplicator(spark, output).start(
        read_file_stream(spark, feed, _TRANSACTIONS_SCHEMA), every
    ).awaitTermination()


@_command
def follow_sales(
    spark: SparkSession, feed: str, output: str, every: str | None = None
) -> None:
    """Stream: maintain daily sales totals per store."""
    DailySales(spark, output).start(
        read_file_stream(spark, feed, _TRANSACTIONS_SCHEMA), every
    ).awaitTermination()


@_command
def follow_quality(
    spark: SparkSession, feed: str, bronze: str, output: str, every: str | None = None
) -> None:
    """Stream: count null, orphaned and invalid sales lines per hour."""
    job = QualityCounters(spark, output, read_star(spark, bronze))
    job.start(
        read_file_stream(spark, feed, _TRANSACTIONS_SCHEMA), every
    ).awaitTermination()


@_command
def follow_silences(
    spark: SparkSession, feed: str, output: str, every: str | None = None
) -> None:
    """Stream: track each store's load times for the silent-stores command."""
    FeedGapMonitor(spark, output).start(
        read_file_stream(spark, feed, _TRANSACTIONS_SCHEMA), every
    ).awaitTermination()


@_command
def silent_stores(
    spark: SparkSession, output: str, now: datetime | None = None
) -> DataFrame:
    """Show the stores whose feed, as follow-silences stored it, has been quiet for two days."""
    return FeedGapMonitor(spark, output).silences(now).filter("resumed_at IS NULL")


@_command
def follow_labour(
    spark: SparkSession, feed: str, payroll: str, output: str, every: str | None = None
) -> None:
    """Stream: check the labour-to-sales ratio for each store and day."""
    sales_stream = read_file_stream(spark, feed, _TRANSACTIONS_SCHEMA)
    labour_stream = read_file_stream(spark, payroll, BRONZE_SCHEMAS["fact_labour"])
    LabourRatioCheck(spark, output).start(
        sales_stream, labour_stream, every
    ).awaitTermination()


@_command
def follow_shrinkage(
    spark: SparkSession, feed: str, star: str, output: str, every: str | None = None
) -> None:
    """Stream: raise, reclassify and retract shrinkage alerts."""
    job = ShrinkageAlerts(spark, output, read_star(spark, star))
    job.start(
        read_file_stream(spark, feed, STAR_SCHEMAS["fact_shrinkage"]), every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="storelens", description="Store analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_OPTIONS[parameter.name],
            )
        subparser.add_argument(
            "--show", type=int, default=40, help="rows to print (default: 40)"
        )
        subparser.add_argument(
            "--save-csv", help="write the whole result here instead of printing"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    handler = _COMMANDS[options.pop("command")]
    num_rows = options.pop("show")
    csv_path = options.pop("save_csv")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = handler(build_session(), **options)
    if result is None:
        return 0
    if csv_path:
        write_csv(result, csv_path)
    else:
        result.show(num_rows, truncate=40)
    return int(
        handler in (audit, publish) and not result.filter("NOT passed").isEmpty()
    )
