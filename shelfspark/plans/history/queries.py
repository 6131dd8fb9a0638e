"""Change feed jobs that process a directory of tables from the snapshot to the end of the feed."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans.history import months, prices
from shelfspark.plans.history.item_master import ItemMaster
from shelfspark.plans.history.live_report import IncrementalReport
from shelfspark.plans.report.monthly import report_path, save_report
from shelfspark.settings import FEED_MONTH_ENDS, SNAPSHOT_DATE
from shelfspark.sources.snapshots import read_month, read_snapshots
from shelfspark.sources.storage import new_work_dir
from shelfspark.sources.tables import Tables

N_LOADS = 3


def inventory_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the item master, merge the change feed in batches, and return the result."""
    tables = Tables(spark, data_dir)
    master = ItemMaster(spark, new_work_dir(spark, "item-master"))
    master.start(tables.inventory)
    master.catch_up(tables.inventory_changes, N_LOADS)
    return master.read()


def report_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the report, refresh it from the change feed in batches, and return the result."""
    tables = Tables(spark, data_dir)
    report = IncrementalReport(tables, new_work_dir(spark, "live-report"))
    report.start(SNAPSHOT_DATE)
    report.catch_up(tables.inventory_changes, FEED_MONTH_ENDS[-1], N_LOADS)
    return report.read()


def report_month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the reports for the snapshot and the following month, and diff the saved copies."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_dir(spark, "month-diff")
    snapshot_report = save_report(tables, SNAPSHOT_DATE, output_dir)
    months.backfill_reports(
        tables,
        FEED_MONTH_ENDS[:1],
        report_path(output_dir),
        snapshot_report=snapshot_report,
    )
    return months.diff_reports(
        snapshot_report, read_month(spark, report_path(output_dir), FEED_MONTH_ENDS[0])
    )


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every month-end report and return the trend by department."""
    path = report_path(new_work_dir(spark, "backfill"))
    months.backfill_reports(
        Tables(spark, data_dir), (SNAPSHOT_DATE, *FEED_MONTH_ENDS), path
    )
    return months.compute_department_trend(read_snapshots(spark, path))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cost and retail price history to Parquet and read it back."""
    tables = Tables(spark, data_dir)
    path = new_work_dir(spark, "price-history")
    prices.build_price_history(
        tables.inventory, tables.inventory_changes
    ).write.parquet(path)
    return spark.read.parquet(path)


def audit_at_quote_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each matched quote with the home store's cost and retail at quote time."""
    tables = Tables(spark, data_dir)
    return prices.audit_at_quote_time(
        tables.vendor_quotes, tables.inventory, tables.inventory_changes
    )
