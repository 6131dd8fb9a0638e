"""Run each streaming job to completion by replaying the source tables in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.operators.tax import decode_tax
from shelfspark.plans.audit.lines import build_report_for_audit
from shelfspark.plans.report.monthly import save_report
from shelfspark.settings import HOME_STORE, SNAPSHOT_DATE
from shelfspark.sources.storage import scratch_folder, staged, new_work_dir
from shelfspark.sources.tables import Tables
from shelfspark.streaming.adoption import QuoteAdoption
from shelfspark.streaming.audits import QuoteAudit, SheetAudit
from shelfspark.streaming.batches import run_available_now, replay_as_stream
from shelfspark.streaming.below_cost import BelowCostAlerts
from shelfspark.streaming.revivals import ZeroMoverRevivals
from shelfspark.streaming.store_prices import StorePrices
from shelfspark.streaming.vendor_daily import VendorDaily

N_BATCHES = 3


def _run_replay(
    build_writer: Callable[..., DataStreamWriter], *tables: DataFrame
) -> None:
    with scratch_folder(tables[0].sparkSession, "landing") as landing_dir:
        run_available_now(
            build_writer(
                *(
                    replay_as_stream(df, f"{landing_dir}/{i}", N_BATCHES)
                    for i, df in enumerate(tables)
                )
            )
        )


def stream_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all quote lines against the saved report and return the audit table."""
    tables = Tables(spark, data_dir)
    job_dir = new_work_dir(spark, "quote-audit")
    job = QuoteAudit(save_report(tables, SNAPSHOT_DATE, job_dir), job_dir)
    _run_replay(job.writer, tables.vendor_quotes)
    return job.read()


def stream_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price sheet's line counts by audit outcome."""
    tables = Tables(spark, data_dir)
    decoded_links = decode_tax(tables.tax_links, tables.tax_labels)
    with staged(
        spark, build_report_for_audit(tables.inventory, HOME_STORE, decoded_links)
    ) as report:
        job = SheetAudit(report, new_work_dir(spark, "sheet-audit"))
        _run_replay(job.writer, tables.price_sheets)
    return job.read()


def stream_vendor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily per-vendor metrics for quote lines, unknown barcodes and cost increases."""
    tables = Tables(spark, data_dir)
    with staged(spark, build_report_for_audit(tables.inventory)) as report:
        job = VendorDaily(report, new_work_dir(spark, "vendor-daily"))
        _run_replay(job.writer, tables.vendor_quotes)
    return job.read()


def stream_store_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported stores' prices after applying all change events."""
    tables = Tables(spark, data_dir)
    job = StorePrices(spark, new_work_dir(spark, "store-prices"))
    job.start(tables.inventory)
    _run_replay(job.writer, tables.inventory_changes)
    return job.read()


def stream_zero_mover_revivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's zero movers that have a later sale in the change events."""
    tables = Tables(spark, data_dir)
    job = ZeroMoverRevivals(spark, new_work_dir(spark, "revivals"), SNAPSHOT_DATE)
    job.start(tables.inventory)
    _run_replay(job.writer, tables.inventory_changes)
    return job.read()


def stream_below_cost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings priced below cost after applying all change events."""
    tables = Tables(spark, data_dir)
    job = BelowCostAlerts(spark, new_work_dir(spark, "below-cost"))
    job.start(tables.inventory)
    _run_replay(job.writer, tables.inventory_changes)
    return job.read()


def stream_quote_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each priced quote line, count the stores that adopted its cost within two weeks."""
    tables = Tables(spark, data_dir)
    job = QuoteAdoption(spark, new_work_dir(spark, "adoption"))
    _run_replay(job.writer, tables.vendor_quotes, tables.inventory_changes)
    return job.read()
