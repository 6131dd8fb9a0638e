"""Audit job entry points, run on a directory of tables for the home store."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators.audit import select_audit_columns
from shelfspark.operators.catalog import flag_zero_movers
from shelfspark.operators.tax import decode_tax
from shelfspark.plans.audit import findings, lines, offers
from shelfspark.plans.audit.price_table import PriceTable
from shelfspark.plans.audit.sheets import PriceSheetLoader
from shelfspark.plans.report import items, monthly, publishing
from shelfspark.settings import HOME_STORE, SNAPSHOT_DATE
from shelfspark.sources.storage import new_work_dir
from shelfspark.sources.tables import Tables


def _build_audit_lines(tables: Tables) -> DataFrame:
    decoded_links = decode_tax(tables.tax_links, tables.tax_labels)
    report = lines.build_report_for_audit(tables.inventory, HOME_STORE, decoded_links)
    return lines.build_audit_lines(tables.vendor_quotes, report)


def _compare_prices(tables: Tables) -> DataFrame:
    return lines.compare_prices(
        tables.vendor_quotes, lines.build_report_for_audit(tables.inventory)
    )


def price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quote line with current and proposed values, margins and change flags."""
    return select_audit_columns(_build_audit_lines(Tables(spark, data_dir)))


def price_audit_all_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each matched line against every open store that carries its item."""
    tables = Tables(spark, data_dir)
    decoded_links = decode_tax(tables.tax_links, tables.tax_labels)
    return lines.build_price_audit_all_stores(
        tables.vendor_quotes, tables.inventory, decoded_links, tables.stores
    )


def audit_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the report, audit against the saved copy and write one CSV sheet per vendor."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_dir(spark, "audit-csv")
    report = monthly.save_report(tables, SNAPSHOT_DATE, output_dir)
    audit = lines.build_price_audit(tables.vendor_quotes, report)
    return publishing.publish_audit_sheets(
        audit, f"{output_dir}/audit_sheets", SNAPSHOT_DATE
    )


def price_sheet_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price sheets into the quote and quarantine tables, and return all their lines."""
    loader = PriceSheetLoader(spark, new_work_dir(spark, "sheet-intake"))
    loader.load(Tables(spark, data_dir).price_sheets)
    return loader.read()


def vendor_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the audit in one row per vendor."""
    return findings.summarize_by_vendor(_build_audit_lines(Tables(spark, data_dir)))


def audit_change_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quote line and changed attribute."""
    return findings.build_change_list(_build_audit_lines(Tables(spark, data_dir)))


def margin_keeping_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin-preserving retail price for each quoted cost change."""
    return findings.compute_margin_preserving_retail(
        _compare_prices(Tables(spark, data_dir))
    )


def case_cost_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that appear to compare a case cost with a unit cost."""
    return findings.find_case_cost_mismatches(_compare_prices(Tables(spark, data_dir)))


def quote_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quoted size with the system size for each matched line."""
    return findings.compare_sizes(_compare_prices(Tables(spark, data_dir)))


def best_quote_per_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest of the vendors' latest offers for each barcode."""
    tables = Tables(spark, data_dir)
    return offers.find_best_quotes(
        tables.vendor_quotes, lines.build_report_for_audit(tables.inventory)
    )


def quote_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of quoted cost changes per vendor and barcode."""
    return offers.build_cost_history(Tables(spark, data_dir).vendor_quotes)


def vendor_list_omissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active items that their supplier no longer quotes."""
    tables = Tables(spark, data_dir)
    barcode_rows = items.build_barcode_rows(
        tables.inventory, ("upc", "name", "discontinued")
    )
    report = items.with_store_columns(barcode_rows, tables.inventory, [HOME_STORE])
    return offers.find_price_list_omissions(
        tables.vendor_quotes, flag_zero_movers(report, SNAPSHOT_DATE)
    )


def quote_apply_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the home store's price table, upsert the quotes and return the result."""
    tables = Tables(spark, data_dir)
    price_table = PriceTable(spark, new_work_dir(spark, "price-table"))
    price_table.start(tables.inventory)
    price_table.apply(tables.vendor_quotes, tables.inventory)
    return price_table.read()
