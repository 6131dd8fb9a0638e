"""Each extract and report step as a standalone query over a directory of source tables.

Use these to inspect a step's output on real data when debugging an unexpected value.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import catalog, export, filters, tax
from shelfspark.plans.report import extract, items
from shelfspark.plans.report.monthly import build_report_from_tables
from shelfspark.plans.report.queries import BUYER_FILTERS
from shelfspark.settings import (
    GST_CODE,
    HOME_STORE,
    PST_CODE,
    REPORTED_STORES,
    SNAPSHOT_DATE,
    VIC,
)
from shelfspark.sources import snapshots
from shelfspark.sources.schemas import FAMILY_KEY, ITEM_KEY, LISTING_KEY
from shelfspark.sources.storage import new_work_dir
from shelfspark.sources.tables import Tables


def _distinct_item_keys(tables: Tables) -> DataFrame:
    return tables.inventory.select(*ITEM_KEY).distinct()


def _select_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Tables(spark, data_dir).inventory.select(*LISTING_KEY, *columns)


def read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inventory, validating and casting it to its declared schema."""
    return Tables(spark, data_dir).inventory


def store_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the inventory to the home store."""
    return catalog.filter_by_stores(
        Tables(spark, data_dir).inventory, HOME_STORE.store_id
    )


def fill_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls in the inventory's string columns with empty strings."""
    return catalog.fill_null_strings(Tables(spark, data_dir).inventory)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from the inventory."""
    return catalog.distinct_rows(Tables(spark, data_dir).inventory)


def sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory row's last sale as both a timestamp and a date."""
    return catalog.with_last_sold_date(
        _select_listings(spark, data_dir, "last_sold_at")
    )


def flag_zero_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inventory rows with no sale in a year, evaluating each row independently."""
    return catalog.flag_zero_movers(sale_date(spark, data_dir), SNAPSHOT_DATE)


def canonical_upc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each inventory row's UPC to the format used in the report."""
    return catalog.normalize_upc(_select_listings(spark, data_dir, "upc"))


def latest_per_upc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently sold inventory row for each UPC, as used in the report."""
    return catalog.latest_per_upc(Tables(spark, data_dir).inventory)


def attach_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each inventory row to its family line."""
    tables = Tables(spark, data_dir)
    listings = tables.inventory.select(*LISTING_KEY, *FAMILY_KEY)
    return catalog.attach_family(listings, tables.family_lines)


def attach_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's terms in the reported stores."""
    tables = Tables(spark, data_dir)
    return catalog.attach_stores(
        _distinct_item_keys(tables), tables.inventory, REPORTED_STORES
    )


def store_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's terms and margins in the reported stores."""
    return catalog.with_store_margins(attach_stores(spark, data_dir), REPORTED_STORES)


def exclude_tax_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax links with a code other than the provincial sales tax code."""
    return tax.exclude_tax_code(Tables(spark, data_dir).tax_links, PST_CODE)


def attach_tax_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raw tax codes in the home store."""
    tables = Tables(spark, data_dir)
    return tax.attach_tax_code(
        _distinct_item_keys(tables), tables.tax_links, HOME_STORE
    )


def attach_tax_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raw tax codes in the reported store that charges both GST and PST."""
    tables = Tables(spark, data_dir)
    return tax.attach_tax_pair(
        _distinct_item_keys(tables), tables.tax_links, VIC, GST_CODE, PST_CODE
    )


def decode_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the tax links to their labels."""
    tables = Tables(spark, data_dir)
    return tax.decode_tax(tables.tax_links, tables.tax_labels)


def tax_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tax links into one tax status per item and store."""
    return tax.tax_status(decode_tax(spark, data_dir))


def extract_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's 30 columns before deduplication."""
    tables = Tables(spark, data_dir)
    joined = extract.join_extract_sources(
        tables.inventory, tables.tax_links, tables.family_lines
    )
    return extract.select_extract_columns(joined)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the deduplicated extract."""
    return catalog.row_count(catalog.distinct_rows(extract_layout(spark, data_dir)))


def report_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsorted report with its final output columns."""
    return build_report_from_tables(Tables(spark, data_dir), SNAPSHOT_DATE)


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's sort keys and item names in report order."""
    barcode_rows = items.build_barcode_rows(Tables(spark, data_dir).inventory)
    return catalog.sort_report(barcode_rows.select(*catalog.REPORT_ORDER, "name"))


def filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the report to low-margin pantry items."""
    return filters.filter_report(
        report_layout(spark, data_dir), BUYER_FILTERS["thin_pantry"]
    )


def stamp_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year, month and period title columns to the report."""
    return snapshots.add_period_columns(report_layout(spark, data_dir), SNAPSHOT_DATE)


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as a monthly snapshot and read it back."""
    path = new_work_dir(spark, "snapshot")
    snapshots.write_snapshot(report_layout(spark, data_dir), path, SNAPSHOT_DATE)
    return snapshots.read_snapshots(spark, path)


def export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the report's columns to their display headers."""
    tables = Tables(spark, data_dir)
    headers = export.build_report_headers(
        export.get_store_titles(tables.stores, REPORTED_STORES)
    )
    return export.export_headers(
        build_report_from_tables(tables, SNAPSHOT_DATE), headers
    )


def export_upc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each UPC in the report in both raw and export format."""
    barcode_rows = items.build_barcode_rows(Tables(spark, data_dir).inventory, ["upc"])
    return export.export_upc(barcode_rows.select("upc_raw", "upc"))


def export_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's margins in the reported stores as percentages."""
    margin_columns = [store.column("margin") for store in REPORTED_STORES]
    item_margins = store_margins(spark, data_dir).select(*ITEM_KEY, *margin_columns)
    return export.export_percent(item_margins, margin_columns)
