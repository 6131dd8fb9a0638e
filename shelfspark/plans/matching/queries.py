"""Matching jobs that process a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators.listings import get_listings
from shelfspark.plans.matching import companies, duplicates, links, merging, quotes
from shelfspark.plans.pricing.suppliers import SCORED_COLUMNS, score_listings
from shelfspark.plans.report.items import build_barcode_rows
from shelfspark.settings import SNAPSHOT_DATE
from shelfspark.sources.storage import new_work_dir
from shelfspark.sources.tables import Tables


def duplicate_item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items by shared barcodes and order codes, and select each cluster's survivor."""
    return duplicates.find_duplicate_clusters(Tables(spark, data_dir).inventory)


def duplicate_item_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated catalogue, with one item per duplicate cluster."""
    return merging.merge_duplicates(
        Tables(spark, data_dir), new_work_dir(spark, "merged-catalogue")
    )


def near_duplicate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of same-brand items with similar names."""
    return duplicates.find_near_duplicates(Tables(spark, data_dir).inventory)


def linked_item_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each chain of linked items to its terminal item."""
    inventory = Tables(spark, data_dir).inventory
    barcode_rows = build_barcode_rows(
        inventory, ("upc", "name", "sub_dept", "linked_item")
    )
    return links.resolve_linked_item_chains(barcode_rows)


def quote_barcode_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the lookup for unmatched quote lines after repairing separators and check digits."""
    tables = Tables(spark, data_dir)
    return quotes.repair_barcodes(tables.vendor_quotes, tables.inventory)


def quote_order_code_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up unmatched quote lines by vendor and order code."""
    tables = Tables(spark, data_dir)
    return quotes.match_order_codes(tables.vendor_quotes, tables.inventory)


def quote_description_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched quote lines to catalogue items by description."""
    tables = Tables(spark, data_dir)
    return quotes.match_descriptions(tables.vendor_quotes, tables.inventory)


def supplier_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each supplier or vendor spelling to its canonical company name."""
    tables = Tables(spark, data_dir)
    return companies.resolve_companies(tables.inventory, tables.vendor_quotes)


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier scorecard, grouped by canonical company name."""
    tables = Tables(spark, data_dir)
    names = companies.resolve_companies(tables.inventory, tables.vendor_quotes)
    listings = get_listings(tables.inventory, *SCORED_COLUMNS)
    return score_listings(
        companies.standardize_company_names(listings, "supplier", names), SNAPSHOT_DATE
    )


def invoice_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice with its total and its supplier's canonical company name."""
    tables = Tables(spark, data_dir)
    return companies.resolve_invoices(tables.invoice_lines, tables.inventory)
