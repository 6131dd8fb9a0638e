"""The item report: one row per barcode, with each store's terms, margin and tax.

Rows are deduplicated by barcode before any join, and every lookup table is unique on its join key.
As a result, no join fans out, and the placeholder barcode is reduced to one row before the first
shuffle. Regardless of the number of stores, the inventory is scanned twice and the tax links once,
after at most two scans of only the barcode and sale timestamp columns.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shelfspark.functions.money import margin
from shelfspark.functions.text import empty_if_null
from shelfspark.operators import catalog, tax
from shelfspark.operators.joins import lookup
from shelfspark.operators.listings import cross_join_stores, get_listings
from shelfspark.operators.ordering import add_row_numbers, range_partition_and_sort
from shelfspark.settings import REPORTED_STORES, Store
from shelfspark.sources.schemas import DESCRIPTION_COLUMNS, LISTING_KEY, TERM_COLUMNS

AUDITED_DESCRIPTION_COLUMNS = (
    "upc",
    "brand",
    "name",
    "size",
    "sub_dept",
    "sub_dept_name",
)


def build_barcode_rows(
    inventory: DataFrame,
    columns: Sequence[str] = AUDITED_DESCRIPTION_COLUMNS,
    candidate_filter: Column | None = None,
) -> DataFrame:
    """Build one row per barcode with the report columns that need no join.

    Returns ``upc_raw``, the item key, ``last_sold`` and the description ``columns``, which must
    include ``upc``. ``candidate_filter`` is passed to ``catalog.latest_per_upc``.
    """
    latest = catalog.latest_per_upc(inventory, columns, candidate_filter)
    return catalog.normalize_upc(catalog.fill_null_strings(latest))


def with_store_columns(
    barcode_rows: DataFrame,
    inventory: DataFrame,
    stores: Sequence[Store],
    decoded_links: DataFrame | None = None,
) -> DataFrame:
    """Add each store's terms and margin, plus its tax status if ``decoded_links`` is given."""
    item_lookups = [catalog.get_store_terms(inventory, stores)]
    if decoded_links is not None:
        item_lookups.append(tax.pivot_tax_status(decoded_links, stores))
    joined = catalog.attach_per_item(barcode_rows, *item_lookups)
    return catalog.with_store_margins(catalog.fill_null_strings(joined), stores)


def enrich_barcode_rows(
    barcode_rows: DataFrame,
    inventory: DataFrame,
    decoded_links: DataFrame,
    family_lines: DataFrame,
    as_of: date,
    stores: Sequence[Store] = REPORTED_STORES,
) -> DataFrame:
    """Add the remaining report columns to barcode rows that have all description columns."""
    flagged = catalog.flag_zero_movers(
        catalog.attach_family(barcode_rows, family_lines), as_of
    )
    return with_store_columns(flagged, inventory, stores, decoded_links)


def unsorted_report(
    inventory: DataFrame,
    tax_links: DataFrame,
    family_lines: DataFrame,
    tax_labels: DataFrame,
    as_of: date,
    stores: Sequence[Store] = REPORTED_STORES,
    candidate_filter: Column | None = None,
) -> DataFrame:
    """Like ``build_item_report``, but skip the sort to save a shuffle when order doesn't matter."""
    barcode_rows = build_barcode_rows(inventory, DESCRIPTION_COLUMNS, candidate_filter)
    decoded_links = tax.decode_tax(tax_links, tax_labels)
    enriched = enrich_barcode_rows(
        barcode_rows, inventory, decoded_links, family_lines, as_of, stores
    )
    return catalog.select_report_columns(enriched, stores)


def build_item_report(
    inventory: DataFrame,
    tax_links: DataFrame,
    family_lines: DataFrame,
    tax_labels: DataFrame,
    as_of: date,
    stores: Sequence[Store] = REPORTED_STORES,
) -> DataFrame:
    """Build the item report, sorted for publishing.

    Each barcode shows its most recently sold item across all stores, including unreported ones. It
    is flagged as a zero mover if that sale was a year or more before ``as_of``.
    """
    report = unsorted_report(
        inventory, tax_links, family_lines, tax_labels, as_of, stores
    )
    return catalog.sort_report(report)


def get_listing_terms(inventory: DataFrame) -> DataFrame:
    """Return one row per listing (item and store), with its term columns in a ``terms`` struct."""
    terms = struct(*TERM_COLUMNS).alias("terms")
    return get_listings(inventory, *TERM_COLUMNS).select(*LISTING_KEY, terms)


def build_item_report_all_stores(
    inventory: DataFrame, decoded_links: DataFrame, stores: DataFrame, as_of: date
) -> DataFrame:
    """Build the report in long format: one row per barcode and store, even where not carried."""
    barcode_rows = catalog.flag_zero_movers(
        build_barcode_rows(inventory, ("upc", "name", "sub_dept")), as_of
    )
    terms_and_tax = get_listing_terms(inventory).join(
        tax.tax_status(decoded_links), list(LISTING_KEY), "full"
    )
    return lookup(
        cross_join_stores(barcode_rows, stores), terms_and_tax, LISTING_KEY
    ).select(
        "upc_raw",
        "store_id",
        "upc",
        "name",
        "sub_dept",
        "last_sold",
        "zero_mover",
        col("terms").isNotNull().alias("carried"),
        "terms.cost",
        "terms.retail",
        margin("terms.cost", "terms.retail").alias("margin"),
        empty_if_null("terms.supplier").alias("supplier"),
        empty_if_null("terms.supplier_code").alias("supplier_code"),
        "terms.case_pack",
        empty_if_null("tax").alias("tax"),
    )


def compute_row_positions(report: DataFrame) -> DataFrame:
    """Number the rows in report order, globally and within each sub-department, for pagination."""
    partitioned = range_partition_and_sort(
        report.select("upc_raw", "sub_dept", "name"), *catalog.REPORT_ORDER
    )
    numbered = add_row_numbers(partitioned, "row_position")
    start_positions = numbered.groupBy("sub_dept").agg(
        F.min("row_position").alias("start")
    )
    return lookup(numbered, start_positions, ["sub_dept"]).select(
        "upc_raw",
        "sub_dept",
        "name",
        "row_position",
        (col("row_position") - col("start") + 1).alias("sub_dept_position"),
    )
