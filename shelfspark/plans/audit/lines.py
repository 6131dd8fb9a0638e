"""Build the price audit by joining quote lines to the item report on barcode."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfspark.functions.text import empty_if_null
from shelfspark.operators import audit
from shelfspark.operators.joins import lookup, with_keys_in
from shelfspark.operators.tax import attach_tax_status
from shelfspark.plans.report import items
from shelfspark.settings import HOME_STORE, Store
from shelfspark.sources.schemas import ITEM_KEY

_PER_STORE_ATTRIBUTES = ("cost", "retail", "supplier", "tax")


def build_report_for_audit(
    inventory: DataFrame,
    store: Store = HOME_STORE,
    decoded_links: DataFrame | None = None,
) -> DataFrame:
    """Build the subset of the report needed to audit one store when no saved copy is available."""
    barcode_rows = items.build_barcode_rows(inventory)
    return items.with_store_columns(barcode_rows, inventory, [store], decoded_links)


def compare_prices(
    quotes: DataFrame, report: DataFrame, store: Store = HOME_STORE
) -> DataFrame:
    """Add current values and both margins to each line. The report does not need tax data."""
    enriched_quotes = audit.lookup_current_values(
        audit.add_missing_quote_columns(quotes), report, store
    )
    return audit.audit_margins(audit.default_new_retail(enriched_quotes))


def build_audit_lines(
    quotes: DataFrame, report: DataFrame, store: Store = HOME_STORE
) -> DataFrame:
    """Build the unprojected audit, keeping all quote columns, ``lookup_key`` and ``upc_raw``."""
    return audit.flag_changes(compare_prices(quotes, report, store))


def build_price_audit(
    quotes: DataFrame, report: DataFrame, store: Store = HOME_STORE
) -> DataFrame:
    """Return one row per quote line, matched or not, with its current and proposed values."""
    return audit.select_audit_columns(build_audit_lines(quotes, report, store))


def audit_batch(
    quotes: DataFrame, report: DataFrame, store: Store = HOME_STORE
) -> DataFrame:
    """Run ``build_audit_lines`` on a small batch of quotes without shuffling the full report."""
    return build_audit_lines(
        quotes, audit.filter_report_by_quotes(report, quotes), store
    )


def match_quotes_to_items(quotes: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add ``lookup_key``, ``matched`` and the matched item's key to each quote line."""
    barcode_rows = items.build_barcode_rows(inventory, ("upc", "sub_dept"))
    return audit.match_quotes(quotes, barcode_rows, *ITEM_KEY)


def build_price_audit_all_stores(
    quotes: DataFrame, inventory: DataFrame, decoded_links: DataFrame, stores: DataFrame
) -> DataFrame:
    """Audit each matched line against every store carrying its item, one row per line and store."""
    matched_quotes = match_quotes_to_items(
        audit.add_missing_quote_columns(quotes), inventory
    ).filter("matched")
    store_listings = with_keys_in(
        items.get_listing_terms(inventory), stores, ["store_id"]
    )
    current_columns = {
        "curr_cost": col("terms.cost"),
        "curr_retail": col("terms.retail"),
        "curr_supplier": empty_if_null("terms.supplier"),
        "curr_tax": col("tax"),
    }
    return (
        lookup(
            matched_quotes,
            attach_tax_status(store_listings, decoded_links),
            ITEM_KEY,
            "inner",
        )
        .withColumns(current_columns)
        .transform(audit.default_new_retail)
        .transform(audit.audit_margins)
        .transform(audit.flag_changes, _PER_STORE_ATTRIBUTES)
        .select(
            "line_id",
            "store_id",
            "vendor",
            *ITEM_KEY,
            "curr_cost",
            "new_cost",
            "curr_retail",
            "new_retail",
            "curr_margin",
            "new_margin",
            "curr_supplier",
            "curr_tax",
            *(f"{attribute}_changed" for attribute in _PER_STORE_ATTRIBUTES),
        )
    )
