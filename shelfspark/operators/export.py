"""Format the report and the audit for export to buyers."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfspark.functions.barcodes import display_code
from shelfspark.functions.money import percent_text
from shelfspark.operators.catalog import filter_by_stores
from shelfspark.settings import Store

# Buyer-facing headers for the report's item columns.
ITEM_HEADERS = {
    "upc": "UPC",
    "brand": "Brand",
    "name": "Name",
    "size": "Size",
    "department": "Department",
    "sub_dept": "Sub Dpt",
    "sub_dept_name": "Sub Dpt Name",
    "family_line": "Family Line",
    "linked_item": "Linked Item",
    "discontinued": "Disco",
    "last_sold": "Last Sold",
    "zero_mover": "Zero Mover",
}


def get_store_titles(
    store_table: DataFrame, stores: Sequence[Store]
) -> dict[Store, str]:
    """Return unique store titles, using the prefix as a fallback or to disambiguate duplicates."""
    selected_stores = filter_by_stores(
        store_table, *(store.store_id for store in stores)
    )
    titles_by_id = dict(selected_stores.select("store_id", "title").collect())
    titles = {store: titles_by_id.get(store.store_id, store.prefix) for store in stores}
    title_counts = Counter(title.lower() for title in titles.values())
    return {
        store: (
            title if title_counts[title.lower()] == 1 else f"{title} ({store.prefix})"
        )
        for store, title in titles.items()
    }


def build_report_headers(titles: Mapping[Store, str]) -> dict[str, str]:
    """Map each published report column to its header, in output order."""
    headers = dict(ITEM_HEADERS)
    for store, title in titles.items():
        # Each per-store header is the store's title followed by one of these labels.
        labels = {
            "cost": "Cost",
            "retail": "Retail",
            "margin": "Margin",
            "supplier": "Supplier",
            "supplier_code": store.order_code_header,
            "case_pack": "Unit",
            "tax": "Tax",
        }
        headers.update(
            {store.column(name): f"{title} {label}" for name, label in labels.items()}
        )
    return headers


def export_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``headers`` and rename each to its display header."""
    return df.select([col(name).alias(header) for name, header in headers.items()])


def export_upc(report: DataFrame) -> DataFrame:
    """Show numeric codes as they are printed under the bars: '0 00000 00401 1'."""
    return report.withColumn("upc", display_code("upc"))


def export_percent(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format fractions as percentages with two decimal places."""
    return df.withColumns({name: percent_text(name) for name in columns})
