"""The item extract: the raw rows behind the report, used to trace values to their source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from shelfspark.functions.text import empty_if_null
from shelfspark.operators import catalog, tax
from shelfspark.settings import AB, GST_CODE, PST_CODE, PTC, VIC, Store
from shelfspark.sources.schemas import ITEM_KEY, TERM_COLUMNS

TAX_COLUMNS = (
    tax.TaxCodeColumn(AB),
    *tax.tax_column_pair(VIC, GST_CODE, PST_CODE),
    tax.TaxCodeColumn(PTC),
)


def build_item_extract(
    inventory: DataFrame,
    tax_links: DataFrame,
    family_lines: DataFrame,
    tax_columns: Sequence[tax.TaxCodeColumn] = TAX_COLUMNS,
) -> DataFrame:
    """Join each inventory row to its family line and its item's per-store terms and tax codes.

    ``tax_columns`` determines which stores get columns. Values are not cleaned. Each row fans out
    to one row per combination of its item's tax codes, and exact duplicates are dropped.
    """
    joined = join_extract_sources(inventory, tax_links, family_lines, tax_columns)
    return catalog.distinct_rows(select_extract_columns(joined, tax_columns))


def join_extract_sources(
    inventory: DataFrame,
    tax_links: DataFrame,
    family_lines: DataFrame,
    tax_columns: Sequence[tax.TaxCodeColumn] = TAX_COLUMNS,
) -> DataFrame:
    """Join the extract's source tables, keeping all columns and duplicate rows."""
    joined = catalog.attach_per_item(
        catalog.attach_family(inventory, family_lines),
        catalog.get_store_terms(inventory, _distinct_stores(tax_columns)),
        tax.collect_tax_code_sets(tax_links, tax_columns),
    )
    return tax.explode_tax_codes(joined, tax_columns)


def select_extract_columns(
    df: DataFrame, tax_columns: Sequence[tax.TaxCodeColumn] = TAX_COLUMNS
) -> DataFrame:
    """Select the item columns, followed by each store's terms and tax codes."""
    columns = [*catalog.ITEM_COLUMNS, "last_sold_at"]
    for store in _distinct_stores(tax_columns):
        columns += [store.column(name) for name in TERM_COLUMNS]
        columns += [column.name for column in tax_columns if column.store == store]
    return df.select(columns)


def _distinct_stores(tax_columns: Sequence[tax.TaxCodeColumn]) -> list[Store]:
    return list(dict.fromkeys(column.store for column in tax_columns))


def reconcile_row_counts(inventory: DataFrame, extract: DataFrame) -> DataFrame:
    """Return one row of reconciliation counts: source rows, items, extract rows and report rows."""
    source_counts = inventory.agg(
        count("*").alias("n_inventory_rows"),
        count_distinct(*ITEM_KEY).alias("n_items"),
        count_distinct(empty_if_null("upc")).alias("n_report_rows"),
    )
    counts = source_counts.unionByName(
        catalog.row_count(extract), allowMissingColumns=True
    )
    count_columns = ("n_inventory_rows", "n_items", "n_rows", "n_report_rows")
    return counts.agg(*(F.max(name).alias(name) for name in count_columns))
