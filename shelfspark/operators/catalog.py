"""Transformations that build the extract and the item report from inventory rows."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    desc,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from shelfspark.functions.barcodes import canonical_code
from shelfspark.functions.dates import ZERO_MOVER_MONTHS, day_of, parse_time, zero_mover
from shelfspark.functions.money import margin
from shelfspark.functions.text import empty_if_null
from shelfspark.operators.groups import first_per_group
from shelfspark.operators.joins import lookup
from shelfspark.operators.listings import required_ranking_columns
from shelfspark.operators.sieves import might_be_in
from shelfspark.settings import Store
from shelfspark.sources.schemas import (
    DESCRIPTION_COLUMNS,
    FAMILY_KEY,
    ITEM_KEY,
    LISTING_KEY,
    TERM_COLUMNS,
)

ITEM_COLUMNS = (
    "upc",
    "brand",
    "name",
    "size",
    "department",
    "sub_dept",
    "sub_dept_name",
    "family_line",
    "linked_item",
    "discontinued",
)
REPORT_ITEM_COLUMNS = (*ITEM_COLUMNS, "last_sold", "zero_mover")
REPORT_STORE_COLUMNS = (
    "cost",
    "retail",
    "margin",
    "supplier",
    "supplier_code",
    "case_pack",
    "tax",
)
REPORT_ORDER = ("sub_dept", "upc_raw")

# Below this threshold, rows fit in one task's memory and sorting is faster than prefiltering.
_FEW_ROWS = 500_000


def filter_by_stores(df: DataFrame, *store_ids: int) -> DataFrame:
    """Filter to the given stores. Apply before a join so the filter is pushed down to the scan."""
    return df.filter(col("store_id").isin(list(store_ids)))


def fill_null_strings(df: DataFrame) -> DataFrame:
    """Replace null strings with ''. Numeric, date and boolean columns keep their nulls."""
    return df.fillna("")


def with_last_sold_date(df: DataFrame) -> DataFrame:
    """Add ``last_sold``, the date of ``last_sold_at``. Strings must be valid dates or blank."""
    is_string = isinstance(df.schema["last_sold_at"].dataType, StringType)
    sold_at = parse_time("last_sold_at") if is_string else col("last_sold_at")
    return df.withColumn("last_sold", day_of(sold_at))


def flag_zero_movers(
    df: DataFrame, as_of: date, months: int = ZERO_MOVER_MONTHS
) -> DataFrame:
    """Add ``zero_mover``: 'Yes' unless ``last_sold`` is later than ``as_of`` minus ``months``."""
    return df.withColumn("zero_mover", zero_mover("last_sold", as_of, months))


def normalize_upc(df: DataFrame) -> DataFrame:
    """Strip leading zeros from numeric codes in ``upc``."""
    return df.withColumn("upc", canonical_code("upc"))


def latest_per_upc(
    inventory: DataFrame,
    columns: Sequence[str] = DESCRIPTION_COLUMNS,
    prefilter: Column | None = None,
) -> DataFrame:
    """Return the row with the latest sale date for each raw UPC, across all stores.

    Returns ``upc_raw`` (null as ''), the item key, ``last_sold`` and the given description columns.
    Ties are broken by lowest item and store, then by lowest values in table column order. The
    inventory is scanned more than once, starting eagerly in this call, and must not change between
    scans. If each UPC's latest date is known, pass ``on_latest_day`` as ``prefilter`` to scan once.
    """
    sales = with_last_sold_date(inventory).withColumn("upc_raw", empty_if_null("upc"))
    sort_keys = [
        desc("last_sold"),
        *LISTING_KEY,
        *required_ranking_columns(DESCRIPTION_COLUMNS, columns),
    ]
    candidates = (
        _prefilter_latest_rows(sales) if prefilter is None else sales.filter(prefilter)
    )
    latest = first_per_group(candidates, ["upc_raw"], sort_keys)
    return latest.select("upc_raw", *ITEM_KEY, "last_sold", *columns)


def _prefilter_latest_rows(sales: DataFrame) -> DataFrame:
    """Prefilter large inputs to each UPC's latest sale date, allowing a few false positives.

    Ranking sorts full rows within each task and spills when they exceed its memory. Computing the
    latest dates first needs only two columns and no sort.
    """
    n_rows, n_upcs = sales.agg(count("*"), approx_count_distinct("upc_raw")).first()
    if n_rows < _FEW_ROWS:
        return sales
    return sales.filter(on_latest_day(sales, n_upcs))


def latest_candidate_condition(sales: DataFrame, n_rows: int, n_upcs: int) -> Column:
    """Build the ``prefilter`` for ``latest_per_upc`` from known counts, avoiding a recount."""
    return lit(True) if n_rows < _FEW_ROWS else on_latest_day(sales, n_upcs)


def on_latest_day(sales: DataFrame, n_upcs: int) -> Column:
    """Build a filter for each ``upc_raw``'s latest ``last_sold``, with rare false positives.

    ``sales`` must have those two columns and about ``n_upcs`` distinct UPCs.
    """
    latest_dates = sales.groupBy("upc_raw").agg(F.max("last_sold").alias("last_sold"))
    return might_be_in(latest_dates, latest_dates.columns, n_upcs)


def attach_family(items: DataFrame, family_lines: DataFrame) -> DataFrame:
    """Add ``family_line`` by joining on both columns of the family key."""
    return lookup(items, family_lines, FAMILY_KEY)


def greatest_per_store(
    df: DataFrame, stores: Sequence[Store], columns: Sequence[str]
) -> DataFrame:
    """Pivot to one row per item, with each store's max ``columns`` struct as ``<prefix>_greatest``.

    Uses one scan and one shuffle regardless of the number of stores.
    """
    row = struct(*columns)
    max_exprs = [
        F.max(when(col("store_id") == store.store_id, row)).alias(
            store.column("greatest")
        )
        for store in stores
    ]
    store_rows = filter_by_stores(df, *(store.store_id for store in stores))
    return store_rows.groupBy(*ITEM_KEY).agg(*max_exprs)


def get_store_terms(inventory: DataFrame, stores: Sequence[Store]) -> DataFrame:
    """Return one row per item with each store's cost, retail, supplier, order code and case pack.

    If an item has several rows in a store, all values come from the maximum row, so that one
    supplier's cost is never paired with another's order code.
    """
    term_columns = [
        col(store.column("greatest"))[name].alias(store.column(name))
        for store in stores
        for name in TERM_COLUMNS
    ]
    return greatest_per_store(inventory, stores, TERM_COLUMNS).select(
        *ITEM_KEY, *term_columns
    )


def attach_per_item(items: DataFrame, *tables: DataFrame) -> DataFrame:
    """Left join ``items`` to tables that have one row per item.

    The tables are joined to each other first, so the wide rows of ``items`` are shuffled only once.
    """
    combined = reduce(
        lambda left, right: left.join(right, list(ITEM_KEY), "full"), tables
    )
    return lookup(items, combined, ITEM_KEY)


def attach_stores(
    items: DataFrame, inventory: DataFrame, stores: Sequence[Store]
) -> DataFrame:
    """Add each store's terms for the row's item; null where the store doesn't carry it."""
    return attach_per_item(items, get_store_terms(inventory, stores))


def with_store_margins(df: DataFrame, stores: Sequence[Store]) -> DataFrame:
    """Add each store's gross margin, unrounded and unclamped."""
    return df.withColumns(
        {
            store.column("margin"): margin(store.column("cost"), store.column("retail"))
            for store in stores
        }
    )


def report_columns(stores: Sequence[Store]) -> list[str]:
    """Return the twelve item columns, seven columns per store, and the row key ``upc_raw``."""
    store_columns = [
        store.column(name) for store in stores for name in REPORT_STORE_COLUMNS
    ]
    return [*REPORT_ITEM_COLUMNS, *store_columns, "upc_raw"]


def select_report_columns(df: DataFrame, stores: Sequence[Store]) -> DataFrame:
    """Select only the report columns, in their published order."""
    return df.select(report_columns(stores))


def sort_report(df: DataFrame) -> DataFrame:
    """Sort by sub-department lexicographically ('100' before '20'), then by raw UPC."""
    return df.orderBy(*REPORT_ORDER)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal."""
    return df.distinct()


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as ``n_rows`` in a lazily evaluated, single-row DataFrame."""
    return df.agg(count("*").alias("n_rows"))
