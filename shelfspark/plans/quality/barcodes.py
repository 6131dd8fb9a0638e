"""Data quality checks for shared, inconsistently formatted and mistyped barcodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from shelfspark.functions.barcodes import check_digit, code_kind
from shelfspark.functions.text import empty_if_null
from shelfspark.operators.audit import first_per_lookup_key, with_lookup_key
from shelfspark.operators.joins import lookup, with_keys_in
from shelfspark.operators.listings import get_last_sale_dates
from shelfspark.operators.ordering import (
    apply_window_scans,
    range_partition_and_sort,
    sum_preceding_rows,
)
from shelfspark.plans.report import items
from shelfspark.settings import HOME_STORE, Store
from shelfspark.sources.schemas import ITEM_KEY
from shelfspark.sources.storage import checkpoint


def _get_barcode_items(inventory: DataFrame) -> DataFrame:
    """Return one row per raw barcode and item, with the last sale date under that barcode."""
    return get_last_sale_dates(
        inventory.withColumn("upc_raw", empty_if_null("upc")), ["upc_raw", *ITEM_KEY]
    )


def _count_items_per_code(barcode_items: DataFrame) -> DataFrame:
    return barcode_items.groupBy("upc_raw").agg(count("*").alias("n_items"))


def find_shared_barcodes(inventory: DataFrame) -> DataFrame:
    """Find items that share a barcode, ranked as in the report, which keeps only the first."""
    barcode_items = _get_barcode_items(inventory)
    shared_barcodes = _count_items_per_code(barcode_items).filter(col("n_items") > 1)
    duplicates = lookup(barcode_items, shared_barcodes, ["upc_raw"], "inner")
    partitioned = range_partition_and_sort(
        duplicates, "upc_raw", desc("last_sold"), *ITEM_KEY
    )
    return apply_window_scans(
        partitioned, ["upc_raw"], n_ahead=sum_preceding_rows(lit(1))
    ).select(
        "upc_raw",
        *ITEM_KEY,
        "n_items",
        "last_sold",
        (col("n_ahead") + 1).alias("place"),
        (col("n_ahead") == 0).alias("kept"),
    )


def find_shadowed_rows(inventory: DataFrame, store: Store = HOME_STORE) -> DataFrame:
    """Find report rows that audit lookups never match, with the barcode variant matched instead.

    Report rows are built only for the few lookup keys that have multiple barcode variants.
    """
    keyed = with_lookup_key(
        items.build_barcode_rows(inventory, ("upc", "name", "sub_dept"))
    )
    variant_counts = (
        with_lookup_key(inventory.select("upc").distinct())
        .groupBy("lookup_key")
        .count()
    )
    key_collisions = with_keys_in(
        keyed, variant_counts.filter(col("count") > 1), ["lookup_key"]
    )
    retail_column = store.column("retail")
    display_columns = ("upc_raw", "name", retail_column)
    report = items.with_store_columns(key_collisions, inventory, [store])
    candidates = checkpoint(report.select("upc", "sub_dept", *display_columns))
    matches = first_per_lookup_key(candidates).select(
        "lookup_key", *(col(name).alias(f"found_{name}") for name in display_columns)
    )
    return (
        lookup(with_lookup_key(candidates), matches, ["lookup_key"], "inner")
        .filter(col("upc_raw") != col("found_upc_raw"))
        .select(
            "upc_raw",
            "lookup_key",
            "name",
            retail_column,
            *(f"found_{name}" for name in display_columns),
        )
        .withColumn(
            "retail_differs",
            ~col(retail_column).eqNullSafe(col(f"found_{retail_column}")),
        )
    )


def validate_check_digits(inventory: DataFrame) -> DataFrame:
    """Return each distinct code with its ``kind`` and, for barcodes, the expected check digit."""
    return _count_items_per_code(_get_barcode_items(inventory)).withColumns(
        {"kind": code_kind("upc_raw"), "check_digit": check_digit("upc_raw")}
    )
