"""Transformations that compare vendor quote lines with the item report."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim

from shelfspark.functions.barcodes import lookup_key
from shelfspark.functions.money import margin
from shelfspark.functions.text import ColumnOrName
from shelfspark.operators.catalog import REPORT_ORDER
from shelfspark.operators.groups import first_per_group
from shelfspark.operators.joins import lookup, with_keys_in
from shelfspark.settings import Store
from shelfspark.sources.schemas import (
    OPTIONAL_QUOTE_COLUMNS,
    TERM_COLUMNS,
    VENDOR_QUOTES,
)

NUMERIC_ATTRIBUTES = ("case_pack", "cost", "retail")
TEXT_ATTRIBUTES = ("supplier", "supplier_code", "sub_dept", "sub_dept_name", "tax")
AUDITED_ATTRIBUTES = (*NUMERIC_ATTRIBUTES, *TEXT_ATTRIBUTES)
CHANGE_FLAGS = tuple(f"{attribute}_changed" for attribute in AUDITED_ATTRIBUTES)

# Audit sheet columns in output order, mapped to their buyer-facing headers.
AUDIT_HEADERS = {
    "upc": "UPC/PLU#",
    "brand": "Brand",
    "description": "Description",
    "size_uom": "Size/ UOM",
    "system_size": "System Size",
    "name": "Name",
    "curr_case_pack": "Curr. Case Pack",
    "new_case_pack": "New Case Pack",
    "curr_cost": "Curr Case Cost",
    "new_cost": "New Case Cost",
    "curr_retail": "Curr. Unit Retail",
    "new_retail": "New Unit Retail",
    "srp": "SRP",
    "curr_margin": "Curr. GM%",
    "new_margin": "New GM%",
    "curr_supplier": "Curr. Supplier",
    "new_supplier": "New Supplier",
    "curr_supplier_code": "Curr. Item/Order Code #",
    "new_supplier_code": "New Item/Order Code #",
    "curr_sub_dept": "Curr Subdept #",
    "new_sub_dept": "New Subdept #",
    "curr_sub_dept_name": "Curr Subdept Name",
    "new_sub_dept_name": "New Subdept Name",
    "curr_tax": "Curr Tax Status",
    "new_tax": "New Tax Status",
}


def with_lookup_key(df: DataFrame) -> DataFrame:
    """Add the join key ``lookup_key``, derived from the ``upc`` of a quote line or report row."""
    return df.withColumn("lookup_key", lookup_key("upc"))


def add_missing_quote_columns(quotes: DataFrame) -> DataFrame:
    """Add any missing optional quote columns as typed nulls."""
    missing_columns = OPTIONAL_QUOTE_COLUMNS - set(quotes.columns)
    return quotes.withColumns(
        {
            f.name: lit(None).cast(f.dataType)
            for f in VENDOR_QUOTES
            if f.name in missing_columns
        }
    )


def first_per_lookup_key(report: DataFrame) -> DataFrame:
    """Drop blank codes and deduplicate by ``lookup_key``, keeping the first row in report order."""
    keyed_report = with_lookup_key(report.filter(trim("upc_raw") != ""))
    return first_per_group(keyed_report, ["lookup_key"], REPORT_ORDER)


def filter_report_by_quotes(report: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return report rows that could match a quote. A small quote set needs only a report scan."""
    return with_keys_in(
        with_lookup_key(report), with_lookup_key(quotes), ["lookup_key"]
    )


def match_quotes(
    quotes: DataFrame, report: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Left join quotes to the report, adding ``lookup_key``, ``matched`` and the given columns."""
    lookup_df = first_per_lookup_key(report).select(
        "lookup_key", *columns, lit(1).alias("matched")
    )
    joined = lookup(
        with_lookup_key(quotes), lookup_df, ["lookup_key"], match_nulls=True
    )
    return joined.withColumn("matched", col("matched").isNotNull())


def lookup_current_values(
    quotes: DataFrame, report: DataFrame, store: Store
) -> DataFrame:
    """Add one store's current report values to each quote line, or nulls if it is unmatched.

    ``curr_tax`` is omitted if the report was built without taxes.
    """
    store_columns = [
        name for name in (*TERM_COLUMNS, "tax") if store.column(name) in report.columns
    ]
    if not store_columns:
        raise ValueError(f"The report has no columns for store {store.store_id}")
    return match_quotes(
        quotes,
        report,
        "upc_raw",
        "brand",
        "name",
        col("size").alias("system_size"),
        *(col(name).alias(f"curr_{name}") for name in ("sub_dept", "sub_dept_name")),
        *(col(store.column(name)).alias(f"curr_{name}") for name in store_columns),
    )


def default_new_retail(df: DataFrame) -> DataFrame:
    """Fill null ``new_retail`` values with the current retail price."""
    return df.withColumn("new_retail", coalesce("new_retail", "curr_retail"))


def audit_margins(df: DataFrame) -> DataFrame:
    """Add ``curr_margin`` and ``new_margin`` using costs as entered, not divided by case pack."""
    return df.withColumns(
        {
            f"{prefix}_margin": margin(f"{prefix}_cost", f"{prefix}_retail")
            for prefix in ("curr", "new")
        }
    )


def flag_changes(
    df: DataFrame, attributes: Sequence[str] = AUDITED_ATTRIBUTES
) -> DataFrame:
    """Add ``<attribute>_changed``: whether a matched line proposes a different, non-null value."""

    def is_changed(attribute: str) -> Column:
        current = col(f"curr_{attribute}")
        proposed = col(f"new_{attribute}")
        return col("matched") & proposed.isNotNull() & ~proposed.eqNullSafe(current)

    return df.withColumns(
        {f"{attribute}_changed": is_changed(attribute) for attribute in attributes}
    )


def any_change() -> Column:
    """Return a condition that is true when any of an audit line's change flags is set."""
    return reduce(or_, map(col, CHANGE_FLAGS))


def select_audit_columns(
    df: DataFrame, line_key: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Select the line key, vendor, current and proposed values, and flags in output order."""
    return df.select(*line_key, "vendor", *AUDIT_HEADERS, "matched", *CHANGE_FLAGS)
