"""Taxes per item and store, as raw codes for the extract or as a status such as 'GST+PST'."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    explode_outer,
    lit,
    sort_array,
    struct,
    when,
)

from shelfspark.operators.catalog import attach_per_item, filter_by_stores
from shelfspark.operators.joins import lookup
from shelfspark.settings import Store
from shelfspark.sources.schemas import ITEM_KEY, LISTING_KEY


def _has_other_code(code: int) -> Column:
    return col("tax_code") != code


def exclude_tax_code(links: DataFrame, code: int) -> DataFrame:
    """Drop tax links whose code is null or equal to ``code``."""
    return links.filter(_has_other_code(code))


@dataclass(frozen=True)
class TaxCodeColumn:
    """An extract column of a store's raw tax codes, optionally excluding one code."""

    store: Store
    attribute: str = "tax_code"
    excluded: int | None = None

    @property
    def name(self) -> str:
        """The column's name in the extract."""
        return self.store.column(self.attribute)

    def shows_link(self) -> Column:
        """Return a predicate that selects the tax links for this column."""
        in_store = col("store_id") == self.store.store_id
        return (
            in_store
            if self.excluded is None
            else in_store & _has_other_code(self.excluded)
        )


def tax_column_pair(
    store: Store, gst_code: int, pst_code: int
) -> tuple[TaxCodeColumn, TaxCodeColumn]:
    """Return a store's GST and PST columns, each excluding the other tax's code."""
    return TaxCodeColumn(store, "gst_code", pst_code), TaxCodeColumn(
        store, "pst_code", gst_code
    )


def collect_tax_code_sets(
    links: DataFrame, columns: Sequence[TaxCodeColumn]
) -> DataFrame:
    """Return one row per item with the set of tax codes for each column."""
    # Wrap the code in a struct because collect_set drops nulls.
    code_sets = [
        collect_set(when(column.shows_link(), struct("tax_code"))).alias(column.name)
        for column in columns
    ]
    store_links = filter_by_stores(
        links, *(column.store.store_id for column in columns)
    )
    return store_links.groupBy(*ITEM_KEY).agg(*code_sets)


def explode_tax_codes(df: DataFrame, columns: Sequence[TaxCodeColumn]) -> DataFrame:
    """Explode ``collect_tax_code_sets`` to one row per code combination; empty sets become null."""
    for column in columns:
        df = df.withColumn(column.name, explode_outer(col(column.name)["tax_code"]))
    return df


def attach_tax_code(items: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """Join each item to its distinct raw tax codes in the store: one row each, or null if none."""
    return _attach_codes(items, links, [TaxCodeColumn(store)])


def attach_tax_pair(
    items: DataFrame, links: DataFrame, store: Store, gst_code: int, pst_code: int
) -> DataFrame:
    """Add a store's GST and PST code columns. Any other code appears in both."""
    return _attach_codes(items, links, tax_column_pair(store, gst_code, pst_code))


def _attach_codes(
    items: DataFrame, links: DataFrame, columns: Sequence[TaxCodeColumn]
) -> DataFrame:
    return explode_tax_codes(
        attach_per_item(items, collect_tax_code_sets(links, columns)), columns
    )


def decode_tax(links: DataFrame, tax_labels: DataFrame) -> DataFrame:
    """Drop links with null codes and add the store's tax ``label``, defaulting to the code."""
    labelled = lookup(
        links.dropna(subset=["tax_code"]), tax_labels, ["store_id", "tax_code"]
    )
    return labelled.withColumn(
        "label", coalesce("label", col("tax_code").cast("string"))
    )


def _tax_status_expr(condition: Column) -> Column:
    taxes = collect_set(when(condition, struct("tax_code", "label")))
    return array_join(sort_array(taxes)["label"], "+")


def tax_status(decoded_links: DataFrame) -> DataFrame:
    """Return the ``tax`` status per taxed item and store: labels in code order, joined by '+'."""
    return decoded_links.groupBy(*LISTING_KEY).agg(
        _tax_status_expr(lit(True)).alias("tax")
    )


def pivot_tax_status(decoded_links: DataFrame, stores: Sequence[Store]) -> DataFrame:
    """Pivot to one row per item with a tax status column for each store."""
    statuses = [
        _tax_status_expr(col("store_id") == store.store_id).alias(store.column("tax"))
        for store in stores
    ]
    store_links = filter_by_stores(decoded_links, *(store.store_id for store in stores))
    return store_links.groupBy(*ITEM_KEY).agg(*statuses)


def attach_tax_status(listings: DataFrame, decoded_links: DataFrame) -> DataFrame:
    """Add ``tax`` to rows that are unique by item and store; '' means untaxed."""
    with_tax = listings.join(tax_status(decoded_links), list(LISTING_KEY), "left")
    return with_tax.fillna("", ["tax"])
