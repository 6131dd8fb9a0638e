"""Upsert audited quotes into a store's persisted price table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shelfspark.functions.barcodes import PLACEHOLDER_KEY
from shelfspark.operators.catalog import filter_by_stores
from shelfspark.operators.groups import first_per_group
from shelfspark.operators.listings import get_listings
from shelfspark.plans.audit.lines import match_quotes_to_items
from shelfspark.plans.audit.offers import QUOTE_ORDER, latest_first
from shelfspark.settings import HOME_STORE, Store
from shelfspark.sources.schemas import ITEM_KEY, TERM_COLUMNS, VENDOR_QUOTES
from shelfspark.sources.storage import staged
from shelfspark.sources.stored_tables import KeyedTable


class PriceTable:
    """One store's terms per item, plus a ``review`` table of quote lines with no matching item."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.prices = KeyedTable(spark, f"{base_dir}/prices", ITEM_KEY)
        self.review = KeyedTable(spark, f"{base_dir}/review", ["line_id"])

    def start(self, inventory: DataFrame, store: Store = HOME_STORE) -> None:
        """Initialize the table from the store's listings. No-op if already initialized."""
        terms = get_listings(
            filter_by_stores(inventory, store.store_id), *TERM_COLUMNS
        ).drop("store_id")
        null_quote_columns = {
            name: lit(None).cast(VENDOR_QUOTES[name].dataType) for name in QUOTE_ORDER
        }
        self.prices.start(terms.withColumns(null_quote_columns))

    def apply(self, quotes: DataFrame, inventory: DataFrame) -> None:
        """Upsert each item's latest quote line, overwriting stored values with its non-null ones.

        A line is applied only if it is newer than the last one applied to its item, so this is
        idempotent. Unmatched and placeholder lines go to the review table, and are removed from it
        if they are reapplied once their barcode is known.
        """
        label = uuid.uuid4().hex
        review_reason = when(~col("matched"), "unmatched").when(
            col("lookup_key") == PLACEHOLDER_KEY, "placeholder"
        )
        classified_lines = match_quotes_to_items(quotes, inventory).withColumn(
            "reason", review_reason
        )
        with staged(self.spark, classified_lines) as lines:
            is_usable = col("reason").isNull()
            self.prices.merge(self._new_terms(lines.filter(is_usable)), label)
            review_updates = lines.select(
                *quotes.columns, "reason", is_usable.alias("usable")
            )
            self.review.merge(review_updates, label, remove_if="usable")

    def read(self) -> DataFrame:
        """Return one row per item. ``line_id`` identifies the last applied quote line, if any."""
        return self.prices.read().select(*ITEM_KEY, *TERM_COLUMNS, "line_id")

    def _new_terms(self, lines: DataFrame) -> DataFrame:
        quote_position = struct(*QUOTE_ORDER)
        stored_prices = (
            self.prices.read_keys(lines)
            .withColumn("applied", quote_position)
            .drop(*QUOTE_ORDER)
        )
        terms = [coalesce(f"new_{name}", name).alias(name) for name in TERM_COLUMNS]
        return (
            first_per_group(lines, ITEM_KEY, latest_first())
            .join(stored_prices, list(ITEM_KEY), "left")
            .filter(col("applied").isNull() | (quote_position > col("applied")))
            .select(*ITEM_KEY, *terms, *QUOTE_ORDER)
        )
