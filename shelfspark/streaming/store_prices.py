"""Streaming job that maintains cost, retail and margin per reported store from change events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, when
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.operators.catalog import (
    greatest_per_store,
    with_store_margins,
    filter_by_stores,
)
from shelfspark.operators.changes import CHANGE_ORDER, snapshot_as_changes
from shelfspark.settings import REPORTED_STORES, Store
from shelfspark.sources.job_settings import get_or_init_stores
from shelfspark.sources.schemas import ITEM_KEY, LISTING_KEY
from shelfspark.sources.stored_tables import KeyedTable
from shelfspark.streaming.batches import foreach_batch

_PRICE_COLUMNS = ("cost", "retail")
# A listing's latest state is the maximum ordered by these columns. Changes sort after the snapshot.
_STATE_COLUMNS = (*CHANGE_ORDER, "deleted", *_PRICE_COLUMNS)


class StorePrices:
    """Price table with one row per item listed in at least one store.

    Each store's prices are saved with the ordering columns of the change that set them, so the
    stream is stateless. Deletes are kept as tombstones, so an older, late-arriving change cannot
    restore a deleted listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        stores: Sequence[Store] = REPORTED_STORES,
    ):
        self.folder = base_dir
        self.stores = get_or_init_stores(spark, base_dir, stores)
        self.prices = KeyedTable(spark, f"{base_dir}/prices", ITEM_KEY)

    def start(self, inventory: DataFrame) -> None:
        """Initialize the table from the inventory snapshot, unless already initialized."""
        self.prices.start(
            greatest_per_store(
                snapshot_as_changes(inventory), self.stores, _STATE_COLUMNS
            )
        )

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts change events into the price table."""
        store_changes = filter_by_stores(
            changes, *(store.store_id for store in self.stores)
        )
        return foreach_batch(
            store_changes.select(*LISTING_KEY, *_STATE_COLUMNS),
            self.folder,
            self._handle,
        )

    def read(self) -> DataFrame:
        """Return current prices and margins, with nulls for stores that don't list the item."""
        states = {store: col(store.column("greatest")) for store in self.stores}
        deleted_flags = array(*(state["deleted"] for state in states.values()))
        is_listed = array_contains(deleted_flags, False)
        prices = {
            store.column(name): when(~state["deleted"], state[name])
            for store, state in states.items()
            for name in _PRICE_COLUMNS
        }
        prices_df = with_store_margins(
            self.prices.read().filter(is_listed).withColumns(prices), self.stores
        )
        output_columns = [
            store.column(name)
            for store in self.stores
            for name in (*_PRICE_COLUMNS, "margin")
        ]
        return prices_df.select(*ITEM_KEY, *output_columns)

    def _handle(self, changes: DataFrame, batch_label: str) -> None:
        updates = greatest_per_store(changes, self.stores, _STATE_COLUMNS)
        states = updates.unionByName(self.prices.read_keys(changes))
        latest_state_exprs = (
            F.max(name).alias(name) for name in states.drop(*ITEM_KEY).columns
        )
        self.prices.merge(
            states.groupBy(*ITEM_KEY).agg(*latest_state_exprs), batch_label
        )
