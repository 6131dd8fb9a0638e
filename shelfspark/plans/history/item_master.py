"""A persisted item master, updated incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfspark.operators.changes import (
    snapshot_as_changes,
    change_position,
    get_latest_changes,
)
from shelfspark.operators.listings import get_full_listings
from shelfspark.plans.history.loads import iter_pending_loads
from shelfspark.sources.schemas import INVENTORY, ITEM_KEY, LISTING_KEY
from shelfspark.sources.storage import staged
from shelfspark.sources.stored_tables import BUCKET_ROWS, KeyedTable

_STORED_COLUMNS = (*INVENTORY.names, "change_id", "changed_at", "deleted")
_START_BY_ITEM = "start-by-item"


class ItemMaster:
    """A table with one row per item and store, tracking the last change applied to each.

    Deleted listings are kept as tombstones so that a late-arriving older change cannot restore
    them. Rows are bucketed by item because an item's listings are similar and compress well
    together. Tables originally bucketed by listing keep that bucketing.
    """

    def __init__(self, spark: SparkSession, path: str, bucket_rows: int = BUCKET_ROWS):
        self.spark = spark
        self.table = KeyedTable(spark, path, LISTING_KEY, ITEM_KEY, bucket_rows)
        if (labels := self.table.labels()) and labels[0] != _START_BY_ITEM:
            self.table = KeyedTable(spark, path, LISTING_KEY, bucket_rows=bucket_rows)

    def start(self, inventory: DataFrame) -> None:
        """Initialize the table from the snapshot's listings. No-op if already initialized."""
        if not self.table.labels():
            snapshot = snapshot_as_changes(get_full_listings(inventory)).select(
                *_STORED_COLUMNS
            )
            self.table.start(snapshot, _START_BY_ITEM, inventory.count())

    def merge(self, changes: DataFrame, label: str) -> None:
        """Upsert only the changes that are newer than the stored rows."""
        with staged(self.spark, get_latest_changes(changes)) as latest_changes:
            stored_rows = self.table.read_keys(latest_changes)
            stored_positions = stored_rows.select(
                *LISTING_KEY, change_position().alias("stored")
            )
            newer_changes = latest_changes.join(
                stored_positions, list(LISTING_KEY), "left"
            ).filter(col("stored").isNull() | (change_position() > col("stored")))
            self.table.merge(newer_changes.select(*_STORED_COLUMNS), label)

    def catch_up(self, feed: DataFrame, n_loads: int = 1) -> None:
        """Merge all changes that have arrived since the last completed load."""
        for changes, label in iter_pending_loads(feed, self.table, n_loads):
            self.merge(changes, label)

    def read(self) -> DataFrame:
        """Return current listings. ``change_id`` and ``changed_at`` are null if never changed."""
        return self.table.read().filter(~col("deleted")).drop("deleted")
