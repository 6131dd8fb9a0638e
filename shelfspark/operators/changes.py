"""Apply the change data capture (CDC) feed to the inventory snapshot.

Changes are ordered by ``changed_at`` and then ``change_id``, regardless of late or duplicate
delivery. Any change takes precedence over the snapshot.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, struct

from shelfspark.operators.groups import first_per_group
from shelfspark.operators.sieves import without_rare_keys_in
from shelfspark.sources.schemas import LISTING_KEY

CHANGE_ORDER = ("changed_at", "change_id")


def change_position() -> Column:
    """Return the sort key for changes. Snapshot rows have all-null fields and sort first."""
    return struct(*CHANGE_ORDER)


def snapshot_as_changes(snapshot: DataFrame) -> DataFrame:
    """Add CDC columns to snapshot rows so that they can be ordered together with changes."""
    return snapshot.withColumns(
        {
            "change_id": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp_ntz"),
            "deleted": lit(False),
        }
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each item and store, which may be a delete."""
    return first_per_group(changes, LISTING_KEY, [desc(name) for name in CHANGE_ORDER])


def apply_changes(inventory: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes by item and store. Unchanged keys keep all their rows."""
    upserts = (
        get_latest_changes(changes).filter(~col("deleted")).select(inventory.columns)
    )
    return without_rare_keys_in(inventory, changes, LISTING_KEY).unionByName(upserts)


def is_effective_by(as_of: date) -> Column:
    """Return a condition that is true for changes effective by the end of ``as_of``."""
    return col("changed_at") < lit(as_of + timedelta(days=1)).cast("timestamp_ntz")


def get_inventory_as_of(
    inventory: DataFrame, changes: DataFrame, as_of: date
) -> DataFrame:
    """Return the point-in-time inventory at the end of ``as_of``."""
    return apply_changes(inventory, changes.filter(is_effective_by(as_of)))
