"""A persisted item report, refreshed incrementally from the change feed."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    every,
    first,
    lit,
    monotonically_increasing_id,
    when,
)

from shelfspark.functions.dates import day_of, zero_mover
from shelfspark.functions.text import empty_if_null
from shelfspark.operators.catalog import (
    flag_zero_movers,
    on_latest_day,
    report_columns,
    select_report_columns,
    filter_by_stores,
)
from shelfspark.operators.changes import (
    CHANGE_ORDER,
    snapshot_as_changes,
    get_latest_changes,
)
from shelfspark.operators.groups import first_per_group
from shelfspark.operators.joins import with_keys_in
from shelfspark.operators.listings import get_last_sale_dates
from shelfspark.operators.sieves import might_be_in
from shelfspark.operators.tax import decode_tax
from shelfspark.plans.history.loads import iter_pending_loads
from shelfspark.plans.report.items import build_barcode_rows, enrich_barcode_rows
from shelfspark.settings import REPORTED_STORES, Store
from shelfspark.sources.job_settings import get_or_init_stores
from shelfspark.sources.schemas import (
    DESCRIPTION_COLUMNS,
    FAMILY_KEY,
    ITEM_KEY,
    LISTING_KEY,
)
from shelfspark.sources.storage import staged, staged_and_counted
from shelfspark.sources.stored_tables import BUCKET_ROWS, KeyedTable
from shelfspark.sources.tables import Tables

_BARCODE_KEY = ["upc_raw"]
_BARCODE_ITEM_KEY = [*_BARCODE_KEY, *ITEM_KEY]
_CUTOFF_PREFIX = "cutoff-"


class IncrementalReport:
    """The item report for a snapshot plus all changes loaded so far.

    Stored alongside the report are the current inventory and taxes (bucketed by item), the family
    lines, and a barcode-to-item index. A load affects only the barcodes of the items it changes,
    so a refresh reads only their buckets and never the source tables.
    """

    def __init__(
        self,
        tables: Tables,
        base_dir: str,
        stores: Sequence[Store] = REPORTED_STORES,
        bucket_rows: int = BUCKET_ROWS,
    ):
        def open_table(
            name: str, key: Sequence[str], bucket_by: Sequence[str]
        ) -> KeyedTable:
            return KeyedTable(
                tables.spark, f"{base_dir}/{name}", key, bucket_by, bucket_rows
            )

        self.tables = tables
        self.stores = get_or_init_stores(tables.spark, base_dir, stores)
        self.report = open_table("report", _BARCODE_KEY, _BARCODE_KEY)
        self.holders = open_table("holders", _BARCODE_ITEM_KEY, _BARCODE_KEY)
        self.inventory = open_table("inventory", [*LISTING_KEY, "row_number"], ITEM_KEY)
        self.taxes = open_table("taxes", [*LISTING_KEY, "tax_code"], ITEM_KEY)
        self.families = open_table("families", FAMILY_KEY, FAMILY_KEY)

    def start(self, as_of: date) -> None:
        """Write the initial snapshot and its report. No-op if already initialized."""
        if self.inventory.labels():
            return
        inventory = self.tables.inventory
        family_lines = self.tables.family_lines
        links = filter_by_stores(
            self.tables.tax_links, *(store.store_id for store in self.stores)
        )
        self.taxes.start(
            decode_tax(links, self.tables.tax_labels).distinct(), n_rows=links.count()
        )
        self.families.start(family_lines, n_rows=family_lines.count())
        observation = Observation()
        barcode_items = _get_barcode_items(
            inventory.observe(observation, count("*").alias("n_rows"))
        )
        with staged_and_counted(self.tables.spark, barcode_items) as (
            barcode_items,
            n_barcode_items,
        ):
            self.holders.start(barcode_items, n_rows=n_barcode_items)
            barcode_rows = build_barcode_rows(
                inventory,
                DESCRIPTION_COLUMNS,
                on_latest_day(barcode_items, n_barcode_items),
            )
        # Spark prunes an empty stage from the plan, along with its observed row count.
        n_rows = observation.get["n_rows"] if n_barcode_items else 0
        report = self._completed(
            barcode_rows, inventory, self.taxes.read(), family_lines, as_of
        )
        self.report.start(report, f"{_CUTOFF_PREFIX}{as_of}", n_barcode_items)
        # The snapshot may have several rows per listing. A change replaces them all with row -1.
        numbered_inventory = inventory.withColumn(
            "row_number", monotonically_increasing_id()
        )
        self.inventory.start(snapshot_as_changes(numbered_inventory), n_rows=n_rows)

    def catch_up(self, feed: DataFrame, as_of: date, n_loads: int = 1) -> None:
        """Update the zero-mover flags and apply all changes since the last completed load."""
        self.move_cutoff(as_of)
        for changes, label in iter_pending_loads(feed, self.inventory, n_loads):
            self.refresh(changes, label, as_of)

    def refresh(self, changes: DataFrame, label: str, as_of: date) -> None:
        """Insert, update and delete the rows affected by one load of changes.

        The inventory table is written last and is the only one that records the label. After a
        failure the changes are therefore replayed, which repairs any partial writes even if they
        are split into different loads.
        """
        if label in self.inventory.labels():
            return
        self.move_cutoff(as_of)
        spark = self.tables.spark
        with (
            staged(spark, changes) as staged_changes,
            staged_and_counted(
                spark, self._item_rows(staged_changes), _is_changed()
            ) as (item_rows, n_changed_rows),
        ):
            with staged_and_counted(
                spark, _get_changed_barcode_items(item_rows, staged_changes)
            ) as (index_updates, n_changed):
                self.holders.merge(index_updates, uuid.uuid4().hex, "gone", n_changed)
                self._rebuild(index_updates, n_changed, item_rows, as_of)
            self.inventory.merge(
                _get_changed_rows(item_rows, self.inventory.key),
                label,
                "gone",
                n_changed_rows,
            )

    def move_cutoff(self, as_of: date) -> None:
        """Update stale zero-mover flags. Scans the report only when ``as_of`` has changed."""
        cutoff_label = f"{_CUTOFF_PREFIX}{as_of}"
        last_label = [
            label for label in self.report.labels() if label.startswith(_CUTOFF_PREFIX)
        ][-1]
        if not last_label.startswith(cutoff_label):
            stale_rows = self.report.read().filter(
                col("zero_mover") != zero_mover("last_sold", as_of)
            )
            self.report.merge(
                flag_zero_movers(stale_rows, as_of),
                f"{cutoff_label}-{uuid.uuid4().hex}",
            )

    def read(self) -> DataFrame:
        """Return the current report, unsorted."""
        return select_report_columns(self.report.read(), self.stores)

    def _item_rows(self, changes: DataFrame) -> DataFrame:
        """Return newer changes (``is_new``) and the items' stored rows (``gone`` if superseded)."""
        latest_changes = get_latest_changes(changes).withColumns(
            {"row_number": lit(-1).cast("long"), "is_new": lit(True)}
        )
        listing_window = Window.partitionBy(*LISTING_KEY).orderBy(
            *map(desc, CHANGE_ORDER), "is_new"
        )
        is_new = col("is_new")
        has_newer_change = col("edit_wins")
        return (
            self.inventory.read_beside(latest_changes, changes)
            .fillna(False, ["is_new"])
            .withColumn("edit_wins", first(is_new).over(listing_window))
            .filter(has_newer_change | ~is_new)
            .withColumn("gone", has_newer_change & ~is_new)
            .drop("edit_wins")
        )

    def _rebuild(
        self,
        index_updates: DataFrame,
        n_changed: int,
        item_rows: DataFrame,
        as_of: date,
    ) -> None:
        spark = self.tables.spark
        with (
            staged(spark, self._shown_items(index_updates)) as report_items,
            # Stage the keys so Spark knows how few there are and avoids shuffling the inventory.
            staged(
                spark, report_items.filter("NOT edited").select(_BARCODE_ITEM_KEY)
            ) as unchanged_keys,
            staged(
                spark, self.inventory.read_keys(unchanged_keys).filter("NOT deleted")
            ) as unchanged_rows,
        ):
            retained_items = report_items.filter("NOT gone")
            current_rows = _current(item_rows)
            # An unchanged item may have other barcodes, which must not be rebuilt.
            unchanged_candidates = with_keys_in(
                unchanged_rows.withColumn("upc_raw", empty_if_null("upc")),
                unchanged_keys,
                _BARCODE_KEY,
            )
            candidates = current_rows.unionByName(unchanged_candidates.drop("upc_raw"))
            candidate_filter = might_be_in(
                retained_items, [*_BARCODE_KEY, "last_sold"], n_changed
            )
            with staged(
                spark,
                build_barcode_rows(candidates, DESCRIPTION_COLUMNS, candidate_filter),
            ) as barcode_rows:
                taxes = self.taxes.read_keys(retained_items)
                families = self.families.read_keys(barcode_rows)
                inventory = current_rows.unionByName(unchanged_rows)
                rebuilt_rows = self._completed(
                    barcode_rows, inventory, taxes, families, as_of
                )
                updates = _union_tombstones(
                    rebuilt_rows, report_items.filter("gone").select(_BARCODE_KEY)
                )
                self.report.merge(updates, uuid.uuid4().hex, "gone", n_changed)

    def _shown_items(self, index_updates: DataFrame) -> DataFrame:
        """Select the item to report for each changed barcode.

        ``edited`` marks items that changed, and ``gone`` marks barcodes with no remaining item.
        """
        stored_entries = self.holders.read_keys(index_updates).withColumn(
            "gone", lit(False)
        )
        barcode_items = stored_entries.withColumn("edited", lit(False)).unionByName(
            index_updates.withColumn("edited", lit(True))
        )
        sort_order = ["gone", desc("last_sold"), *ITEM_KEY, desc("edited")]
        return first_per_group(barcode_items, _BARCODE_KEY, sort_order)

    def _completed(
        self,
        barcode_rows: DataFrame,
        inventory: DataFrame,
        decoded_links: DataFrame,
        family_lines: DataFrame,
        as_of: date,
    ) -> DataFrame:
        enriched_rows = enrich_barcode_rows(
            barcode_rows, inventory, decoded_links, family_lines, as_of, self.stores
        )
        return enriched_rows.select(report_columns(self.stores))


def _get_barcode_items(inventory: DataFrame) -> DataFrame:
    """Return the last sale date for each barcode-item pair."""
    return get_last_sale_dates(
        inventory.withColumn("upc_raw", empty_if_null("upc")), _BARCODE_ITEM_KEY
    )


def _get_changed_barcode_items(item_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the barcode-item pairs from all versions of the changed items.

    A pair is marked ``gone`` if no current row contains it.
    """
    versions = item_rows.unionByName(changes, allowMissingColumns=True).filter(
        "NOT deleted"
    )
    is_current = col("gone").eqNullSafe(False)
    last_sold = day_of(F.max(when(is_current, col("last_sold_at"))))
    return (
        versions.withColumn("upc_raw", empty_if_null("upc"))
        .groupBy(*_BARCODE_ITEM_KEY)
        .agg(last_sold.alias("last_sold"), every(~is_current).alias("gone"))
    )


def _current(item_rows: DataFrame) -> DataFrame:
    return item_rows.filter(~col("gone") & ~col("deleted")).drop("gone", "is_new")


def _is_changed() -> Column:
    """Return a predicate matching new changes to upsert and superseded snapshot rows to delete."""
    return col("is_new") | (col("gone") & (col("row_number") >= 0))


def _get_changed_rows(item_rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the item rows to merge, with value columns set to null on rows marked ``gone``."""
    changed_rows = item_rows.filter(_is_changed()).drop("is_new")
    value_columns = changed_rows.drop(*key, "gone").columns
    return changed_rows.withColumns(
        {name: when(~col("gone"), col(name)) for name in value_columns}
    )


def _union_tombstones(rows: DataFrame, deleted_keys: DataFrame) -> DataFrame:
    return rows.unionByName(
        deleted_keys.withColumn("gone", lit(True)), allowMissingColumns=True
    )
