"""Backfill and compare historical monthly reports."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_if,
    when,
)

from shelfspark.functions.text import true_condition_names, empty_if_null
from shelfspark.operators.catalog import (
    flag_zero_movers,
    latest_candidate_condition,
    on_latest_day,
    report_columns,
    with_last_sold_date,
)
from shelfspark.operators.changes import is_effective_by, get_inventory_as_of
from shelfspark.operators.listings import get_last_sale_dates
from shelfspark.operators.sieves import might_be_in, split_by_candidate_keys
from shelfspark.plans.report.items import unsorted_report
from shelfspark.settings import HOME_STORE, REPORTED_STORES, Store
from shelfspark.sources.schemas import ITEM_KEY, LISTING_KEY
from shelfspark.sources.snapshots import (
    MONTH_COLUMNS,
    month_is_saved,
    read_month,
    write_snapshot,
)
from shelfspark.sources.storage import staged, staged_and_counted
from shelfspark.sources.tables import Tables


def backfill_reports(
    tables: Tables,
    days: Sequence[date],
    path: str,
    stores: Sequence[Store] = REPORTED_STORES,
    snapshot_report: DataFrame | None = None,
) -> list[date]:
    """Write the report as of the end of each day to that day's month partition.

    Existing months are skipped, so an interrupted run can resume. Returns the days that were built.
    If given, ``snapshot_report`` must cover the same tables and stores before any changes. The
    first month then reuses its rows for unaffected barcodes.
    """
    if len({(day.year, day.month) for day in days}) < len(days):
        raise ValueError("A backfill takes at most one day in each month")
    missing_days = [day for day in days if not month_is_saved(tables.spark, path, day)]
    if not missing_days:
        return []
    spark = tables.spark
    changes = tables.inventory_changes
    prev_days = [None, *missing_days[:-1]]
    change_counts = changes.agg(
        *map(count_if, map(_changed_between, prev_days, missing_days))
    ).first()
    with (
        staged_and_counted(spark, _get_barcode_items(tables)) as (
            barcode_items,
            n_barcode_items,
        ),
        _split_by_changes(tables, missing_days, sum(change_counts)) as inventory,
    ):
        for prev_day, day, n_changes in zip(prev_days, missing_days, change_counts):
            # Don't build on a month saved by another run: its as-of date or sources may differ.
            base_report = (
                snapshot_report
                if prev_day is None
                else read_month(spark, path, prev_day)
            )
            if base_report is None:
                snapshot_state = tables.inventory, barcode_items
                state, sale_dates = (
                    _get_state_as_of(tables, day) if n_changes else snapshot_state
                )
                is_candidate = on_latest_day(sale_dates, n_barcode_items)
                report = _build_report_as_of(
                    tables, state, tables.tax_links, day, stores, is_candidate
                )
                write_snapshot(report, path, day)
            else:
                is_affected = _is_affected_barcode(
                    barcode_items,
                    changes.filter(_changed_between(prev_day, day)),
                    n_changes,
                )
                item_filter = might_be_in(
                    barcode_items.filter(is_affected), ITEM_KEY, n_barcode_items
                )
                with _build_incremental_report(
                    tables,
                    inventory,
                    item_filter,
                    base_report,
                    is_affected,
                    day,
                    stores,
                ) as report:
                    write_snapshot(report, path, day)
    return missing_days


def _changed_between(prev_day: date | None, day: date) -> Column:
    """Match changes in effect on exactly one of two days. None means the unchanged snapshot."""
    return (
        is_effective_by(day)
        if prev_day is None
        else is_effective_by(day) != is_effective_by(prev_day)
    )


def _get_barcode_items(tables: Tables) -> DataFrame:
    """Return every item-barcode pair ever seen, with its ``last_sold`` date in the snapshot."""
    pair_columns = [*ITEM_KEY, empty_if_null("upc").alias("upc_raw")]
    snapshot_pairs = tables.inventory.select(*pair_columns, "last_sold_at")
    change_pairs = tables.inventory_changes.select(pair_columns)
    all_pairs = snapshot_pairs.unionByName(change_pairs, allowMissingColumns=True)
    return get_last_sale_dates(all_pairs, [*ITEM_KEY, "upc_raw"])


@contextmanager
def _split_by_changes(
    tables: Tables, days: Sequence[date], n_changes: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the snapshot rows that may have changed by any of ``days``, and the unchanged rows.

    Applying changes scans a table twice, so the former are staged for reuse across months. Staging
    costs a scan of its own, so it only pays off for three or more months.
    """
    if len(days) < 3:
        yield tables.inventory, tables.inventory.limit(0)
        return
    changes = tables.inventory_changes.filter(is_effective_by(max(days)))
    changed, unchanged = split_by_candidate_keys(
        tables.inventory, changes, LISTING_KEY, n_changes
    )
    with staged(tables.spark, changed) as changed:
        yield changed, unchanged


def _get_barcode_sale_dates(state: DataFrame) -> DataFrame:
    return with_last_sold_date(state).select(
        empty_if_null("upc").alias("upc_raw"), "last_sold"
    )


def _get_state_as_of(tables: Tables, day: date) -> tuple[DataFrame, DataFrame]:
    """Return the full inventory as of the end of ``day``, and its barcodes' last sale dates."""
    state = get_inventory_as_of(tables.inventory, tables.inventory_changes, day)
    return state, _get_barcode_sale_dates(state)


def _is_affected_barcode(
    barcode_items: DataFrame, changes: DataFrame, n_changes: int
) -> Column:
    """Match every barcode ever assigned to a changed item, allowing a few false positives."""
    is_changed = might_be_in(changes, ITEM_KEY, n_changes)
    return might_be_in(barcode_items.filter(is_changed), ["upc_raw"], n_changes)


def _build_report_as_of(
    tables: Tables,
    state: DataFrame,
    tax_links: DataFrame,
    day: date,
    stores: Sequence[Store],
    is_candidate: Column | None = None,
) -> DataFrame:
    """Build the report from a full or partial inventory state as of the end of ``day``."""
    return unsorted_report(
        state,
        tax_links,
        tables.family_lines,
        tables.tax_labels,
        day,
        stores,
        is_candidate,
    )


@contextmanager
def _build_incremental_report(
    tables: Tables,
    inventory: tuple[DataFrame, DataFrame],
    item_filter: Column,
    base_report: DataFrame,
    is_affected: Column,
    day: date,
    stores: Sequence[Store],
) -> Iterator[DataFrame]:
    """Yield ``base_report`` updated to ``day``. The result is only valid inside the context.

    Apart from its zero-mover flag, a row can differ only if a change between the two days affects
    its barcode. Those barcodes are rebuilt from every item that ever had them (``item_filter``).
    A report scans its inventory several times, so that state is staged and counted on write.
    """
    changed, unchanged = (df.filter(item_filter) for df in inventory)
    state = get_inventory_as_of(
        changed, tables.inventory_changes.filter(item_filter), day
    ).unionByName(unchanged)
    observation = Observation()
    metrics = count("*").alias("n_rows"), approx_count_distinct(
        empty_if_null("upc")
    ).alias("n_codes")
    with staged(tables.spark, state.observe(observation, *metrics)) as state:
        is_candidate = latest_candidate_condition(
            _get_barcode_sale_dates(state), **observation.get
        )
        rebuilt = _build_report_as_of(
            tables,
            state,
            tables.tax_links.filter(item_filter),
            day,
            stores,
            is_candidate,
        )
        yield flag_zero_movers(base_report.filter(~is_affected), day).unionByName(
            rebuilt.filter(is_affected)
        )


def compute_department_trend(
    reports: DataFrame, store: Store = HOME_STORE
) -> DataFrame:
    """Aggregate row count, zero-mover count and one store's mean margin by month and department."""
    margin = store.column("margin")
    return reports.groupBy(*MONTH_COLUMNS, "department").agg(
        count("*").alias("n_rows"),
        count_if(col("zero_mover") == "Yes").alias("n_zero_movers"),
        avg(margin).alias(f"mean_{margin}"),
    )


def diff_reports(
    old: DataFrame,
    new: DataFrame,
    stores: Sequence[Store] = REPORTED_STORES,
    display_store: Store = HOME_STORE,
) -> DataFrame:
    """Return barcodes 'added', 'removed' or 'changed' between reports, with the changed columns.

    Margins are derived from cost and retail, so they are excluded from the comparison.
    """
    ignored_columns = {"upc_raw", *(store.column("margin") for store in stores)}
    diff_conditions = {
        name: ~col(f"old.{name}").eqNullSafe(col(f"new.{name}"))
        for name in report_columns(stores)
        if name not in ignored_columns
    }
    status = (
        when(col("old.upc_raw").isNull(), "added")
        .when(col("new.upc_raw").isNull(), "removed")
        .otherwise("changed")
    )
    display_columns = (
        "zero_mover",
        display_store.column("cost"),
        display_store.column("retail"),
    )
    join_condition = col("old.upc_raw") == col("new.upc_raw")
    return (
        old.alias("old")
        .join(new.alias("new"), join_condition, "full")
        .select(
            coalesce("old.upc_raw", "new.upc_raw").alias("upc_raw"),
            status.alias("status"),
            when(
                status == "changed",
                array_join(true_condition_names(diff_conditions), ","),
            ).alias("changed_columns"),
            *(
                col(f"{side}.{n}").alias(f"{side}_{n}")
                for n in display_columns
                for side in ("old", "new")
            ),
        )
        .filter(~col("changed_columns").eqNullSafe(""))
    )
