"""The monthly job: build and save the item report, then audit the quotes against it."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfspark.operators.catalog import flag_zero_movers
from shelfspark.plans.audit.lines import build_price_audit
from shelfspark.plans.report.items import unsorted_report
from shelfspark.settings import HOME_STORE, REPORTED_STORES, Store
from shelfspark.sources.runs import new_run
from shelfspark.sources.snapshots import (
    month_folder,
    read_month,
    add_period_columns,
    write_snapshot,
)
from shelfspark.sources.tables import Tables


class SavedRun(NamedTuple):
    """The report and audit written by a single run. Both remain readable after a rerun."""

    report: DataFrame
    audit: DataFrame


def report_path(output_dir: str) -> str:
    """Return the path of the monthly report dataset under ``output_dir``."""
    return f"{output_dir}/item_report"


def audit_path(output_dir: str) -> str:
    """Return the path of the monthly audit dataset under ``output_dir``."""
    return f"{output_dir}/price_audit"


def build_report_from_tables(
    tables: Tables, as_of: date, stores: Sequence[Store] = REPORTED_STORES
) -> DataFrame:
    """Build the unsorted item report from the source tables."""
    return unsorted_report(
        tables.inventory,
        tables.tax_links,
        tables.family_lines,
        tables.tax_labels,
        as_of,
        stores,
    )


def save_report(
    tables: Tables,
    as_of: date,
    output_dir: str,
    stores: Sequence[Store] = REPORTED_STORES,
) -> DataFrame:
    """Write the report snapshot for the month of ``as_of`` and read it back."""
    write_snapshot(
        build_report_from_tables(tables, as_of, stores), report_path(output_dir), as_of
    )
    return read_month(tables.spark, report_path(output_dir), as_of)


def run_month(
    tables: Tables,
    as_of: date,
    output_dir: str,
    stores: Sequence[Store] = REPORTED_STORES,
    audited_store: Store = HOME_STORE,
    base_run: SavedRun | None = None,
) -> SavedRun:
    """Write the month's item report and price audit under ``output_dir`` and read them back.

    A rerun atomically replaces both datasets for that month only, so an interrupted run is safe to
    retry. The audit reads the saved report, so the report is computed only once.

    Only the zero-mover flags and period columns depend on the date. To write several dates from
    unchanged tables and the same stores, pass the first result as ``base_run`` to the later calls.
    """
    if audited_store not in stores:
        raise ValueError(
            f"Store {audited_store.store_id} must be reported in order to be audited"
        )
    # Load the quotes before building the report, to fail fast on a missing column.
    spark, quotes = tables.spark, tables.vendor_quotes
    month_dirs = [
        month_folder(path, as_of)
        for path in (report_path(output_dir), audit_path(output_dir))
    ]
    with new_run(spark, *month_dirs) as (report_dir, audit_dir):
        if base_run is None:
            report = _save(
                build_report_from_tables(tables, as_of, stores), report_dir, as_of
            )
            audit = build_price_audit(quotes, report, audited_store)
        else:
            report = _save(flag_zero_movers(base_run.report, as_of), report_dir, as_of)
            audit = base_run.audit
        return SavedRun(report, _save(audit, audit_dir, as_of))


def _save(df: DataFrame, path: str, as_of: date) -> DataFrame:
    with_period = add_period_columns(df, as_of)
    with_period.write.parquet(path)
    return df.sparkSession.read.schema(with_period.schema).parquet(path)
