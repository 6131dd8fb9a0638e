"""Publish the report and audit as CSV files for buyers, and read them back."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, lower, regexp_replace, sha2

from shelfspark.functions.text import empty_if_null
from shelfspark.operators import export
from shelfspark.operators.audit import AUDIT_HEADERS
from shelfspark.operators.catalog import sort_report
from shelfspark.settings import Store
from shelfspark.sources.csv_files import csv_reader
from shelfspark.sources.snapshots import current_snapshot_folder, write_snapshot

SHEET_HEADERS = {"line_id": "line_id", "vendor": "vendor", **AUDIT_HEADERS}
VENDOR_FOLDER = "vendor_sheet"

_READABLE_LENGTH = 40
_DIGEST_LENGTH = 24


def publish_report(
    report: DataFrame, store_titles: Mapping[Store, str], path: str, as_of: date
) -> DataFrame:
    """Write the month's report as sorted CSV, with columns for the stores in ``store_titles``.

    Returns the written data, read back with the report's column names.
    """
    headers = export.build_report_headers(store_titles)
    formatted = (
        sort_report(report)
        .transform(export.export_upc)
        .transform(
            export.export_percent, [store.column("margin") for store in store_titles]
        )
        .transform(export.export_headers, headers)
    )
    write_snapshot(formatted, path, as_of, "csv")
    return _read_back(formatted, path, as_of).toDF(*headers)


def publish_audit_sheets(audit: DataFrame, path: str, as_of: date) -> DataFrame:
    """Write the month's audit as CSV, partitioned by vendor and sorted by ``line_id``.

    A large vendor spans several tasks and files; reading them in filename order preserves the sort.
    Returns the written data for all vendors, read back with the audit's column names.
    """
    formatted = (
        audit.withColumn(VENDOR_FOLDER, _vendor_folder())
        .orderBy(VENDOR_FOLDER, "line_id")
        .transform(export.export_percent, ["curr_margin", "new_margin"])
        .transform(
            export.export_headers, {**SHEET_HEADERS, VENDOR_FOLDER: VENDOR_FOLDER}
        )
    )
    write_snapshot(formatted, path, as_of, "csv", [VENDOR_FOLDER])
    return _read_back(formatted.drop(VENDOR_FOLDER), path, as_of).toDF(*SHEET_HEADERS)


def _vendor_folder() -> Column:
    """Build a filesystem-safe vendor slug, with a hash suffix so similar names don't collide."""
    slug = regexp_replace(lower(empty_if_null("vendor")), "[^a-z0-9]+", "-")
    digest = sha2("vendor", 256).substr(1, _DIGEST_LENGTH)
    partition_value = concat(slug.substr(1, _READABLE_LENGTH), lit("_"), digest)
    return coalesce(partition_value, lit("no-vendor"))


def _read_back(written_df: DataFrame, path: str, as_of: date) -> DataFrame:
    snapshot_dir = current_snapshot_folder(written_df.sparkSession, path, as_of)
    reader = csv_reader(written_df.sparkSession, written_df.schema)
    return reader.option("recursiveFileLookup", True).load(snapshot_dir)
