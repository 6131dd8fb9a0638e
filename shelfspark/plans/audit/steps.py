"""Individual audit steps, run on a directory of tables to trace a line through the audit."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import audit
from shelfspark.operators.tax import decode_tax
from shelfspark.plans.audit.lines import build_report_for_audit
from shelfspark.plans.report.items import build_barcode_rows
from shelfspark.settings import HOME_STORE
from shelfspark.sources.tables import Tables


def first_per_lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report row that each lookup key resolves to."""
    lookup_rows = audit.first_per_lookup_key(
        build_barcode_rows(Tables(spark, data_dir).inventory)
    )
    return lookup_rows.select("lookup_key", "upc_raw", "sub_dept", "name")


def lookup_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw quote line to its current values in the report."""
    tables = Tables(spark, data_dir)
    decoded_links = decode_tax(tables.tax_links, tables.tax_labels)
    report = build_report_for_audit(tables.inventory, HOME_STORE, decoded_links)
    return audit.lookup_current_values(tables.vendor_quotes, report, HOME_STORE)


def default_new_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's current retail and its new retail after applying the default."""
    lines = audit.default_new_retail(lookup_current(spark, data_dir))
    return lines.select("line_id", "curr_retail", "new_retail")


def audit_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's current and proposed margin."""
    return _with_margins(spark, data_dir).select("line_id", "curr_margin", "new_margin")


def flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the attributes that each line would change."""
    lines = audit.flag_changes(lookup_current(spark, data_dir))
    return lines.select("line_id", "matched", *audit.CHANGE_FLAGS)


def audit_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines in the audit sheet's output schema."""
    return audit.select_audit_columns(
        audit.flag_changes(_with_margins(spark, data_dir))
    )


def _with_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_margins(
        audit.default_new_retail(lookup_current(spark, data_dir))
    )
