"""Streaming audits of quote lines and raw price sheets against a saved report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.operators.audit import any_change, select_audit_columns
from shelfspark.plans.audit import sheets
from shelfspark.plans.audit.lines import audit_batch
from shelfspark.settings import HOME_STORE, Store
from shelfspark.sources.storage import staged
from shelfspark.sources.stored_tables import AppendTable
from shelfspark.streaming.batches import foreach_batch


class QuoteAudit:
    """Appends the audit result for every quote line to a table, exactly once."""

    def __init__(self, report: DataFrame, job_dir: str, store: Store = HOME_STORE):
        self.report = report
        self.folder = job_dir
        self.store = store
        self.audit = AppendTable(report.sparkSession, f"{job_dir}/audit")

    def writer(self, quotes: DataFrame) -> DataStreamWriter:
        """Build the stream writer for quote lines."""
        return foreach_batch(quotes, self.folder, self._handle)

    def read(self) -> DataFrame:
        """Return the lines audited so far."""
        return self.audit.read()

    def _handle(self, quotes: DataFrame, label: str) -> None:
        self.audit.append(
            select_audit_columns(audit_batch(quotes, self.report, self.store)), label
        )


class SheetAudit:
    """Audits each sheet's valid lines, quarantines invalid ones, and writes a per-sheet summary."""

    def __init__(self, report: DataFrame, job_dir: str, store: Store = HOME_STORE):
        self.report = report
        self.folder = job_dir
        self.store = store
        self.audit = AppendTable(report.sparkSession, f"{job_dir}/audit")
        self.quarantine = AppendTable(report.sparkSession, f"{job_dir}/quarantine")
        self.summaries = AppendTable(report.sparkSession, f"{job_dir}/summaries")

    def writer(self, price_sheets: DataFrame) -> DataStreamWriter:
        """Build the stream writer for price sheets."""
        return foreach_batch(price_sheets, self.folder, self._handle)

    def read(self) -> DataFrame:
        """Return one row per processed sheet, with line counts by outcome."""
        return self.summaries.read()

    def _handle(self, batch_df: DataFrame, label: str) -> None:
        with staged(batch_df.sparkSession, sheets.parse_sheets(batch_df)) as lines:
            audit = audit_batch(
                sheets.filter_accepted_lines(lines), self.report, self.store
            )
            audited = self.audit.append(
                select_audit_columns(audit, sheets.LINE_KEY), label
            )
            rejected = self.quarantine.append(
                sheets.filter_rejected_lines(lines), label
            )
        self.summaries.append(summarize_sheets(batch_df, audited, rejected), label)


def summarize_sheets(
    price_sheets: DataFrame, audited: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count lines by outcome, returning one row per sheet, including empty sheets."""
    outcome = when(~col("matched"), "unmatched").when(any_change(), "changed")
    lines = audited.select(
        "sheet_id", outcome.otherwise("unchanged").alias("outcome")
    ).union(rejected.select("sheet_id", lit("rejected")))
    counts = lines.groupBy("sheet_id").agg(
        count("*").alias("n_lines"),
        *(
            count_if(col("outcome") == name).alias(f"n_{name}")
            for name in ("rejected", "unmatched", "changed", "unchanged")
        ),
    )
    vendors = sheets.split_sheets(price_sheets).select("sheet_id", "vendor")
    return vendors.join(counts, "sheet_id", "left").fillna(0)
