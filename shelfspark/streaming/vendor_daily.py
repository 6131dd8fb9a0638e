"""Daily counts of each vendor's quote lines, unmatched barcodes and cost increases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, sha2, to_json, unhex, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType

from shelfspark.functions.dates import day_of
from shelfspark.functions.money import relative_change
from shelfspark.functions.text import empty_if_null
from shelfspark.operators.audit import match_quotes, filter_report_by_quotes
from shelfspark.settings import HOME_STORE, Store
from shelfspark.sources.schemas import VENDOR_QUOTES
from shelfspark.sources.stored_tables import AppendTable, KeyedTable
from shelfspark.streaming.batches import foreach_batch, span

_KEY_COLUMNS = ("vendor", "quote_day")
_COUNT_COLUMNS = ("n_lines", "n_unmatched", "n_cost_up")


class VendorDaily:
    """Quote aggregates per vendor and day. Lines that differ only by id are deduplicated.

    Duplicates can arrive arbitrarily late, so every distinct line is retained. They are stored in a
    table rather than in streaming state, which would hold them all on the executors and shuffle all
    duplicates of a line to a single task.
    """

    def __init__(self, report: DataFrame, base_dir: str, store: Store = HOME_STORE):
        self.report = report
        self.folder = base_dir
        self.store = store
        self.seen = AppendTable(report.sparkSession, f"{base_dir}/seen")
        self.days = KeyedTable(report.sparkSession, f"{base_dir}/days", _KEY_COLUMNS)

    def writer(self, quotes: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the daily aggregates from quote lines."""
        lines = quotes.select(
            _content_digest().alias("content"),
            empty_if_null("vendor").alias("vendor"),
            day_of("quoted_at").alias("quote_day"),
            "upc",
            "new_cost",
        )
        return foreach_batch(lines, self.folder, self._handle)

    def read(self) -> DataFrame:
        """Return the current counts and maximum relative cost increase per vendor and day."""
        return self.days.read()

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        if not self.seen.labels():
            return batch_df.distinct()
        seen_in_range = self.seen.read().filter(
            col("quote_day").between(*span(batch_df, "quote_day"))
        )
        return batch_df.distinct().join(seen_in_range, "content", "left_anti")

    def _handle(self, batch_df: DataFrame, batch_label: str) -> None:
        new_lines = self.seen.append(self._unseen(batch_df), batch_label)
        cost = col(self.store.column("cost"))
        is_cost_increase = ((cost > 0) & (col("new_cost") > cost)).eqNullSafe(True)
        metrics = match_quotes(
            new_lines, filter_report_by_quotes(self.report, new_lines), cost
        ).select(
            *_KEY_COLUMNS,
            lit(1).alias("n_lines"),
            (~col("matched")).cast("int").alias("n_unmatched"),
            is_cost_increase.cast("int").alias("n_cost_up"),
            when(is_cost_increase, relative_change(cost, "new_cost")).alias(
                "max_increase"
            ),
        )
        if self.days.labels():
            metrics = metrics.unionByName(self.days.read_keys(new_lines))
        totals = metrics.groupBy(*_KEY_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.max("max_increase").alias("max_increase"),
        )
        self.days.merge(totals, batch_label)


def _content_digest() -> Column:
    """Return a SHA-256 digest of all quote columns except ``line_id``."""
    values = [
        # Adding zero normalizes -0.0 to 0.0; they compare equal but cast to different strings.
        col(field.name) + 0.0 if field.dataType == DoubleType() else col(field.name)
        for field in VENDOR_QUOTES
        if field.name != "line_id"
    ]
    return unhex(sha2(to_json(array(*(value.cast("string") for value in values))), 256))
