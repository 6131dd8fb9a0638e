"""Track which quoted costs are adopted in the item master soon after the quote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    make_dt_interval,
)
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.functions.barcodes import product_key
from shelfspark.operators.joins import lookup, with_keys_in
from shelfspark.operators.ordering import as_of_join
from shelfspark.sources.storage import staged
from shelfspark.sources.stored_tables import AppendTable, KeyedTable
from shelfspark.streaming.batches import foreach_batch, span

_OFFER_KEY = ["lookup_key", "cost"]


class QuoteAdoption:
    """Maintains one row per priced quote line, summarizing the change events that confirm it.

    A change confirms a line if it sets exactly the quoted cost on the line's barcode, in any store,
    between the quote time and ``within_days`` later. A stream-stream join would pair every line
    with every change for a hot barcode, and needs a watermark to emit unconfirmed lines. Instead,
    both streams are appended to an event log, and each batch recomputes only the lines it can
    affect.
    """

    def __init__(self, spark: SparkSession, job_dir: str, within_days: int = 14):
        self.folder = job_dir
        self.within = make_dt_interval(lit(within_days))
        self.events = AppendTable(spark, f"{job_dir}/events")
        self.outcomes = KeyedTable(spark, f"{job_dir}/outcomes", ["line_id"])

    def writer(self, quotes: DataFrame, changes: DataFrame) -> DataStreamWriter:
        """Build the stream writer for quote lines and inventory change events."""
        lookup_key = product_key("upc").alias("lookup_key")
        quote_events = quotes.select(
            lookup_key,
            col("new_cost").alias("cost"),
            col("quoted_at").alias("at"),
            "line_id",
            "vendor",
        )
        change_events = changes.filter(~col("deleted")).select(
            lookup_key, "cost", col("changed_at").alias("at"), "change_id", "store_id"
        )
        events = quote_events.unionByName(change_events, allowMissingColumns=True)
        valid_events = events.filter((col("cost") > 0) & col("lookup_key").isNotNull())
        return foreach_batch(valid_events, self.folder, self._handle)

    def read(self) -> DataFrame:
        """Return each line's current number of confirming stores and first confirmation time."""
        return self.outcomes.read()

    def _handle(self, batch_df: DataFrame, label: str) -> None:
        self.events.append(batch_df, label)
        event_time = col("at")
        with staged(batch_df.sparkSession, self._events_near(batch_df)) as events:
            quotes = events.filter(
                col("line_id").isNotNull() & (event_time <= col("last"))
            ).select(
                *_OFFER_KEY,
                "at",
                "line_id",
                "vendor",
                (event_time + self.within).alias("deadline"),
            )
            changes = events.filter(col("change_id").isNotNull()).select(
                *_OFFER_KEY, "at", "change_id", "store_id"
            )
            self.outcomes.merge(_find_confirmations(quotes, changes), label)

    def _events_near(self, batch_df: DataFrame) -> DataFrame:
        """Return logged events matching the batch on barcode and cost, within the time window."""
        event_time = col("at")
        min_time, max_time = span(batch_df, "at")
        events = self.events.read().filter(
            event_time.between(min_time - self.within, max_time + self.within)
        )
        time_bounds = batch_df.groupBy(*_OFFER_KEY).agg(
            F.min(event_time).alias("first"), F.max(event_time).alias("last")
        )
        return lookup(events, time_bounds, _OFFER_KEY, "inner").filter(
            event_time.between(col("first") - self.within, col("last") + self.within)
        )


def _find_confirmations(quotes: DataFrame, changes: DataFrame) -> DataFrame:
    """As-of join each quote line to each store's next matching change, and count confirmations."""
    changes = with_keys_in(changes, quotes, _OFFER_KEY).distinct()
    stores = changes.groupBy(*_OFFER_KEY).agg(collect_set("store_id").alias("store_id"))
    quotes_with_stores = lookup(quotes.drop("vendor"), stores, _OFFER_KEY, "inner")
    quotes_with_next_change = as_of_join(
        quotes_with_stores.withColumn("store_id", explode("store_id")),
        changes,
        [*_OFFER_KEY, "store_id"],
        ("at", "line_id"),
        ("at", "change_id"),
        forward=True,
    )
    confirmations = (
        quotes_with_next_change.filter(col("event.at") <= col("deadline"))
        .groupBy("line_id")
        .agg(count("*").alias("n_stores"), F.min("event").alias("earliest"))
    )
    return quotes.join(confirmations, "line_id", "left").select(
        "line_id",
        "vendor",
        "lookup_key",
        coalesce("n_stores", lit(0)).alias("n_stores"),
        col("earliest.change_id").alias("first_change_id"),
        col("earliest.at").alias("confirmed_at"),
    )
