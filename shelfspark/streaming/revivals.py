"""Detect zero movers that sell again, so that they aren't delisted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    flatten,
    lit,
    size,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.functions.dates import day_of, sold_recently
from shelfspark.operators.joins import lookup
from shelfspark.operators.listings import get_last_sale_dates
from shelfspark.sources.job_settings import get_or_init_date
from shelfspark.sources.schemas import ITEM_KEY, LISTING_KEY
from shelfspark.sources.stored_tables import KeyedTable
from shelfspark.streaming.batches import foreach_batch


class ZeroMoverRevivals:
    """Maintains one row per item that was a zero mover on ``as_of`` and has sold since.

    ``as_of`` applies only when the job directory is new. The stream is stateless: each batch is
    merged into stored min, max and set aggregates, which are unaffected by event order, batching
    or duplicates.
    """

    def __init__(self, spark: SparkSession, job_dir: str, as_of: date):
        self.folder = job_dir
        self.as_of = get_or_init_date(spark, job_dir, as_of)
        self.dormant = KeyedTable(spark, f"{job_dir}/dormant", ITEM_KEY)
        self.revivals = KeyedTable(spark, f"{job_dir}/revivals", ITEM_KEY)

    def start(self, inventory: DataFrame) -> None:
        """Store the snapshot's zero movers, unless already initialized."""
        zero_movers = get_last_sale_dates(inventory).filter(
            ~sold_recently("last_sold", self.as_of)
        )
        self.dormant.start(
            zero_movers.withColumnRenamed("last_sold", "last_sold_before")
        )

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Build the stream writer for inventory change events."""
        sales = changes.filter(
            ~col("deleted") & (day_of("last_sold_at") > lit(self.as_of))
        )
        return foreach_batch(
            sales.select(*LISTING_KEY, "last_sold_at"), self.folder, self._handle
        )

    def read(self) -> DataFrame:
        """Return the zero movers that have sold again so far."""
        return self.revivals.read().select(
            *ITEM_KEY,
            "last_sold_before",
            col("first.last_sold_at").alias("first_sale_at"),
            col("first.store_id").alias("first_store_id"),
            col("latest").alias("latest_sale_at"),
            size("store_ids").cast("bigint").alias("n_stores"),
        )

    def _handle(self, sales: DataFrame, label: str) -> None:
        group_key = [*ITEM_KEY, "last_sold_before"]
        zero_mover_sales = lookup(
            sales, self.dormant.read_keys(sales), ITEM_KEY, "inner"
        )
        summaries = zero_mover_sales.groupBy(*group_key).agg(
            F.min(struct("last_sold_at", "store_id")).alias("first"),
            F.max("last_sold_at").alias("latest"),
            collect_set("store_id").alias("store_ids"),
        )
        if self.revivals.labels():
            combined_summaries = summaries.unionByName(self.revivals.read_keys(sales))
            summaries = combined_summaries.groupBy(*group_key).agg(
                F.min("first").alias("first"),
                F.max("latest").alias("latest"),
                array_distinct(flatten(collect_list("store_ids"))).alias("store_ids"),
            )
        self.revivals.merge(summaries, label)
