"""Supplier scorecard metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, count_distinct, count_if

from shelfspark.functions.dates import sold_recently
from shelfspark.functions.money import margin
from shelfspark.functions.text import empty_if_null
from shelfspark.operators.listings import get_listings
from shelfspark.operators.quantiles import exact_median
from shelfspark.sources.schemas import ITEM_KEY, LISTING_KEY
from shelfspark.sources.storage import checkpoint

SCORED_COLUMNS = ("supplier", "cost", "retail", "last_sold_at")


def supplier_scorecard(inventory: DataFrame, as_of: date) -> DataFrame:
    """Build a scorecard with one row per supplier.

    Reports assortment size, store coverage, unsold listings, median margin and sole-sourced items.
    """
    return score_listings(get_listings(inventory, *SCORED_COLUMNS), as_of)


def score_listings(listings: DataFrame, as_of: date) -> DataFrame:
    """Build the supplier scorecard from listings already deduplicated by item and store."""
    supplier_listings = checkpoint(
        listings.select(
            *LISTING_KEY,
            empty_if_null("supplier").alias("supplier"),
            margin("cost", "retail").alias("margin"),
            (~sold_recently("last_sold_at", as_of)).alias("unsold"),
        )
    )
    listing_counts = supplier_listings.groupBy("supplier").agg(
        count("*").alias("n_listings"),
        count_distinct("store_id").alias("n_stores"),
        count_if("unsold").alias("n_unsold"),
    )
    # An item has at most one supplier per store, so the window is small.
    item_counts = (
        supplier_listings.select(*ITEM_KEY, "supplier")
        .distinct()
        .withColumn("sole", count("*").over(Window.partitionBy(*ITEM_KEY)) == 1)
        .groupBy("supplier")
        .agg(count("*").alias("n_items"), count_if("sole").alias("n_sole_items"))
    )
    medians = exact_median(supplier_listings, ["supplier"], "margin")
    return (
        listing_counts.join(item_counts, "supplier")
        .join(medians, "supplier", "left")
        .select(
            "supplier",
            "n_listings",
            "n_items",
            "n_stores",
            "n_sole_items",
            "n_unsold",
            "median_margin",
        )
    )
