"""Find cost and price discrepancies across stores and within family lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, first, min_by, size, struct

from shelfspark.functions.money import relative_change
from shelfspark.functions.text import null_if_empty
from shelfspark.operators.joins import lookup
from shelfspark.operators.listings import get_listings
from shelfspark.sources.schemas import FAMILY_KEY, ITEM_KEY, LISTING_KEY


def find_price_spreads(inventory: DataFrame) -> DataFrame:
    """Find items whose retail price varies by store, with the lowest- and highest-priced stores."""
    retail = col("retail")
    store_id = col("store_id")
    return (
        get_listings(inventory, "retail")
        .filter(retail > 0)
        .groupBy(*ITEM_KEY)
        .agg(
            count("*").alias("n_stores"),
            size(collect_set(retail)).cast("bigint").alias("n_prices"),
            F.min(retail).alias("min_retail"),
            min_by(store_id, struct(retail, store_id)).alias("min_store_id"),
            F.max(retail).alias("max_retail"),
            min_by(store_id, struct(-retail, store_id)).alias("max_store_id"),
        )
        .filter(col("n_prices") > 1)
        .withColumn("spread", relative_change("min_retail", "max_retail"))
    )


def find_cost_gaps(inventory: DataFrame) -> DataFrame:
    """Find listings above the item's lowest cost, with the lowest-cost store and its supplier."""
    # An item has at most one listing per store, so the window is small.
    cost_window = Window.partitionBy(*ITEM_KEY).orderBy("cost", "store_id")
    lowest_cost_columns = {
        f"best_{name}": first(name).over(cost_window)
        for name in ("store_id", "cost", "supplier", "supplier_code")
    }
    cost = col("cost")
    best_cost = col("best_cost")
    is_same_supplier = null_if_empty("supplier") == col("best_supplier")
    return (
        get_listings(inventory, "cost", "supplier", "supplier_code")
        .filter(cost > 0)
        .withColumns(lowest_cost_columns)
        .filter(cost > best_cost)
        .select(
            *LISTING_KEY,
            "cost",
            "supplier",
            *lowest_cost_columns,
            ((cost - best_cost) / cost).alias("gap"),
            is_same_supplier.eqNullSafe(True).alias("same_supplier"),
        )
    )


def family_price_breaks(inventory: DataFrame, family_lines: DataFrame) -> DataFrame:
    """Find listings that differ from their family line's most common retail price in the store.

    Ties for the most common price resolve to the highest.
    """
    group_key = ["store_id", *FAMILY_KEY]
    priced = (
        get_listings(inventory, *FAMILY_KEY, "retail")
        .dropna()
        .filter(col("retail") > 0)
    )
    multi_price_families = (
        priced.groupBy(*group_key, "retail")
        .count()
        .groupBy(*group_key)
        .agg(
            F.max(struct("count", "retail"))["retail"].alias("family_retail"),
            F.sum("count").alias("n_listings"),
            F.max("count").alias("n_at_family_retail"),
        )
        .filter(col("n_listings") > col("n_at_family_retail"))
    )
    mismatches = lookup(priced, multi_price_families, group_key, "inner").filter(
        col("retail") != col("family_retail")
    )
    return lookup(mismatches, family_lines, FAMILY_KEY, "inner").select(
        *LISTING_KEY,
        *FAMILY_KEY,
        "family_line",
        "retail",
        "family_retail",
        "n_listings",
        "n_at_family_retail",
    )
