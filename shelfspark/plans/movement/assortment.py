"""Find items that sell in some stores but are unsold or unlisted in others."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    first,
    lit,
    size,
    when,
)

from shelfspark.functions.dates import day_of, sold_recently
from shelfspark.operators.listings import get_last_sale_dates
from shelfspark.sources.schemas import ITEM_KEY, LISTING_KEY


def store_zero_movers(inventory: DataFrame, as_of: date) -> DataFrame:
    """Find items unsold for a year in one store but still selling in another.

    Each row includes the store where the item sold most recently.
    """
    is_active = sold_recently("last_sold", as_of)
    # The window runs on one row per item and store, so it stays small regardless of duplicates.
    item_window = (
        Window.partitionBy(*ITEM_KEY)
        .orderBy(desc("last_sold"), "store_id")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cross_store_columns = {
        "n_active_stores": count_if(is_active).over(item_window),
        "best_store_id": first("store_id").over(item_window),
        "best_last_sold": first("last_sold").over(item_window),
    }
    listings = get_last_sale_dates(inventory, LISTING_KEY).withColumns(
        cross_store_columns
    )
    return listings.filter(~is_active & (col("n_active_stores") > 0))


def assortment_gaps(
    inventory: DataFrame, as_of: date, store_ids: Sequence[int], min_stores: int = 3
) -> DataFrame:
    """For each given store, find items it doesn't list that sell in at least ``min_stores`` stores.

    Items discontinued in any store are excluded.
    """
    selling_store = when(sold_recently("last_sold_at", as_of), col("store_id"))
    price = when(col("retail") > 0, col("retail"))
    metrics = {
        "n_selling_stores": size(collect_set(selling_store)).cast("bigint"),
        "last_sold": day_of(F.max("last_sold_at")),
        "min_retail": F.min(price),
        "max_retail": F.max(price),
    }
    target_store_ids = lit(list(store_ids)).cast("array<bigint>")
    return (
        inventory.groupBy(*ITEM_KEY)
        .agg(
            array_except(target_store_ids, collect_set("store_id")).alias(
                "missing_from"
            ),
            count_if("discontinued").alias("n_discontinued"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .filter((col("n_selling_stores") >= min_stores) & (col("n_discontinued") == 0))
        .select(*ITEM_KEY, explode("missing_from").alias("store_id"), *metrics)
    )
