"""Tax consistency checks within a sub-department and across stores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    collect_set,
    explode,
    lit,
    size,
    struct,
    when,
)

from shelfspark.functions.text import format_id_list
from shelfspark.operators.joins import lookup
from shelfspark.operators.listings import get_listings
from shelfspark.operators.tax import attach_tax_status
from shelfspark.sources.schemas import ITEM_KEY, LISTING_KEY


def find_status_exceptions(
    inventory: DataFrame, decoded_links: DataFrame, min_share: float = 0.8
) -> DataFrame:
    """Find listings that deviate from the dominant tax status of their store and sub-department.

    A group is checked only if its most common status covers at least ``min_share`` of its listings.
    """
    group_keys = ["store_id", "sub_dept"]
    listings = get_listings(inventory, "sub_dept").filter(col("sub_dept") != "")
    with_status = attach_tax_status(listings, decoded_links)
    dominant = (
        with_status.groupBy(*group_keys, "tax")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.max(struct("count", "tax"))["tax"].alias("usual_tax"),
            F.sum("count").alias("n_listings"),
            F.max("count").alias("n_usual"),
        )
        .filter(col("n_usual") / col("n_listings") >= min_share)
    )
    return lookup(with_status, dominant, group_keys, "inner").filter(
        col("tax") != col("usual_tax")
    )


def find_cross_store_conflicts(
    inventory: DataFrame, tax_links: DataFrame, tax_labels: DataFrame
) -> DataFrame:
    """Find items that are taxed in some stores but exempt in others subject to the same tax."""
    store_labels = tax_labels.groupBy("store_id").agg(
        collect_set("label").alias("labels")
    )
    applicable_taxes = lookup(inventory, store_labels, ["store_id"], "inner").select(
        *LISTING_KEY, explode("labels").alias("label"), lit(False).alias("is_link")
    )
    linked_taxes = lookup(
        tax_links, tax_labels, ["store_id", "tax_code"], "inner"
    ).select(*LISTING_KEY, "label", lit(True).alias("is_link"))

    def collect_store_ids(is_link: bool) -> Column:
        return collect_set(when(col("is_link") == is_link, col("store_id")))

    charging_stores = array_intersect(
        collect_store_ids(is_link=False), collect_store_ids(is_link=True)
    )
    exempt_stores = array_except(
        collect_store_ids(is_link=False), collect_store_ids(is_link=True)
    )
    return (
        applicable_taxes.unionByName(linked_taxes)
        .groupBy(*ITEM_KEY, "label")
        .agg(
            size(charging_stores).cast("bigint").alias("n_charging"),
            size(exempt_stores).cast("bigint").alias("n_exempt"),
            format_id_list(exempt_stores).alias("exempt_stores"),
        )
        .filter((col("n_charging") > 0) & (col("n_exempt") > 0))
    )
