"""Detect duplicate and near-duplicate items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    lower,
    struct,
    trim,
)

from shelfspark.functions.barcodes import order_code_key, product_key
from shelfspark.functions.text import normalize_text, words
from shelfspark.operators.graphs import connected_components
from shelfspark.operators.joins import lookup
from shelfspark.operators.listings import (
    item_descriptions,
    get_last_sale_dates,
    last_sold_item_key,
)
from shelfspark.operators.similarity import find_similar_pairs
from shelfspark.sources.schemas import ITEM_KEY
from shelfspark.sources.storage import checkpoint


def find_duplicate_clusters(inventory: DataFrame) -> DataFrame:
    """Return each item with its cluster's size and survivor (the most recently sold item).

    A cluster is a connected component of items that share a barcode, or an order code from the
    same supplier. Placeholder and filler codes are ignored.
    """
    clusters = connected_components(_build_shared_code_edges(inventory)).select(
        "node.*", "component"
    )
    items = checkpoint(
        get_last_sale_dates(inventory).join(clusters, list(ITEM_KEY), "left")
    )
    cluster_summaries = (
        items.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(last_sold_item_key().alias("keep"), count("*").alias("size"))
    )
    return lookup(items, cluster_summaries, ["component"]).select(
        *ITEM_KEY,
        *(coalesce(f"keep.{name}", name).alias(f"keep_{name}") for name in ITEM_KEY),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _build_shared_code_edges(inventory: DataFrame) -> DataFrame:
    """Link items sharing a code to the one with the lowest key, using n edges instead of n^2."""

    def build_code_struct(issuer: Column, value: Column) -> Column:
        return struct(issuer.alias("issuer"), value.alias("code"))

    # A normalized supplier name is never '', so '' is a safe sentinel issuer for barcodes.
    codes = array(
        build_code_struct(lit(""), product_key("upc")),
        build_code_struct(normalize_text("supplier"), order_code_key("supplier_code")),
    )
    item_codes = (
        inventory.select(*ITEM_KEY, "upc", "supplier", "supplier_code")
        .distinct()
        .select(struct(*ITEM_KEY).alias("a"), inline(codes))
        .dropna(subset=["issuer", "code"])
    )
    shared_codes = (
        item_codes.groupBy("issuer", "code")
        .agg(F.min("a").alias("b"), F.max("a").alias("highest"))
        .filter(col("b") != col("highest"))
    )
    return lookup(item_codes, shared_codes, ["issuer", "code"], "inner").select(
        "a", "b"
    )


def find_near_duplicates(inventory: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Find same-brand item pairs whose names have a token similarity of at least ``threshold``."""
    names = item_descriptions(inventory, "brand", "name").select(
        struct(*ITEM_KEY).alias("id"),
        lower(trim("brand")).alias("brand"),
        words("name").alias("words"),
    )
    pairs = find_similar_pairs(
        names.filter(col("brand") != ""), threshold, within=["brand"]
    )
    key_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for side in ("a", "b")
        for name in ITEM_KEY
    ]
    return pairs.select(*key_columns, "similarity")
