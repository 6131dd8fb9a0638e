"""Compare stores by assortment and price.

Both jobs need aggregates for every pair of stores that share an item. Pairs are generated within
the task that holds the item and partially aggregated there before the shuffle. Neither query plan
hard-codes store IDs, so the plans are the same for a dozen stores as for thousands.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    from_json,
    lit,
    ln,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from shelfspark.operators.joins import lookup, with_keys_in
from shelfspark.operators.listings import cross_join_stores, get_listings
from shelfspark.operators.ordering import add_row_numbers, range_partition_and_sort
from shelfspark.settings import HOME_STORE
from shelfspark.sources.schemas import ITEM_KEY
from shelfspark.sources.storage import checkpoint, staged

_STORE_PAIR_KEY = ["store_a", "store_b"]
_RELATIVE_RESIDUAL = 1e-12

_MatVec = Callable[[np.ndarray], np.ndarray]


def _collect_retails_by_item(listings: DataFrame) -> DataFrame:
    """Collect each item's per-store retail prices into a ``prices`` array sorted by store ID."""
    price = struct("store_id", "retail", ln("retail").alias("log"))
    return listings.groupBy(*ITEM_KEY).agg(
        sort_array(collect_list(price)).alias("prices")
    )


def compare_store_pairs(inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute assortment overlap and relative prices of shared items for every pair of stores.

    ``price_index`` is the geometric mean of the ratio of store b's retail price to store a's.
    """
    listings = with_keys_in(get_listings(inventory, "retail"), stores, ["store_id"])
    # The log of a null or non-positive price is null, so its ratio is null too.
    log_ratio = col("b.log") - col("a.log")
    is_same_price = col("a.retail") == col("b.retail")
    pair_stats = (
        _collect_retails_by_item(listings)
        .select("prices", posexplode("prices").alias("place", "a"))
        .select(
            "a", explode(F.slice("prices", col("place") + 2, size("prices"))).alias("b")
        )
        .groupBy(col("a.store_id").alias("store_a"), col("b.store_id").alias("store_b"))
        .agg(
            count("*").alias("n_common"),
            count(log_ratio).alias("n_priced"),
            count(when(is_same_price, log_ratio)).alias("n_same_price"),
            exp(avg(log_ratio)).alias("price_index"),
        )
    )
    listing_counts = listings.groupBy("store_id").count()
    pairs = cross_join_stores(
        stores.select(col("store_id").alias("store_a")), stores
    ).toDF(*_STORE_PAIR_KEY)
    n_a = col("n_a")
    n_b = col("n_b")
    n_common = col("n_common")
    return (
        pairs.filter(col("store_a") < col("store_b"))
        .join(pair_stats, _STORE_PAIR_KEY, "left")
        .join(listing_counts.toDF("store_a", "n_a"), "store_a", "left")
        .join(listing_counts.toDF("store_b", "n_b"), "store_b", "left")
        .fillna(0, ["n_a", "n_b", "n_common", "n_priced", "n_same_price"])
        .select(
            *_STORE_PAIR_KEY,
            "n_common",
            (n_a - n_common).alias("n_only_a"),
            (n_b - n_common).alias("n_only_b"),
            try_divide(n_common, n_a + n_b - n_common).alias("overlap"),
            "n_priced",
            "n_same_price",
            "price_index",
        )
    )


def fit_price_levels(
    inventory: DataFrame, base_store_id: int = HOME_STORE.store_id
) -> DataFrame:
    """Estimate each store's price level relative to the base store, controlling for assortment.

    Fits log retail = item effect + store effect by least squares. Demeaning log prices within each
    item removes the item effects exactly, leaving one sparse equation per store. The equations stay
    in Spark and are solved by the conjugate gradient method, so only a few values per store are
    collected to the driver. The level is null for stores not connected to the base store, directly
    or transitively, by shared items.
    """
    spark = inventory.sparkSession
    with staged(spark, compute_store_pair_sums(inventory)) as pair_sums, staged(
        spark, _build_normal_equations(pair_sums)
    ) as equations:

        def matvec(vector: np.ndarray) -> np.ndarray:
            vector_col = _array_literal(vector)
            terms = transform(
                "ties", lambda entry: entry["weight"] * vector_col[entry["other"]]
            )
            total = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
            return np.array(
                [row[1] for row in sorted(equations.select("index", total).collect())]
            )

        stores = sorted(equations.select("store_id", "n_listings", "excess").collect())
        store_ids, n_listings, rhs = (
            np.array([row[i] for row in stores]) for i in range(3)
        )
        is_base = store_ids == base_store_id
        is_connected = _find_reachable_stores(is_base, matvec)
        levels = np.exp(
            _solve_store_effects(n_listings, matvec, rhs, is_connected & ~is_base)
        )
        level = _array_literal(np.where(is_connected, levels, None))[col("index")]
        return checkpoint(
            equations.select("store_id", "n_listings", level.alias("price_level"))
        )


def _array_literal(values: np.ndarray) -> Column:
    return from_json(lit(json.dumps(values.tolist())), "array<double>")


def compute_store_pair_sums(inventory: DataFrame) -> DataFrame:
    """Compute least-squares sums for store pairs that share a priced item, including self-pairs."""
    weight = 1 / size("prices")
    return (
        _collect_retails_by_item(
            get_listings(inventory, "retail").filter(col("retail") > 0)
        )
        .withColumn("a", explode("prices"))
        .select("a", explode("prices").alias("b"), weight.alias("share"))
        .groupBy(
            col("a.store_id").alias("store_id"), col("b.store_id").alias("other_id")
        )
        .agg(
            count("*").alias("n_items"),
            F.sum("share").alias("weight"),
            F.sum((col("a.log") - col("b.log")) * col("share")).alias("excess"),
        )
    )


def _build_normal_equations(pair_sums: DataFrame) -> DataFrame:
    is_diagonal = col("store_id") == col("other_id")
    numbered = add_row_numbers(
        range_partition_and_sort(
            pair_sums.filter(is_diagonal).select("other_id"), "other_id"
        ),
        "number",
    )
    store_indexes = numbered.select(
        "other_id", (col("number") - 1).cast("int").alias("other")
    )
    return (
        lookup(pair_sums, store_indexes, ["other_id"])
        .groupBy("store_id")
        .agg(
            F.max(when(is_diagonal, col("other"))).alias("index"),
            F.max("n_items").alias("n_listings"),
            F.sum("excess").alias("excess"),
            sort_array(collect_list(struct("other", "weight"))).alias("ties"),
        )
    )


def _find_reachable_stores(is_start: np.ndarray, matvec: _MatVec) -> np.ndarray:
    visited, frontier = is_start, is_start
    while frontier.any() and not visited.all():
        frontier = (matvec(frontier.astype(float)) > 0) & ~visited
        visited = visited | frontier
    return visited


def _solve_store_effects(
    n_listings: np.ndarray, matvec: _MatVec, rhs: np.ndarray, is_free: np.ndarray
) -> np.ndarray:
    """Solve ``n_listings * effects - matvec(effects) = rhs`` by preconditioned conjugate gradient.

    Effects are fixed at 0 where ``is_free`` is False.
    """
    effects = np.zeros(len(n_listings))
    residual = rhs * is_free
    direction = residual / n_listings
    error = initial_error = residual @ direction
    while error > initial_error * _RELATIVE_RESIDUAL**2:
        matrix_product = (n_listings * direction - matvec(direction)) * is_free
        step_size = error / (direction @ matrix_product)
        effects = effects + step_size * direction
        residual = residual - step_size * matrix_product
        previous_error = error
        error = residual @ (residual / n_listings)
        direction = residual / n_listings + error / previous_error * direction
    return effects
