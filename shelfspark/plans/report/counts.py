"""Approximate distinct counts of items, barcodes and brands, using mergeable sketches.

Distinct counts are not additive: an item carried by ten stores counts once for the chain.
HyperLogLog sketches are therefore built per store and department, and can be merged to any
aggregation level without rescanning the inventory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from shelfspark.functions.barcodes import lookup_key
from shelfspark.functions.text import null_if_empty, empty_if_null
from shelfspark.operators.groups import (
    STORE_DEPARTMENT_LEVELS,
    Levels,
    aggregate_levels,
)
from shelfspark.sources.schemas import ITEM_KEY

# 2**14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_BITS = 14

_SKETCH_NAMES = ("items", "barcodes", "brands")


def build_catalogue_sketches(inventory: DataFrame) -> DataFrame:
    """Compute exact ``n_rows`` and item, barcode and brand sketches per store and department."""
    values = (xxhash64(*ITEM_KEY), lookup_key("upc"), null_if_empty("brand"))
    sketches = [
        hll_sketch_agg(value, SKETCH_BITS).alias(name)
        for name, value in zip(_SKETCH_NAMES, values)
    ]
    grouped = inventory.groupBy(
        "store_id", empty_if_null("department").alias("department")
    )
    return grouped.agg(count("*").alias("n_rows"), *sketches)


def estimate_counts(
    sketches: DataFrame, levels: Levels = STORE_DEPARTMENT_LEVELS
) -> DataFrame:
    """Merge any set of sketch rows into approximate distinct counts at each aggregation level."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in _SKETCH_NAMES
    ]
    return aggregate_levels(
        sketches, levels, F.sum("n_rows").alias("n_rows"), *estimates
    )
