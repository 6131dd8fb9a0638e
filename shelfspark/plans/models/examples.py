"""Training examples, features and learner configuration for each model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    log2,
    try_element_at,
)

from shelfspark.functions.dates import zero_mover
from shelfspark.functions.sizes import parse_size
from shelfspark.functions.text import null_if_empty, words
from shelfspark.operators.catalog import filter_by_stores
from shelfspark.operators.groups import first_per_group
from shelfspark.operators.listings import item_descriptions, get_listings
from shelfspark.operators.tax import attach_tax_status
from shelfspark.plans.models.learners import (
    LabelLearner,
    MarkupLearner,
    RiskLearner,
    clue,
    held_out,
    word_features,
)
from shelfspark.sources.schemas import FAMILY_KEY, ITEM_KEY, LISTING_KEY

SUB_DEPT_LEARNER = LabelLearner("sub_dept")
TAX_LEARNER = LabelLearner("tax", per="store_id")
RETAIL_LEARNER = MarkupLearner()
ZERO_MOVER_LEARNER = RiskLearner("zero_mover")


def _upweight_feature(feature: Column, weight: int) -> Column:
    """Repeat a feature to increase its weight, since Naive Bayes weights all features equally."""
    return array_repeat(feature, weight)


def sub_dept_examples(inventory: DataFrame) -> DataFrame:
    """Build one example per item for predicting its sub-department from brand, name and size."""
    unit = parse_size("size")["unit"]
    # The last word of a name is usually the product type, e.g. 'Wild Cocoa Chips'.
    product_type = clue("last_word", try_element_at(words("name"), lit(-1)))
    features = concat(
        word_features("name"),
        _upweight_feature(product_type, 2),
        array(clue("brand"), clue("unit", unit)),
    )
    return item_descriptions(inventory, "brand", "name", "size", "sub_dept").select(
        *ITEM_KEY,
        null_if_empty("sub_dept").alias("sub_dept"),
        held_out(),
        features.alias("clues")
    )


def build_tax_examples(
    inventory: DataFrame, decoded_links: DataFrame, store_ids: Sequence[int]
) -> DataFrame:
    """Build one example per listing in the given stores for predicting tax from item attributes."""
    listings = get_listings(
        filter_by_stores(inventory, *store_ids),
        "brand",
        "name",
        "department",
        "sub_dept",
    )
    features = concat(
        word_features("name"),
        _upweight_feature(clue("sub_dept"), 3),
        array(clue("department"), clue("brand")),
    )
    labeled = attach_tax_status(listings, filter_by_stores(decoded_links, *store_ids))
    return labeled.select(*LISTING_KEY, "tax", held_out(), features.alias("clues"))


def retail_examples(inventory: DataFrame) -> DataFrame:
    """Build one example per listing with a positive cost for predicting its retail markup."""
    feature_columns = ("department", "sub_dept", "brand", "supplier", "case_pack")
    features = array(
        clue("store_id"),
        *map(clue, feature_columns),
        clue("cost_band", floor(log2("cost")))
    )
    listings = get_listings(inventory, "cost", "retail", *feature_columns).filter(
        col("cost") > 0
    )
    return listings.select(
        *LISTING_KEY, "cost", "retail", held_out(), features.alias("clues")
    )


def build_zero_mover_examples(inventory: DataFrame, as_of: date) -> DataFrame:
    """Build one example per item for predicting whether it stops selling.

    Sales and ``discontinued`` aren't known when an item is first listed. To avoid target leakage,
    they are not used as features or to select the item's representative row.
    """
    feature_columns = ("department", "sub_dept", "brand", "supplier")
    outcomes = inventory.groupBy(*ITEM_KEY).agg(
        zero_mover(F.max("last_sold_at"), as_of).alias("zero_mover"),
        (F.min("store_id") == F.max("store_id")).alias("in_one_store"),
    )
    features = array(
        *map(clue, feature_columns),
        clue("in_one_store"),
        clue("family", concat_ws("/", *FAMILY_KEY))
    )
    first_rows = first_per_group(
        inventory, ITEM_KEY, ["store_id", *feature_columns, *FAMILY_KEY]
    )
    items = first_rows.join(outcomes, list(ITEM_KEY))
    return items.select(*ITEM_KEY, "zero_mover", held_out(), features.alias("clues"))
