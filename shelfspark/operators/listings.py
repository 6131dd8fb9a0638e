"""Deduplicate the inventory, which has no unique constraint, by item and store or by item.

Rows are ranked by their values, so the result never depends on input order.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    min_by,
    struct,
    unix_date,
)

from shelfspark.functions.dates import day_of
from shelfspark.operators.groups import first_per_group
from shelfspark.operators.sieves import split_by_candidate_keys
from shelfspark.sources.schemas import (
    DESCRIPTION_COLUMNS,
    ITEM_KEY,
    LISTING_KEY,
    TERM_COLUMNS,
)
from shelfspark.sources.storage import checkpoint


def required_ranking_columns(
    ranking_cols: Sequence[str], selected_cols: Collection[str]
) -> Sequence[str]:
    """Return the ranking columns up to and including the last selected one.

    Rows that tie on this prefix are equal in all selected columns, so the rest can be pruned.
    """
    last_index = max(
        (index for index, name in enumerate(ranking_cols) if name in selected_cols),
        default=0,
    )
    return ranking_cols[: last_index + 1]


def get_listings(inventory: DataFrame, *columns: str) -> DataFrame:
    """Return one *listing* per item and store, with its key and the given columns.

    Among duplicates, keeps the highest row by cost, retail, supplier, order code and case pack,
    then by the other columns in table order, with nulls lowest.
    """
    ranking_cols = required_ranking_columns(
        (*TERM_COLUMNS, *DESCRIPTION_COLUMNS), columns
    )
    deduplicated = first_per_group(
        inventory, LISTING_KEY, [desc(name) for name in ranking_cols]
    )
    return deduplicated.select(*LISTING_KEY, *columns)


def get_full_listings(inventory: DataFrame) -> DataFrame:
    """Like ``get_listings`` with all columns, but shuffle only the keys of non-duplicate rows."""
    columns = (*DESCRIPTION_COLUMNS, *TERM_COLUMNS)
    duplicate_keys = checkpoint(
        inventory.groupBy(*LISTING_KEY).count().filter(col("count") > 1)
    )
    possible_duplicates, unique_rows = split_by_candidate_keys(
        inventory, duplicate_keys, LISTING_KEY
    )
    return unique_rows.select(*LISTING_KEY, *columns).unionByName(
        get_listings(possible_duplicates, *columns)
    )


def item_descriptions(inventory: DataFrame, *columns: str) -> DataFrame:
    """Return each item's key and given columns from its lowest row in its lowest-numbered store."""
    ranking_cols = required_ranking_columns(
        ("store_id", *DESCRIPTION_COLUMNS, *TERM_COLUMNS), columns
    )
    return first_per_group(inventory, ITEM_KEY, ranking_cols).select(
        *ITEM_KEY, *columns
    )


def get_last_sale_dates(
    inventory: DataFrame, keys: Sequence[str] = ITEM_KEY
) -> DataFrame:
    """Return the ``last_sold`` date per key (by default, per item), or null if never sold."""
    return inventory.groupBy(*keys).agg(
        day_of(F.max("last_sold_at")).alias("last_sold")
    )


def last_sold_item_key() -> Column:
    """Aggregate ``get_last_sale_dates`` to the last-sold item's key; ties go to the lowest key."""
    never_sold = col("last_sold").isNull()
    negated_date = -unix_date("last_sold")
    return min_by(struct(*ITEM_KEY), struct(never_sold, negated_date, *ITEM_KEY))


def cross_join_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Replicate each row for every distinct ``store_id`` in ``stores``."""
    store_ids = stores.agg(collect_set("store_id")).scalar().alias("_ids")
    return df.select("*", store_ids).select(
        *df.columns, explode("_ids").alias("store_id")
    )
