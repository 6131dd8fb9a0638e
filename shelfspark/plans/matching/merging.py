"""Deduplicate the catalogue by merging each cluster of duplicates into a single item."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
)

from shelfspark.functions.dates import day_of
from shelfspark.operators.groups import first_per_group
from shelfspark.operators.listings import get_full_listings
from shelfspark.operators.sieves import split_by_candidate_keys
from shelfspark.plans.matching.duplicates import find_duplicate_clusters
from shelfspark.sources.runs import new_run
from shelfspark.sources.schemas import (
    DESCRIPTION_COLUMNS,
    ITEM_KEY,
    LISTING_KEY,
    TERM_COLUMNS,
)
from shelfspark.sources.tables import Tables, table_path

_SURVIVOR_ITEM_KEY = [f"keep_{name}" for name in ITEM_KEY]
_SURVIVOR_LISTING_KEY = [*_SURVIVOR_ITEM_KEY, "store_id"]
_SOURCE_LISTING_KEY = [*(f"source_{name}" for name in ITEM_KEY), "store_id"]


def merge_inventory(inventory: DataFrame, item_keys: DataFrame) -> DataFrame:
    """Keep the most recently sold listing per cluster and store, rekeyed to the surviving item.

    Ties go to the lowest item key. ``source_item_pk`` and ``source_item_cpk`` hold the original
    key, and ``n_listings`` counts the merged listings. ``item_keys`` must cover every item.
    Most items have no duplicates, and their listings pass through without a shuffle.
    """
    value_columns = (*DESCRIPTION_COLUMNS, *TERM_COLUMNS)
    remapped_keys = item_keys.filter(array(*ITEM_KEY) != array(*_SURVIVOR_ITEM_KEY))
    cluster_members = remapped_keys.select(*ITEM_KEY).union(
        remapped_keys.select(*_SURVIVOR_ITEM_KEY)
    )
    clustered, singletons = split_by_candidate_keys(
        get_full_listings(inventory).dropna(subset=LISTING_KEY),
        cluster_members,
        ITEM_KEY,
    )

    rekeyed = clustered.join(item_keys, list(ITEM_KEY))
    survivors = first_per_group(
        rekeyed, _SURVIVOR_LISTING_KEY, [day_of("last_sold_at").desc(), *ITEM_KEY]
    )
    listing_counts = rekeyed.groupBy(*_SURVIVOR_LISTING_KEY).agg(
        count("*").alias("n_listings")
    )
    identity_mapping = {
        survivor_col: col(name)
        for survivor_col, name in zip(_SURVIVOR_ITEM_KEY, ITEM_KEY)
    }
    unmerged = singletons.withColumns({**identity_mapping, "n_listings": lit(1)})
    merged = survivors.join(listing_counts, _SURVIVOR_LISTING_KEY).unionByName(unmerged)
    return merged.select(
        *(
            col(survivor_col).alias(name)
            for survivor_col, name in zip(_SURVIVOR_LISTING_KEY, LISTING_KEY)
        ),
        *value_columns,
        *(col(name).alias(f"source_{name}") for name in ITEM_KEY),
        "n_listings",
    )


def merge_tax_links(tax_links: DataFrame, merged_inventory: DataFrame) -> DataFrame:
    """Return the distinct tax codes of the surviving listings, under their new keys."""
    tax_codes = tax_links.select(*LISTING_KEY, "tax_code").dropna().distinct()
    rekeyed = merged_inventory.join(
        tax_codes.toDF(*_SOURCE_LISTING_KEY, "tax_code"), _SOURCE_LISTING_KEY
    )
    return rekeyed.select(*LISTING_KEY, "tax_code")


def merge_duplicates(tables: Tables, path: str) -> DataFrame:
    """Write the merged ``inventory``, its ``tax_links``, and the old-to-new ``item_keys`` mapping.

    Together they replace the previous run under ``path``; the source tables are not modified.
    Returns the saved catalogue, with each row's ``tax_codes`` joined by '+'.
    """
    spark = tables.spark
    with new_run(spark, path) as (run_dir,):

        def write_and_reload(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(table_path(run_dir, name))
            return spark.read.parquet(table_path(run_dir, name))

        item_keys = write_and_reload(
            find_duplicate_clusters(tables.inventory).drop("cluster_size"), "item_keys"
        )
        inventory = write_and_reload(
            merge_inventory(tables.inventory, item_keys), "inventory"
        )
        tax_links = write_and_reload(
            merge_tax_links(tables.tax_links, inventory), "tax_links"
        )
    return _with_tax_codes(inventory, tax_links)


def _with_tax_codes(inventory: DataFrame, tax_links: DataFrame) -> DataFrame:
    """Add ``tax_codes``, shuffling only taxed items, by item key so that listings compress well."""
    sorted_codes = sort_array(collect_list("tax_code")).cast("array<string>")
    taxes = tax_links.groupBy(*LISTING_KEY).agg(
        array_join(sorted_codes, "+").alias("tax_codes")
    )
    codes_by_store = map_from_entries(collect_list(struct("store_id", "tax_codes")))
    taxed, untaxed = split_by_candidate_keys(inventory, tax_links, ITEM_KEY)
    return (
        taxed.join(
            taxes.groupBy(*ITEM_KEY).agg(codes_by_store.alias("taxes")),
            list(ITEM_KEY),
            "left",
        )
        .select(
            *inventory.columns, try_element_at("taxes", "store_id").alias("tax_codes")
        )
        .unionByName(untaxed, allowMissingColumns=True)
        .fillna("", ["tax_codes"])
    )
