"""Archive inactive catalogue items, except those still referenced by live items."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, count_if, lit, struct, when

from shelfspark.functions.barcodes import product_key
from shelfspark.functions.dates import sold_recently
from shelfspark.operators.graphs import find_reachable_nodes
from shelfspark.operators.joins import flag_keys_in, with_keys_in, without_keys_in
from shelfspark.sources.runs import new_run
from shelfspark.sources.schemas import ITEM_KEY
from shelfspark.sources.storage import checkpoint, staged
from shelfspark.sources.tables import Tables, table_path

_COUNT_NAMES = {"inventory": "rows", "tax_links": "links"}
_SPLIT_FILTERS = {"kept": without_keys_in, "archived": with_keys_in}


def classify_items(inventory: DataFrame, as_of: date) -> DataFrame:
    """Assign each item a ``status`` of 'live', 'needed' or 'archived'.

    An item is inactive if all its rows are discontinued and unsold for a year. It is 'needed' if a
    live item's ``linked_item`` references one of its barcodes, directly or transitively through
    other inactive items.
    """
    is_inactive = col("discontinued").eqNullSafe(True) & ~sold_recently(
        "last_sold_at", as_of
    )
    items = checkpoint(
        inventory.groupBy(*ITEM_KEY).agg(bool_and(is_inactive).alias("dead"))
    )
    inactive_items = items.filter("dead")

    def to_barcode_node(column: str) -> Column:
        null_item_key = (lit(None).cast("long").alias(name) for name in ITEM_KEY)
        key = product_key(column)
        return when(key.isNotNull(), struct(*null_item_key, key.alias("code")))

    # Model barcodes as nodes too, to avoid an edge for every pair of linking and linked items.
    item_node = struct(*ITEM_KEY, lit(None).cast("string").alias("code"))
    inactive_rows = with_keys_in(inventory, inactive_items, ITEM_KEY)
    edges = inactive_rows.select(to_barcode_node("upc"), item_node).union(
        inactive_rows.select(item_node, to_barcode_node("linked_item"))
    )
    start_nodes = without_keys_in(inventory, inactive_items, ITEM_KEY).select(
        to_barcode_node("linked_item").alias("node")
    )
    reachable = find_reachable_nodes(
        start_nodes.dropna(), edges.toDF("source", "node").dropna()
    ).select("node.*")

    status = (
        when(~col("dead"), "live").when(col("needed"), "needed").otherwise("archived")
    )
    return flag_keys_in(items, reachable, ITEM_KEY, "needed").select(
        *ITEM_KEY, status.alias("status")
    )


def archive_dead_items(tables: Tables, as_of: date, path: str) -> DataFrame:
    """Split the inventory and tax link tables into ``kept`` and ``archived`` directories.

    The output replaces the previous run under ``path`` only after its row counts reconcile with the
    source tables, which are not modified. Returns each item's status with the number of inventory
    rows and tax links written.
    """
    spark = tables.spark
    with (
        new_run(spark, path) as (run_dir,),
        staged(spark, classify_items(tables.inventory, as_of)) as statuses,
    ):
        archived = statuses.filter(col("status") == "archived")
        outputs = {}
        for name, suffix in _COUNT_NAMES.items():
            source = tables.read(name)
            for split, split_filter in _SPLIT_FILTERS.items():
                output_path = table_path(f"{run_dir}/{split}", name)
                split_filter(source, archived, ITEM_KEY).write.parquet(output_path)
                outputs[f"n_{split}_{suffix}"] = spark.read.parquet(output_path)
            n_written, n_source = (
                sum(outputs[f"n_{s}_{suffix}"].count() for s in _SPLIT_FILTERS),
                source.count(),
            )
            if n_written != n_source:
                raise RuntimeError(
                    f"{n_written} rows of {name} were stored, but it has {n_source}"
                )
        _with_counts(statuses, outputs).write.parquet(table_path(run_dir, "summary"))
    return spark.read.parquet(table_path(run_dir, "summary"))


def _with_counts(statuses: DataFrame, outputs: dict[str, DataFrame]) -> DataFrame:
    tagged = (
        df.select(*ITEM_KEY, lit(name).alias("table")) for name, df in outputs.items()
    )
    count_aggs = (count_if(col("table") == name).alias(name) for name in outputs)
    item_counts = reduce(DataFrame.union, tagged).groupBy(*ITEM_KEY).agg(*count_aggs)
    return statuses.join(item_counts, list(ITEM_KEY))
