import pytest
from pyspark.sql.functions import col, concat, date_from_unix_date, floor, lit

from shelfspark.operators import catalog
from shelfspark.registry import QUERIES
from shelfspark.sources.schemas import INVENTORY, conform_to_schema
from shelfspark.statements import render_statement
from tests.support.comparison import assert_same_rows, run_duckdb_query
from tests.support.plans import count_shuffled_rows
from tests.support.rows import values


def test_large_inventory_is_prefiltered_to_latest_date_per_upc_before_ranking(spark):
    n_items, n_stores = 30_000, 20
    item = col("id") % n_items
    store = floor(col("id") / n_items)
    store_partitioned_df = spark.range(0, n_items * n_stores, 1, n_stores).select(
        item.alias("item_pk"),
        item.alias("upc"),
        store.alias("store_id"),
        concat(lit("as in store "), store).alias("name"),
        date_from_unix_date(((item + store) % n_stores).cast("int")).alias(
            "last_sold_at"
        ),
    )
    latest_df = catalog.latest_per_upc(
        conform_to_schema(store_partitioned_df, INVENTORY, INVENTORY.names)
    )
    assert n_items <= count_shuffled_rows(latest_df) < 2 * n_items
    expected = [
        (n, f"as in store {(n_stores - 1 - n) % n_stores}") for n in range(n_items)
    ]
    assert values(latest_df, "item_pk", "name") == expected


@pytest.mark.parametrize("name", ["latest_per_upc", "report_month_diff"])
def test_latest_date_prefilter_does_not_change_results(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(catalog, "_FEW_ROWS", 0)
    assert_same_rows(
        QUERIES[name](spark, odd_dir), run_duckdb_query(render_statement(name), odd_dir)
    )
