"""Scalability tests for jobs that cover all stores, using a 1,000-store chain."""

import pytest

from shelfspark.plans.audit.queries import price_audit_all_stores
from shelfspark.plans.pricing.queries import store_pair_comparison, store_price_levels
from shelfspark.plans.pricing.stores import compute_store_pair_sums
from shelfspark.sources.tables import Tables
from tests.support.plans import get_physical_plan
from tests.support.rows import make_listing, make_quote, values, write_tables

N_STORES = 1000


def get_price_level(store_id: int) -> float:
    return 1 + (store_id - 12) / N_STORES


def write_store_chain_tables(output_dir, n_stores: int) -> str:
    """Write test tables in which each store lists two of 61 items at its own price level."""
    inventory = [
        make_listing(
            item, store_id, upc=f"{item}", retail=item * get_price_level(store_id)
        )
        for store_id in range(n_stores)
        for item in (1 + store_id % 30, 100 + store_id % 31)
    ]
    stores = [(store_id, f"s{store_id}", "Store") for store_id in range(n_stores)]
    return write_tables(
        output_dir,
        inventory=inventory,
        stores=stores,
        vendor_quotes=[make_quote(1, "1")],
    )


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory) -> str:
    return write_store_chain_tables(tmp_path_factory.mktemp("chain"), N_STORES)


@pytest.mark.parametrize(
    "query",
    [
        price_audit_all_stores,
        store_pair_comparison,
        lambda spark, data_dir: compute_store_pair_sums(
            Tables(spark, data_dir).inventory
        ),
    ],
)
def test_physical_plan_size_does_not_grow_with_store_count(
    spark, large_dir, tmp_path, query
):
    small_plan, large_plan = (
        get_physical_plan(query(spark, path))
        for path in (write_store_chain_tables(tmp_path, 13), large_dir)
    )
    assert len(large_plan) == pytest.approx(len(small_plan), rel=0.1)


def test_recovers_price_levels_for_all_stores(spark, large_dir):
    levels = dict(
        values(store_price_levels(spark, large_dir), "store_id", "price_level")
    )
    assert levels == pytest.approx(
        {store_id: get_price_level(store_id) for store_id in range(N_STORES)}, rel=1e-9
    )
