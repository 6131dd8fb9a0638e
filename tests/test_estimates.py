"""Tests comparing approximate quantiles and fitted price levels with exact results."""

import numpy as np
import pytest

from shelfspark.plans.pricing.queries import approx_margin_quantiles, store_price_levels
from shelfspark.plans.pricing.stores import fit_price_levels
from shelfspark.sources.schemas import INVENTORY
from shelfspark.statements import render_statement
from tests.support.comparison import run_duckdb_query
from tests.support.rows import make_df, make_listing, values


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_margin_quantile_rank_error_is_within_one_percent(spark, data_dir):
    margins_pdf = (
        run_duckdb_query(render_statement("listings"), data_dir)
        .to_pandas()
        .dropna(subset="margin")
    )
    margins_by_sub_dept = dict(
        list(margins_pdf.margin.groupby(margins_pdf.sub_dept.fillna("")))
    )
    margins_by_sub_dept[None] = margins_pdf.margin
    rows = approx_margin_quantiles(spark, data_dir).collect()
    assert len(rows) == len(margins_by_sub_dept)
    for row in rows:
        sorted_margins = np.sort(margins_by_sub_dept[row.sub_dept])
        n = len(sorted_margins)
        assert row.n_margins == n and list(row[3:]) == sorted(row[3:])
        for p, value in zip((0.05, 0.25, 0.5, 0.75, 0.95), row[3:]):
            ranks = np.flatnonzero(sorted_margins == value) + 1
            assert np.abs(ranks - p * n).min() <= 0.01 * n + 1


def test_price_levels_match_least_squares_fit(spark, odd_dir):
    priced_pdf = (
        run_duckdb_query(render_statement("listings"), odd_dir)
        .to_pandas()
        .query("retail > 0")
    )
    item_indices = priced_pdf.groupby(["item_pk", "item_cpk"]).ngroup().to_numpy()
    non_base_stores = sorted(set(priced_pdf.store_id) - {12})
    store_dummies = np.equal.outer(priced_pdf.store_id.to_numpy(), non_base_stores)
    design_matrix = np.hstack(
        [store_dummies, np.equal.outer(item_indices, np.unique(item_indices))]
    )
    coefficients = np.linalg.lstsq(
        design_matrix.astype(float), np.log(priced_pdf.retail), rcond=None
    )[0]
    actual_df = store_price_levels(spark, odd_dir)
    assert (
        dict(values(actual_df, "store_id", "n_listings"))
        == priced_pdf.store_id.value_counts().to_dict()
    )
    assert dict(values(actual_df, "store_id", "price_level")) == pytest.approx(
        {12: 1.0, **dict(zip(non_base_stores, np.exp(coefficients)))}, rel=1e-9
    )


def test_price_level_is_null_for_stores_disconnected_from_base_store(spark):
    priced = [
        (1, 12, 1.0),
        (1, 1, 2.0),
        (2, 1, 10.0),
        (2, 2, 15.0),
        (3, 3, 1.0),
        (3, 4, 2.0),
    ]
    unpriced = [(3, 12, 0.0), (1, 5, None)]
    rows = [
        make_listing(item, store, retail=retail)
        for item, store, retail in priced + unpriced
    ]
    inventory_df = make_df(spark, INVENTORY, rows)
    levels = dict(values(fit_price_levels(inventory_df), "store_id", "price_level"))
    assert levels == pytest.approx({12: 1.0, 1: 2.0, 2: 3.0, 3: None, 4: None})
    assert set(
        values(fit_price_levels(inventory_df, base_store_id=5), "price_level")
    ) == {(None,)}
