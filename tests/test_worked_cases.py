"""Test tie-breaking, null handling and boundary conditions against hand-computed results."""

from datetime import date

import pytest

from shelfspark.registry import QUERIES
from tests.support.rows import (
    at,
    make_change,
    make_listing,
    make_quote,
    values,
    write_tables,
)

CUTOFF = at("2023-01-31 23:59:59")
DAY_AFTER = at("2023-02-01")


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and drop ``item_cpk``, which is the same for all items."""
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(tmp_path, **tables)
    ).drop("item_cpk")


def test_zero_mover_rollup_aggregates_each_level(run):
    inventory = [
        make_listing(1, upc="1", department="A", sub_dept="1", last_sold_at=CUTOFF),
        make_listing(
            2,
            upc="2",
            department="A",
            sub_dept="1",
            last_sold_at=DAY_AFTER,
            discontinued=True,
        ),
        make_listing(3, upc="3", department="A", discontinued=True),
        make_listing(4, upc="4", department="A", sub_dept="", discontinued=False),
    ]
    assert values(run("zero_mover_rollup", inventory=inventory)) == [
        ("department", "A", None, 4, 3, 2, 2, 1, 0.75),
        ("sub_dept", "A", "", 2, 2, 2, 1, 0, 1.0),
        ("sub_dept", "A", "1", 2, 1, 0, 1, 1, 0.5),
        ("total", None, None, 4, 3, 2, 2, 1, 0.75),
    ]


def test_store_zero_movers_picks_best_store_by_latest_sale_date_then_lowest_id(run):
    sales = {1: CUTOFF, 2: None, 3: DAY_AFTER, 4: at("2023-02-01 23:00")}
    inventory = [make_listing(1, store, last_sold_at=ts) for store, ts in sales.items()]
    assert values(
        run(
            "store_zero_movers",
            inventory=[*inventory, make_listing(1, 3), make_listing(2)],
        )
    ) == [
        (1, 1, CUTOFF.date(), 2, 3, DAY_AFTER.date()),
        (1, 2, None, 2, 3, DAY_AFTER.date()),
    ]


def test_aging_counts_last_sale_on_cutoff_date_as_unsold(run):
    sale_dates = [
        "2023-11-01",
        "2023-10-31 23:00",
        "2023-07-31",
        "2023-01-31",
        "2022-02-01",
        "2022-01-31",
    ]
    inventory = [
        make_listing(item, last_sold_at=at(day)) for item, day in enumerate(sale_dates)
    ]
    aging_df = run(
        "last_sold_aging", inventory=[*inventory, make_listing(9, department="")]
    )
    assert values(aging_df) == [(12, "", 7, 1, 6, 5, 4, 2)]


def test_family_status_uses_item_sales_across_all_stores(run):
    members = [(1, 1), (2, 2), (1, 3), (2, 3)]
    inventory = [
        make_listing(item, family_pk=family, family_cpk=0) for item, family in members
    ]
    inventory += [
        make_listing(1, 5, last_sold_at=DAY_AFTER),
        make_listing(2, 5, last_sold_at=CUTOFF),
    ]
    families = [(family, 0, "Same name") for family in (1, 2, 3, 4)]
    movement_df = run(
        "family_line_movement", inventory=inventory, family_lines=families
    )
    assert values(
        movement_df, "family_pk", "n_items", "n_zero_movers", "last_sold", "status"
    ) == [
        (1, 1, 0, DAY_AFTER.date(), "active"),
        (2, 1, 1, CUTOFF.date(), "dead"),
        (3, 2, 1, DAY_AFTER.date(), "mixed"),
        (4, 0, 0, None, "empty"),
    ]


def test_assortment_gap_requires_three_selling_stores_and_no_discontinued_row(run):
    stores_by_item = {1: (1, 2, 12), 2: (1, 2, 2), 3: (1, 2, 3)}
    inventory = [
        make_listing(i, s, last_sold_at=DAY_AFTER, retail=s - 1.0)
        for i in stores_by_item
        for s in stores_by_item[i]
    ]
    inventory += [
        make_listing(1, 9, retail=20.0),
        make_listing(2, 3, last_sold_at=CUTOFF),
    ]
    gaps_df = run(
        "assortment_gaps", inventory=[*inventory, make_listing(3, 4, discontinued=True)]
    )
    assert values(gaps_df) == [(1, 6, 3, DAY_AFTER.date(), 1.0, 20.0)]


def test_best_quote_and_cost_history_order_by_timestamp_then_line_id(run):
    quotes = [
        make_quote(1, "7", "2024-02-10 23:00", vendor="Elm", new_cost=4.0),
        make_quote(2, "07", "2024-02-10 23:00", vendor="Elm", new_cost=2.0),
        make_quote(3, "7", vendor="elm", new_cost=2.0),
        make_quote(4, "7", "2024-02-09 23:30", vendor="Elm", new_cost=1.0),
        make_quote(5, "7", "2024-02-01", vendor="Elm", new_cost=1.0),
        make_quote(6, "7", "2024-03-01", vendor="Elm", new_cost=0.0),
        make_quote(7, "7", new_cost=0.5),
        make_quote(8, "000", vendor="Elm", new_cost=0.5),
        make_quote(9, "8", vendor="Elm", new_cost=0.5),
    ]
    tables = dict(vendor_quotes=quotes, inventory=[make_listing(1, upc="7", cost=1.5)])
    assert values(run("best_quote_per_barcode", **tables)) == [
        ("7", 2, 2, "Elm", 2.0, 2.0, 1.5, -0.5),
        ("8", 1, 9, "Elm", 0.5, None, None, None),
    ]
    history_df = run("quote_cost_history", **tables)
    assert values(
        history_df, "line_id", "previous_line_id", "cost_change", "days_between"
    ) == [
        (1, 4, 3.0, 1),
        (2, 1, -0.5, 0),
    ]


def test_vendor_list_omissions_only_include_suppliers_with_quotes(run):
    suppliers = {"1": "Elm", "2": "Elm", "3": "Elm", "4": "Oak", "5": " ", "00": "Elm"}
    inventory = [
        make_listing(int(upc), upc=upc, supplier=s, last_sold_at=DAY_AFTER)
        for upc, s in suppliers.items()
    ]
    inventory += [
        make_listing(6, upc="6", supplier="Elm", last_sold_at=CUTOFF),
        make_listing(
            7, upc="7", supplier="Elm", last_sold_at=DAY_AFTER, discontinued=True
        ),
    ]
    quotes = [
        make_quote(1, "01", vendor=" ELM"),
        make_quote(2, "2"),
        make_quote(3, "9", vendor=" "),
    ]
    omissions_df = run(
        "vendor_list_omissions", inventory=inventory, vendor_quotes=quotes
    )
    assert values(omissions_df, "upc_raw", "quoted_elsewhere") == [
        ("2", True),
        ("3", False),
    ]


def test_min_and_max_price_ties_resolve_to_lowest_store_id(run):
    store_terms = {
        1: (0.0, ""),
        2: (4.0, ""),
        3: (1.0, ""),
        4: (4.0, None),
        5: (1.0, "Elm"),
        6: (None, ""),
    }
    inventory = [
        make_listing(1, store, cost=x, retail=x, supplier=s)
        for store, (x, s) in store_terms.items()
    ]
    inventory += [
        make_listing(2, store, cost=2.0 * store, retail=9.0, supplier="Oak")
        for store in (1, 2)
    ]
    assert values(run("cross_store_price_spread", inventory=inventory)) == [
        (1, 4, 2, 1.0, 3, 4.0, 2, 3.0)
    ]
    gaps_df = run("cross_store_cost_gaps", inventory=inventory)
    assert values(
        gaps_df, "item_pk", "store_id", "best_store_id", "gap", "same_supplier"
    ) == [
        (1, 2, 3, 0.75, False),
        (1, 4, 3, 0.75, False),
        (2, 2, 1, 0.5, True),
    ]


def test_family_retail_uses_mode_and_breaks_ties_by_highest_price(run):
    retail_prices = [1.0, 1.0, 2.0, 2.0, 3.0, 0.0, None]
    inventory = [
        make_listing(i, family_pk=1, family_cpk=0, retail=r)
        for i, r in enumerate(retail_prices)
    ]
    inventory += [
        make_listing(i, family_pk=1, family_cpk=1, retail=1.0 * i) for i in (10, 11)
    ]
    mismatches_df = run(
        "family_price_breaks", inventory=inventory, family_lines=[(1, 0, None)]
    )
    assert values(
        mismatches_df, "item_pk", "family_retail", "n_listings", "n_at_family_retail"
    ) == [(item, 2.0, 5, 2) for item in (0, 1, 4)]


def test_stream_quotes_are_all_audited_but_deduplicated_in_daily_summary(run):
    quotes = [
        make_quote(1, "07", "2024-02-02 23:59", vendor="Elm", new_cost=3.0),
        make_quote(2, "07", "2024-02-02 23:59", vendor="Elm", new_cost=3.0),
        make_quote(3, "7", "2024-02-02", vendor="Elm", new_cost=2.0),
        make_quote(4, " ", "2024-02-01", new_cost=9.0),
    ]
    tables = dict(
        vendor_quotes=quotes, inventory=[make_listing(1, upc="7", cost=2.0, retail=4.0)]
    )
    assert values(
        run("stream_price_audit", **tables), "line_id", "new_margin", "cost_changed"
    ) == [
        (1, 0.25, True),
        (2, 0.25, True),
        (3, 0.5, False),
        (4, None, False),
    ]
    assert values(run("stream_vendor_daily", **tables)) == [
        ("", date(2024, 2, 1), 1, 1, 0, None),
        ("Elm", date(2024, 2, 2), 2, 0, 1, 0.5),
    ]


def test_stream_sheet_audit_assigns_one_outcome_per_line(run):
    def make_line(upc: str, cost: str) -> str:
        return "\t".join([upc, "", "", "", cost, *[""] * 7])

    lines = [
        make_line("7", "$2"),
        make_line("07", "2.5"),
        " \t",
        make_line("8", ""),
        make_line("7", "2,5"),
        "a note",
    ]
    body = "\r\n".join(["Vendor:\t Elm ", "header", *lines])
    sheets = [(1, DAY_AFTER, body), (2, DAY_AFTER, None)]
    summaries_df = run(
        "stream_sheet_audit",
        price_sheets=sheets,
        inventory=[make_listing(1, upc="7", cost=2.0)],
    )
    assert values(summaries_df) == [(1, "Elm", 5, 2, 1, 1, 1), (2, None, 0, 0, 0, 0, 0)]


def test_stream_store_prices_apply_latest_change_and_preserve_deletes(run):
    changes = [
        make_change(1, "2024-03-01", 1, deleted=True),
        make_change(2, "2024-03-01", 2, 9, cost=5.0, retail=5.0),
        make_change(3, "2024-03-01", 2, 9, cost=1.0, retail=0.0),
        make_change(4, "2024-03-01", 3, 1, cost=1.0),
        make_change(5, "2024-03-01", 4, 6),
        make_change(6, "2024-02-01", 1, cost=9.0),
    ]
    inventory = [make_listing(1, cost=1.0), make_listing(2, cost=1.0, retail=4.0)]
    prices_df = run(
        "stream_store_prices", inventory=inventory, inventory_changes=changes
    )
    assert values(prices_df, "item_pk", "ab_margin", "vic_cost", "vic_margin") == [
        (2, 0.75, 1.0, None),
        (4, None, None, None),
    ]


def test_revival_requires_zero_mover_sold_after_snapshot_date(run):
    first_sold_at = at("2024-02-01")
    last_sold_at = at("2024-02-09")
    sales = [
        (1, 9, last_sold_at),
        (1, 9, first_sold_at),
        (1, 1, at("2024-01-31 23:59")),
        (2, 9, last_sold_at),
        (3, 9, last_sold_at),
    ]
    sales.append((1, 6, first_sold_at))
    changes = [
        make_change(n, "2024-03-01", i, s, last_sold_at=ts)
        for n, (i, s, ts) in enumerate(sales)
    ]
    changes.append(
        make_change(9, "2024-04-01", 1, 5, deleted=True, last_sold_at=last_sold_at)
    )
    inventory = [
        make_listing(1, last_sold_at=CUTOFF),
        make_listing(2, last_sold_at=DAY_AFTER),
    ]
    revivals_df = run(
        "stream_zero_mover_revivals", inventory=inventory, inventory_changes=changes
    )
    assert values(revivals_df) == [
        (1, CUTOFF.date(), first_sold_at, 6, last_sold_at, 2)
    ]


def test_late_arriving_break_even_price_resets_below_cost_streak(run):
    below_cost = dict(cost=3.0, retail=2.0)
    break_even = dict(cost=2.0, retail=2.0)
    changes = [
        make_change(1, "2024-02-01", 1, **below_cost),
        make_change(2, "2024-02-03", 1, **below_cost),
        make_change(3, "2024-02-03", 2, cost=4.0, retail=2.0),
        make_change(4, "2024-02-03", 3, deleted=True),
        make_change(5, "2024-02-03", 4, cost=1.0, retail=0.0),
        make_change(6, "2024-02-02", 1, **break_even),
    ]
    inventory = [make_listing(item, **below_cost) for item in (1, 2, 3)]
    alerts_df = run(
        "stream_below_cost_alerts", inventory=inventory, inventory_changes=changes
    )
    assert values(alerts_df, "item_pk", "margin", "losing_since") == [
        (1, -0.5, at("2024-02-03")),
        (2, -1.0, None),
    ]


def test_quote_adoption_window_spans_fourteen_days_from_quote_time_inclusive(run):
    timestamps = [
        "2024-02-14 23:59:59",
        "2024-02-29",
        "2024-02-15",
        "2024-02-15",
        "2024-02-29 00:00:01",
    ]
    changes = [
        make_change(n, ts, 1, n, upc="007", cost=2.0) for n, ts in enumerate(timestamps)
    ]
    quoted_costs = [("7", 2.0), ("7", 2.01), ("0", 2.0), ("7", 0.0)]
    quotes = [
        make_quote(n, upc, "2024-02-15", new_cost=cost)
        for n, (upc, cost) in enumerate(quoted_costs)
    ]
    adoption_df = run(
        "stream_quote_adoption", vendor_quotes=quotes, inventory_changes=changes
    )
    assert values(adoption_df, "line_id", "n_stores", "first_change_id") == [
        (0, 3, 2),
        (1, 0, None),
    ]
