"""Tests for the item report and price audit on a small dataset with hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import col, rand

from shelfspark.operators import filters
from shelfspark.operators.catalog import attach_stores
from shelfspark.operators.tax import attach_tax_pair
from shelfspark.plans.audit.lines import build_price_audit
from shelfspark.plans.report import items
from shelfspark.plans.report.monthly import build_report_from_tables
from shelfspark.settings import AB, REPORTED_STORES, SNAPSHOT_DATE, VIC, Store
from shelfspark.sources.schemas import INVENTORY, TAX_LINKS
from shelfspark.sources.tables import Tables
from tests.support.comparison import assert_same_rows
from tests.support.rows import at, make_df, make_listing, values, write_tables

OATS = dict(upc="012345678905", name="Oats", sub_dept="20", family_pk=1, family_cpk=0)
BANANAS = dict(
    item_cpk=1, upc="4011", name="Bananas", sub_dept="100", family_pk=1, family_cpk=1
)
TEA = dict(upc="PLU-7", sub_dept="20")


def make_stocked_listing(
    item_pk, store_id, last_sold_at, cost, retail, **description
) -> dict:
    store_fields = dict(
        last_sold_at=last_sold_at and at(last_sold_at), cost=cost, retail=retail
    )
    return make_listing(item_pk, store_id, **store_fields, **description)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("by-hand"),
        inventory=[
            make_stocked_listing(1, 12, "2022-01-10 09:00", 3.0, 4.0, **OATS),
            make_stocked_listing(1, 9, "2022-06-01 09:00", 3.0, 5.0, **OATS),
            make_stocked_listing(1, 6, None, 3.0, 6.0, **OATS),
            make_stocked_listing(1, 3, "2024-03-01 18:00", 1.0, 9.0, **OATS),
            make_stocked_listing(1, 12, "2023-03-15 23:59", 1.0, 2.0, **BANANAS),
            make_stocked_listing(
                2,
                12,
                "2023-03-16",
                5.0,
                4.0,
                upc="04011",
                name="Plantain",
                sub_dept="30",
            ),
            make_stocked_listing(3, 12, None, 1.0, 2.0, name="Old tea", **TEA),
            make_stocked_listing(
                4, 12, "2024-02-02 08:00", 2.0, 0.0, name="New tea", **TEA
            ),
            make_stocked_listing(
                5, 12, "2024-02-02 20:00", 2.0, 8.0, name="Late tea", **TEA
            ),
            make_stocked_listing(6, 9, None, None, 1.0, name="Bag"),
            make_stocked_listing(
                7, 9, None, 1.0, 2.0, upc="", name="Box", sub_dept="5"
            ),
        ],
        tax_links=[
            *((1, 0, 12, 2), (1, 0, 9, 7), (1, 0, 9, 2), (1, 0, 6, 5)),
            *((1, 1, 9, 7), (2, 0, 12, 2), (2, 0, 12, 5)),
        ],
        tax_labels=[(12, 2, "GST"), (9, 2, "GST"), (9, 7, "PST"), (6, 5, "HST")],
        family_lines=[(1, 0, "Cereal")],
    )
    tables = Tables(spark, data_dir)
    as_of = date(2024, 3, 15)
    return items.build_item_report(
        tables.inventory,
        tables.tax_links,
        tables.family_lines,
        tables.tax_labels,
        as_of,
    )


@pytest.fixture(scope="module")
def quotes(spark):
    return make_df(
        spark,
        "line_id bigint, upc string, new_cost double, new_retail double",
        [
            (1, "12345678905", 3.5, None),
            (2, "004011", 1.0, 2.5),
            (3, "plu-7", None, 4.0),
            (4, "999", 1.0, 2.0),
            (5, "", None, None),
        ],
    )


def test_report_lists_most_recently_sold_item_per_upc_in_published_order(report):
    columns = (
        "upc_raw",
        "upc",
        "name",
        "sub_dept",
        "family_line",
        "last_sold",
        "zero_mover",
    )
    assert [tuple(row[name] for name in columns) for row in report.collect()] == [
        ("", "", "Bag", "", "", None, "Yes"),
        ("4011", "4011", "Bananas", "100", "", date(2023, 3, 15), "Yes"),
        ("012345678905", "12345678905", "Oats", "20", "Cereal", date(2024, 3, 1), "No"),
        ("PLU-7", "PLU-7", "New tea", "20", "", date(2024, 2, 2), "No"),
        ("04011", "4011", "Plantain", "30", "", date(2023, 3, 16), "No"),
    ]


def test_margins_and_taxes_per_store(report):
    columns = [
        store.column(name) for name in ("margin", "tax") for store in REPORTED_STORES
    ]
    assert values(report, "name", *columns) == [
        ("Bag", None, None, None, "", "", ""),
        ("Bananas", 0.5, None, None, "", "PST", ""),
        ("New tea", None, None, None, "", "", ""),
        ("Oats", 0.25, 0.4, 0.5, "GST", "GST+PST", "HST"),
        ("Plantain", -0.25, None, None, "GST+5", "", ""),
    ]


def test_audit_handles_quotes_without_optional_columns(quotes, report):
    audit = build_price_audit(quotes, report)
    columns = ("matched", "name", "new_retail", "curr_margin", "new_margin")
    assert len(audit.columns) == 36
    assert values(audit, "line_id", *columns, "cost_changed", "retail_changed") == [
        (1, True, "Oats", 4.0, 0.25, 0.125, True, False),
        (2, True, "Bananas", 2.5, 0.5, 0.6, False, True),
        (3, True, "New tea", 4.0, None, None, False, True),
        (4, False, None, 2.0, None, 0.5, False, False),
        (5, False, None, None, None, None, False, False),
    ]


def test_any_reported_store_can_be_audited(quotes, report):
    oats = build_price_audit(quotes, report, VIC).filter(col("line_id") == 1)
    assert values(oats, "curr_retail", "curr_tax") == [(5.0, "GST+PST")]
    with pytest.raises(ValueError, match="store 3"):
        build_price_audit(quotes, report, Store(3, "other"))


def test_named_filters_select_matching_rows(report):
    named_filters = {
        "list": [filters.OneOf("name", ["OATS", "bag", " Bananas"])],
        "numbers": [filters.OneOf("ab_retail", [2.0])],
        "open range": [filters.Between("ab_margin", high=0.25)],
        "no wildcards": [filters.Contains("name", "%")],
        "both": [filters.Contains("name", "A"), filters.Blank("ab_margin")],
        "empty list": [filters.OneOf("name", [])],
    }
    assert values(
        filters.apply_named_filters(report, named_filters), "filter_name", "name"
    ) == [
        ("both", "Bag"),
        ("both", "New tea"),
        ("list", "Bag"),
        ("list", "Oats"),
        ("numbers", "Bananas"),
        ("open range", "Oats"),
        ("open range", "Plantain"),
    ]


def test_listings_are_deduplicated_without_mixing_fields(spark):
    rows = [
        make_listing(1, cost=1.0, retail=9.0),
        make_listing(1, cost=2.0, retail=3.0),
        make_listing(1),
    ]
    inventory = make_df(spark, INVENTORY, rows)
    joined_df = attach_stores(
        inventory.select("item_pk", "item_cpk").distinct(), inventory, [AB]
    )
    assert values(joined_df, "ab_cost", "ab_retail") == [(2.0, 3.0)]


def test_other_tax_code_appears_in_both_gst_and_pst_columns(spark):
    tax_links = make_df(spark, TAX_LINKS, [(1, 0, 9, 2), (1, 0, 9, 5)])
    joined_df = attach_tax_pair(
        tax_links.select("item_pk", "item_cpk").distinct(), tax_links, VIC, 2, 7
    )
    assert values(joined_df, "vic_gst_code", "vic_pst_code") == [(2, 5), (5, 5)]


def test_report_is_unaffected_by_input_order_or_extra_store(odd, many_partitions):
    shuffled_df = odd.inventory.repartition(5, rand(1)).sortWithinPartitions(rand(2))
    stores = (Store(1, "extra"), *REPORTED_STORES)
    extended_report = items.build_item_report(
        shuffled_df,
        odd.tax_links,
        odd.family_lines,
        odd.tax_labels,
        SNAPSHOT_DATE,
        stores,
    ).toArrow()
    baseline_report = build_report_from_tables(odd, SNAPSHOT_DATE)
    assert_same_rows(extended_report.select(baseline_report.columns), baseline_report)
    sort_keys = [
        (row["sub_dept"], row["upc_raw"]) for row in extended_report.to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)
