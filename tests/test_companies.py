import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfspark.plans.matching import queries
from shelfspark.statements import render_statement
from tests.support.comparison import assert_same_rows, run_duckdb_query
from tests.support.rows import make_listing, make_quote, values, write_tables

# Synthetic company names and misspellings, each mapped to the item IDs it supplies.
SUPPLIER_ITEM_RANGES = {
    "Élan Foods, Inc.": range(1, 41),
    "ELAN FOODS ": range(1, 4),
    "Elan Fods": range(1, 7),
    "Elan Fds": range(1, 2),
    "Elna Foods Co": range(5, 6),
    "Élan": range(8, 10),
    "Elas Foods": range(100, 108),
    "Depot 12": range(200, 230),
    "Depot 13": range(200, 202),
    "North Dairy": range(300, 320),
    "North Bakery": range(400, 420),
    "North": range(300, 301),
    "???": range(500, 501),
}
EXPECTED = {
    "Élan Foods, Inc.": ("Élan Foods, Inc.", "same"),
    "ELAN FOODS ": ("Élan Foods, Inc.", "restyled"),
    "Elan Fods": ("Élan Foods, Inc.", "misspelled"),
    "Elan Fds": ("Élan Foods, Inc.", "misspelled"),
    "Elna Foods Co": ("Élan Foods, Inc.", "misspelled"),
    "Élan": ("Élan Foods, Inc.", "shortened"),
    "Elas Foods": ("Elas Foods", "same"),
    "Depot 12": ("Depot 12", "same"),
    "Depot 13": ("Depot 13", "same"),
    "North Dairy": ("North Dairy", "same"),
    "north dairy & co": ("North Dairy", "restyled"),
    "North Bakery": ("North Bakery", "same"),
    "North": ("North Dairy", "shortened"),
    "???": ("???", "same"),
}


def write_supplier_tables(
    output_dir,
    transform_name=lambda name: name,
    ranges=SUPPLIER_ITEM_RANGES,
    **extra_tables,
) -> str:
    inventory = [
        make_listing(
            item,
            store_id,
            upc=str(item),
            supplier=transform_name(name),
            cost=1.0,
            retail=1.0 + item,
        )
        for store_id, (name, items) in enumerate(ranges.items())
        for item in items
    ]
    quotes = [
        make_quote(1, "300", vendor="north dairy & co"),
        make_quote(2, "1", vendor=" "),
    ]
    return write_tables(
        output_dir,
        inventory=[*inventory, make_listing(900)],
        vendor_quotes=quotes,
        **extra_tables,
    )


def test_merges_name_variants_but_not_similarly_named_companies(spark, tmp_path):
    resolved_df = queries.supplier_name_resolution(
        spark, write_supplier_tables(tmp_path)
    )
    expected = sorted((name, *resolution) for name, resolution in EXPECTED.items())
    assert values(resolved_df, "name", "company", "relation") == expected


@pytest.mark.parametrize("n_barcodes", [2, 3])
def test_resolves_ambiguous_names_by_barcode_overlap(spark, tmp_path, n_barcodes):
    cases = {
        "Ela Foods": (range(100, 100 + n_barcodes), "Elas Foods"),
        "North": (range(400, 400 + n_barcodes), "North Bakery"),
        "Depot": (range(600, 601), "Depot"),
        "Depot West": (range(700, 720), "Depot West"),
        "Kiwa": (range(800, 820), "Kiwa"),
        "Kiw": (range(800, 800 + n_barcodes), "Kiwa"),
        "Kiwi": (range(850, 851), "Kiwi"),
    }
    ranges = SUPPLIER_ITEM_RANGES | {name: items for name, (items, _) in cases.items()}
    resolved_df = queries.supplier_name_resolution(
        spark, write_supplier_tables(tmp_path, ranges=ranges)
    )
    actual = values(resolved_df.filter(col("name").isin(*cases)), "name", "company")
    assert dict(actual) == {name: company for name, (_, company) in cases.items()}


def test_resolves_company_per_invoice_from_its_barcodes(spark, tmp_path):
    invoices = [
        ("Ela Foods", (1, 2), "Élan Foods, Inc."),
        ("Ela Foods", (100, 999), "Elas Foods"),
        ("Ela Foods", (), "Élan Foods, Inc."),
        ("north", (300,), "North Dairy"),
        ("North Co.", (400,), "North Bakery"),
        ("Elap Foods", range(600, 606), "Elap Foods"),
        ("--", (1,), None),
        (None, (1,), None),
    ]
    lines = [
        {
            "invoice_id": invoice_id,
            "supplier": name,
            "upc": f"{item}",
            "units": -2,
            "cost": 1.5,
        }
        for invoice_id, (name, items, _) in enumerate(invoices)
        for item in items or [0]
    ]
    data_dir = write_supplier_tables(tmp_path, invoice_lines=lines)
    assert values(
        queries.invoice_companies(spark, data_dir), "invoice_id", "company", "amount"
    ) == [
        (invoice_id, company, -3.0 * max(len(items), 1))
        for invoice_id, (_, items, company) in enumerate(invoices)
    ]


def test_company_scorecard_matches_supplier_scorecard_with_canonical_names(
    spark, tmp_path
):
    raw_dir = write_supplier_tables(tmp_path / "typed")
    corrected_dir = write_supplier_tables(
        tmp_path / "corrected", lambda name: EXPECTED[name][0]
    )
    expected = run_duckdb_query(render_statement("supplier_scorecard"), corrected_dir)
    assert_same_rows(queries.company_scorecard(spark, raw_dir), expected)


def test_deduplicates_sample_names_without_over_merging(spark, sample_dir):
    resolved_df = queries.supplier_name_resolution(spark, sample_dir)
    usage_count = col("n_inventory_rows") + col("n_quote_lines")
    fuzzy_count = F.sum(
        when(col("relation").isin("misspelled", "shortened"), usage_count).otherwise(0)
    )
    fuzzy_shares = values(
        resolved_df.groupBy("company").agg(
            (fuzzy_count / F.sum(usage_count)).alias("share")
        ),
        "share",
    )
    assert len(fuzzy_shares) < resolved_df.count() / 3
    assert max(fuzzy_shares) < (0.1,)
