"""Tests for parsing price sheets and merging quotes into the price table."""

from pyspark.sql.functions import col, spark_partition_id

from shelfspark.plans.audit.price_table import PriceTable
from shelfspark.plans.audit.sheets import PriceSheetLoader, parse_sheets
from shelfspark.sources.schemas import INVENTORY, PRICE_SHEETS, VENDOR_QUOTES
from tests.support.comparison import assert_same_rows
from tests.support.faults import stopped_at_marker
from tests.support.rows import make_df, make_listing, make_quote, values


def test_lines_are_parsed_or_rejected_with_first_error(spark):
    def make_line(upc="07", pack="", cost=""):
        return "\t".join([upc, '"Tea', "", pack, cost] + [""] * 7)

    # The malformed lines in this sheet are synthetic.
    invalid_lines = [
        "see you Monday",
        make_line(" ", pack="12pk"),
        make_line(cost="3,49"),
        make_line(" "),
    ]
    body = "\r\n".join(
        [
            "Vendor:\t Elm ",
            "header",
            make_line(pack=" 6 ", cost="$-1.50"),
            " \t",
            *invalid_lines,
        ]
    )
    parsed_df = parse_sheets(
        make_df(spark, PRICE_SHEETS, [{"sheet_id": 1, "body": body}])
    )
    columns = (
        "line_no",
        "vendor",
        "status",
        "description",
        "new_case_pack",
        "new_cost",
        "raw_line",
    )
    assert values(parsed_df, *columns) == [
        (3, "Elm", "ok", '"Tea', 6, -1.5, None),
        (5, "Elm", "bad_cell_count", None, None, None, invalid_lines[0]),
        (6, "Elm", "bad_number", None, None, None, invalid_lines[1]),
        (7, "Elm", "bad_number", None, None, None, invalid_lines[2]),
        (8, "Elm", "no_upc", None, None, None, invalid_lines[3]),
    ]


def test_large_sheet_is_distributed_across_partitions(spark, many_partitions):
    body = "Vendor:\tElm\nheader\n" + ("4011" + "\t" * 11 + "\n") * 100_000
    sheets = make_df(spark, PRICE_SHEETS, [{"sheet_id": 1, "body": body}]).checkpoint()
    partition_counts = (
        parse_sheets(sheets).groupBy(spark_partition_id(), "vendor", "status").count()
    )
    sizes = [
        row["count"]
        for row in partition_counts.collect()
        if (row.vendor, row.status) == ("Elm", "ok")
    ]
    assert sum(sizes) == 100_000
    assert max(sizes) < 20_000


def test_retry_completes_interrupted_load_without_duplicates(spark, odd, tmp_path):
    loader = PriceSheetLoader(spark, str(tmp_path))
    loader.load(odd.price_sheets.filter(col("sheet_id") < 15))
    with stopped_at_marker(2):
        loader.load(odd.price_sheets)
    loader.load(odd.price_sheets)
    assert_same_rows(loader.read(), parse_sheets(odd.price_sheets))


def test_price_table_applies_only_latest_quote_per_item(spark, tmp_path):
    inventory_rows = [
        make_listing(1, upc="1", cost=1.0, retail=2.0, supplier="Elm"),
        make_listing(2, store_id=9, upc="2", cost=8.0),
        make_listing(3, upc="000", cost=3.0),
    ]
    quote_rows = [
        make_quote(1, "01", "2024-02-02", new_cost=1.5, new_supplier=""),
        make_quote(2, "1", "2024-02-01", new_retail=9.0),
        make_quote(3, "2", new_retail=4.0),
        make_quote(4, "0", new_cost=7.0),
        make_quote(5, "5", new_cost=5.0),
    ]
    inventory = make_df(spark, INVENTORY, inventory_rows)
    quotes = make_df(spark, VENDOR_QUOTES, quote_rows)
    table = PriceTable(spark, str(tmp_path))

    def read_prices():
        return values(table.read(), "item_pk", "cost", "retail", "supplier", "line_id")

    table.start(inventory)
    with stopped_at_marker(1):
        table.apply(quotes, inventory)
    assert read_prices() == [(1, 1.0, 2.0, "Elm", None), (3, 3.0, None, None, None)]

    for batch in (quotes, quotes, quotes.filter(col("line_id") == 2)):
        table.apply(batch, inventory)
        assert read_prices() == [
            (1, 1.5, 2.0, "", 1),
            (2, None, 4.0, None, 3),
            (3, 3.0, None, None, None),
        ]
    review_rows = values(table.review.read(), "line_id", "reason")
    assert review_rows == [(4, "placeholder"), (5, "unmatched")]

    table.apply(
        quotes, make_df(spark, INVENTORY, [*inventory_rows, make_listing(5, upc="5")])
    )
    assert values(table.review.read(), "line_id") == [(4,)]
