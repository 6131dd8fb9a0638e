from pyspark.sql.functions import col

from shelfspark.plans.matching.queries import (
    quote_barcode_repair,
    quote_description_match,
)
from tests.support.rows import make_listing, make_quote, values, write_tables


def test_uses_first_successful_repair(spark, tmp_path):
    # The malformed barcodes are synthetic test data.
    quoted_upcs = [
        "36000291452",
        "0-36000-29145-2",
        "03600029145",
        "036000291459",
        "4011",
        "401",
        "0-0",
    ]
    data_dir = write_tables(
        tmp_path,
        inventory=[
            make_listing(1, upc="036000291452"),
            make_listing(2, upc="４０１１\t"),
            make_listing(3, upc="0"),
        ],
        vendor_quotes=[
            make_quote(line_id, upc) for line_id, upc in enumerate([*quoted_upcs, None])
        ],
    )
    assert values(
        quote_barcode_repair(spark, data_dir), "line_id", "repair", "upc_raw"
    ) == [
        (1, "separators", "036000291452"),
        (2, "missing_check_digit", "036000291452"),
        (3, "wrong_check_digit", "036000291452"),
        (4, "separators", "４０１１\t"),
        (5, None, None),
        (6, None, None),
        (7, None, None),
    ]


def test_repairs_agree_with_exact_description_matches(spark, sample_dir):
    exact_matches_df = quote_description_match(spark, sample_dir).filter(
        col("similarity") == 1
    )
    upc_by_line_id = dict(values(exact_matches_df, "line_id", "upc_raw"))
    repaired_rows = values(
        quote_barcode_repair(spark, sample_dir).dropna(), "line_id", "upc_raw"
    )
    match_flags = [
        upc == upc_by_line_id[line_id]
        for line_id, upc in repaired_rows
        if line_id in upc_by_line_id
    ]
    assert len(match_flags) >= 20
    assert sum(match_flags) >= 0.9 * len(match_flags)
