"""Fallback matching for quote lines that fail the audit's barcode lookup."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    get,
    left,
    length,
    lit,
    posexplode,
    when,
)

from shelfspark.functions.barcodes import (
    normalize_numeric_code,
    order_code_key,
    append_check_digit,
)
from shelfspark.functions.text import normalize_text, words
from shelfspark.operators.audit import with_lookup_key
from shelfspark.operators.catalog import REPORT_ORDER
from shelfspark.operators.groups import first_per_group
from shelfspark.operators.joins import lookup, without_keys_in
from shelfspark.operators.listings import get_last_sale_dates, last_sold_item_key
from shelfspark.operators.similarity import find_best_matches
from shelfspark.plans.report.items import build_barcode_rows
from shelfspark.sources.schemas import ITEM_KEY
from shelfspark.sources.storage import checkpoint


def find_unmatched_lines(quotes: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return lines an audit would not match. Relies on every inventory code being in the report."""
    known_keys = with_lookup_key(inventory.select("upc").distinct())
    return without_keys_in(with_lookup_key(quotes), known_keys, ["lookup_key"])


def repair_barcodes(quotes: DataFrame, inventory: DataFrame) -> DataFrame:
    """Look up the report row for each unmatched line after applying a barcode ``repair``.

    The first repair that matches is used: 'separators' ignores hyphens and whitespace on both
    sides of the join, 'missing_check_digit' appends the check digit, and 'wrong_check_digit'
    recomputes it. Lines that still don't match get nulls.
    """
    digits = col("digits")
    repairs = {
        "separators": digits,
        "missing_check_digit": append_check_digit(digits),
        "wrong_check_digit": append_check_digit(left(digits, length(digits) - 1)),
    }
    barcode_rows = build_barcode_rows(inventory, ("upc", "name", "sub_dept"))
    known_codes = first_per_group(
        barcode_rows.withColumn("code", normalize_numeric_code("upc")),
        ["code"],
        REPORT_ORDER,
    )
    candidates = (
        find_unmatched_lines(quotes, inventory)
        .withColumn("digits", normalize_numeric_code("upc"))
        .select(
            "line_id",
            "upc",
            posexplode(array(*repairs.values())).alias("index", "code"),
        )
    )
    joined = lookup(candidates, known_codes.select("code", "upc_raw", "name"), ["code"])
    is_matched = col("upc_raw").isNotNull()
    repair = when(is_matched, get(lit(list(repairs)), "index"))
    first_matches = first_per_group(joined, ["line_id"], [is_matched.desc(), "index"])
    return first_matches.select(
        "line_id", "upc", repair.alias("repair"), "upc_raw", "name"
    )


def match_order_codes(quotes: DataFrame, inventory: DataFrame) -> DataFrame:
    """Look up inventory items for each unmatched line by vendor and order code.

    Returns the match count as ``n_candidates``, and the key of the most recently sold match.
    """
    join_key = ["supplier", "supplier_code"]

    def with_join_key(df: DataFrame, supplier_col: str, code_col: str) -> DataFrame:
        return df.withColumns(
            {
                "supplier": normalize_text(supplier_col),
                "supplier_code": order_code_key(code_col),
            }
        )

    keyed_inventory = with_join_key(inventory, "supplier", "supplier_code")
    candidates = (
        get_last_sale_dates(keyed_inventory, [*join_key, *ITEM_KEY])
        .groupBy(*join_key)
        .agg(count("*").alias("n_candidates"), last_sold_item_key().alias("item"))
    )
    lines = with_join_key(
        find_unmatched_lines(quotes, inventory), "vendor", "new_supplier_code"
    )
    joined = lookup(lines, candidates, join_key).select(
        "line_id", "n_candidates", "item.*"
    )
    return joined.fillna(0, ["n_candidates"])


def match_descriptions(
    quotes: DataFrame, inventory: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Find the report row whose brand and name best match each unmatched line's description.

    ``upc_raw`` and ``similarity`` are null if no row's token similarity reaches ``threshold``.
    """
    lines = checkpoint(
        find_unmatched_lines(quotes, inventory).select(
            col("line_id").alias("id"), words("description").alias("words")
        )
    )
    catalogue = build_barcode_rows(inventory, ("upc", "brand", "name")).select(
        col("upc_raw").alias("id"),
        words(concat_ws(" ", "brand", "name")).alias("words"),
    )
    joined = lines.join(find_best_matches(lines, catalogue, threshold), "id", "left")
    return joined.select("id", "other", "similarity").toDF(
        "line_id", "upc_raw", "similarity"
    )
