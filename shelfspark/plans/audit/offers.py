"""Compare quotes across vendors and over time, and find items missing from price lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, struct, when

from shelfspark.functions.barcodes import product_key
from shelfspark.functions.dates import day_of
from shelfspark.functions.money import relative_change
from shelfspark.functions.text import normalize_text
from shelfspark.operators.audit import first_per_lookup_key
from shelfspark.operators.groups import first_per_group, top_per_group
from shelfspark.operators.joins import flag_keys_in, with_keys_in, without_keys_in
from shelfspark.operators.ordering import (
    previous_non_null,
    apply_window_scans,
    range_partition_and_sort,
)
from shelfspark.settings import HOME_STORE, Store

QUOTE_ORDER = ("quoted_at", "line_id")

_OFFER_KEY = ("lookup_key", "vendor")


def latest_first() -> list[Column]:
    """Return a descending sort order by quote time, with entry order only as a tiebreaker."""
    return [desc(name) for name in QUOTE_ORDER]


def filter_priced_lines(quotes: DataFrame) -> DataFrame:
    """Keep quote lines with a valid product key and a positive cost."""
    keyed_quotes = quotes.select(
        "line_id",
        "vendor",
        product_key("upc").alias("lookup_key"),
        "quoted_at",
        "new_cost",
    )
    return keyed_quotes.filter((col("new_cost") > 0) & col("lookup_key").isNotNull())


def _filter_offers(quotes: DataFrame) -> DataFrame:
    return filter_priced_lines(quotes).filter(col("vendor").isNotNull())


def find_best_quotes(
    quotes: DataFrame, report: DataFrame, store: Store = HOME_STORE
) -> DataFrame:
    """Find the cheapest of the vendors' latest offers per barcode and compute the saving."""
    latest_offers = first_per_group(_filter_offers(quotes), _OFFER_KEY, latest_first())
    cheapest_offers = top_per_group(
        latest_offers, ["lookup_key"], ["new_cost", "line_id"], 2, "place"
    )

    def value_at_rank(rank: int, name: str) -> Column:
        return F.max(when(col("place") == rank, col(name)))

    best_offers = cheapest_offers.groupBy("lookup_key").agg(
        value_at_rank(1, "line_id").alias("line_id"),
        value_at_rank(1, "vendor").alias("vendor"),
        value_at_rank(1, "new_cost").alias("best_cost"),
        value_at_rank(2, "new_cost").alias("runner_up_cost"),
    )
    current_costs = first_per_lookup_key(report).select(
        "lookup_key", col(store.column("cost")).alias("curr_cost")
    )
    return (
        latest_offers.groupBy("lookup_key")
        .agg(count("new_cost").alias("n_vendors"))
        .join(best_offers, "lookup_key")
        .join(current_costs, "lookup_key", "left")
        .withColumn("saving", col("curr_cost") - col("best_cost"))
    )


def build_cost_history(quotes: DataFrame) -> DataFrame:
    """Return lines whose cost differs from the same vendor's previous quote for the barcode."""
    sorted_offers = range_partition_and_sort(
        _filter_offers(quotes), *_OFFER_KEY, *QUOTE_ORDER
    )
    with_previous = apply_window_scans(
        sorted_offers,
        _OFFER_KEY,
        before=previous_non_null(struct(*QUOTE_ORDER, "new_cost")),
    )
    return with_previous.filter(col("new_cost") != col("before.new_cost")).select(
        "line_id",
        "vendor",
        "lookup_key",
        "quoted_at",
        "new_cost",
        col("before.line_id").alias("previous_line_id"),
        col("before.new_cost").alias("previous_cost"),
        relative_change("before.new_cost", "new_cost").alias("cost_change"),
        datediff(day_of("quoted_at"), day_of("before.quoted_at")).alias("days_between"),
    )


def find_price_list_omissions(
    quotes: DataFrame, report: DataFrame, store: Store = HOME_STORE
) -> DataFrame:
    """Find active items whose supplier sent price lists but omitted them from every list."""
    quoted_keys = quotes.select(
        product_key("upc").alias("lookup_key"), normalize_text("vendor").alias("vendor")
    )
    active_items = (
        report.filter(
            (col("zero_mover") == "No") & ~col("discontinued").eqNullSafe(True)
        )
        .withColumns(
            {
                "lookup_key": product_key("upc"),
                "vendor": normalize_text(store.column("supplier")),
            }
        )
        .filter(col("lookup_key").isNotNull())
    )
    omitted_items = without_keys_in(
        with_keys_in(active_items, quoted_keys, ["vendor"]), quoted_keys, _OFFER_KEY
    )
    return flag_keys_in(
        omitted_items, quoted_keys, ["lookup_key"], "quoted_elsewhere"
    ).select(
        "upc_raw",
        "name",
        store.column("supplier"),
        store.column("supplier_code"),
        "last_sold",
        "quoted_elsewhere",
    )
