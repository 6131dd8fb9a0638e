"""Cost and retail price history, and point-in-time quote audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from shelfspark.functions.money import margin
from shelfspark.operators import ordering
from shelfspark.operators.audit import match_quotes
from shelfspark.operators.catalog import filter_by_stores
from shelfspark.operators.changes import CHANGE_ORDER, snapshot_as_changes
from shelfspark.operators.groups import first_per_group
from shelfspark.operators.joins import with_keys_in, without_keys_in
from shelfspark.operators.listings import get_listings
from shelfspark.plans.audit.lines import build_report_for_audit
from shelfspark.plans.audit.offers import QUOTE_ORDER
from shelfspark.settings import HOME_STORE, Store
from shelfspark.sources.schemas import ITEM_KEY, LISTING_KEY

_PRICES = ("cost", "retail")


def build_price_history(inventory: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per item, store and period of constant cost and retail.

    ``valid_from`` is null for a period that began before the snapshot, and ``valid_to`` is null for
    a current one. A deletion closes a period, and a reinsertion opens one even at the same price.
    """
    null_timestamp = lit(None).cast("timestamp_ntz")
    unchanged = get_listings(
        without_keys_in(inventory, changes, LISTING_KEY), *_PRICES
    ).withColumns(
        {"version": lit(1), "valid_from": null_timestamp, "valid_to": null_timestamp}
    )
    periods = _build_changed_periods(inventory, changes).unionByName(unchanged)
    return periods.withColumn("margin", margin(*_PRICES))


def _build_changed_periods(inventory: DataFrame, changes: DataFrame) -> DataFrame:
    initial_states = snapshot_as_changes(
        get_listings(with_keys_in(inventory, changes, LISTING_KEY), *_PRICES)
    )
    deduped_changes = first_per_group(
        changes, [*LISTING_KEY, "changed_at"], [desc("change_id")]
    )
    states = initial_states.unionByName(deduped_changes.select(initial_states.columns))
    sorted_states = ordering.range_partition_and_sort(
        states, *LISTING_KEY, "changed_at"
    )

    state = struct("deleted", *_PRICES)
    is_active = ~col("deleted")
    transitions = ordering.apply_window_scans(
        sorted_states, LISTING_KEY, before=ordering.previous_non_null(state)
    ).filter(~state.eqNullSafe(col("before")))
    periods = ordering.apply_window_scans(
        transitions,
        LISTING_KEY,
        n_earlier=ordering.sum_preceding_rows(is_active.cast("int")),
        valid_to=ordering.next_non_null("changed_at"),
    )
    return periods.filter(is_active).select(
        *LISTING_KEY,
        (col("n_earlier") + 1).cast("int").alias("version"),
        col("changed_at").alias("valid_from"),
        "valid_to",
        *_PRICES,
    )


def audit_at_quote_time(
    quotes: DataFrame,
    inventory: DataFrame,
    changes: DataFrame,
    store: Store = HOME_STORE,
) -> DataFrame:
    """Compare each matched quote line with the cost and retail in effect at quote time.

    ``basis`` indicates whether those come from the 'snapshot' or a 'change', or the item had been
    'deleted'. A line is ``stale`` if they differ from the values in the monthly report.
    """
    report_prices = [col(store.column(name)).alias(f"curr_{name}") for name in _PRICES]
    lines = match_quotes(
        quotes.select(*QUOTE_ORDER, "upc", "new_cost", "new_retail"),
        build_report_for_audit(inventory, store),
        *ITEM_KEY,
        *report_prices,
    )
    matched = lines.filter("matched").drop("upc", "lookup_key", "matched")
    store_changes = filter_by_stores(changes, store.store_id).select(
        *ITEM_KEY, *CHANGE_ORDER, "deleted", *_PRICES
    )
    is_unchanged = col("event").isNull()
    is_deleted = col("event.deleted")

    def price_at_quote_time(name: str) -> Column:
        return when(is_unchanged, col(f"curr_{name}")).when(
            ~is_deleted, col(f"event.{name}")
        )

    cost = price_at_quote_time("cost")
    retail = price_at_quote_time("retail")
    matches_report = cost.eqNullSafe(col("curr_cost")) & retail.eqNullSafe(
        col("curr_retail")
    )
    return ordering.as_of_join(
        matched, store_changes, ITEM_KEY, QUOTE_ORDER, CHANGE_ORDER
    ).select(
        "line_id",
        *ITEM_KEY,
        when(is_unchanged, "snapshot")
        .when(is_deleted, "deleted")
        .otherwise("change")
        .alias("basis"),
        cost.alias("cost_then"),
        retail.alias("retail_then"),
        margin(cost, retail).alias("margin_then"),
        margin("new_cost", coalesce("new_retail", retail)).alias("new_margin"),
        (~matches_report).alias("stale"),
    )
