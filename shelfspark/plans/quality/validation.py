"""Source validation to run before the monthly job, to catch rows that would distort its results."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from shelfspark.functions.dates import day_of
from shelfspark.functions.money import margin
from shelfspark.functions.text import is_blank, true_condition_names
from shelfspark.operators.joins import flag_keys_in, lookup
from shelfspark.sources.schemas import FAMILY_KEY, ITEM_KEY, LISTING_KEY
from shelfspark.sources.snapshots import read_month, write_snapshot
from shelfspark.sources.storage import staged
from shelfspark.sources.tables import Tables


class _Rules(NamedTuple):
    """A table's rows with validation helper columns, and the failure condition for each rule."""

    rows: DataFrame
    broken_if: dict[str, Column]


def validate_sources(tables: Tables, as_of: date, quarantine_dir: str) -> DataFrame:
    """Validate the source schemas, quarantine invalid rows and return failure counts per rule.

    An invalid row is written once per failed ``rule`` to the ``as_of`` month's partition under
    ``<quarantine_dir>/<table>``. The source tables are not modified.
    """
    tables.check(
        "inventory",
        "tax_links",
        "family_lines",
        "stores",
        "tax_labels",
        "vendor_quotes",
    )
    spark, inventory = tables.spark, tables.inventory

    def validate_table(name: str, rules: _Rules) -> DataFrame:
        source = getattr(tables, name)
        path = f"{quarantine_dir}/{name}"
        failed_rule = explode(true_condition_names(rules.broken_if)).alias("rule")
        write_snapshot(rules.rows.select(failed_rule, *source.columns), path, as_of)
        return _count_failures_by_rule(
            name, source, read_month(spark, path, as_of), list(rules.broken_if)
        )

    # Find duplicate and orphan keys first, using only the key columns. If there are few of them,
    # the wide inventory rows don't need to be shuffled.
    duplicates = inventory.groupBy(*LISTING_KEY).count().filter(col("count") > 1)
    referenced_families = inventory.select(*FAMILY_KEY).dropna().distinct()
    orphans = referenced_families.join(
        tables.family_lines, list(FAMILY_KEY), "left_anti"
    )
    with staged(spark, duplicates) as duplicate_keys, staged(
        spark, orphans
    ) as orphan_keys:
        rules = _inventory_rules(tables, duplicate_keys, orphan_keys, as_of)
        counts = validate_table("inventory", rules)
    counts = counts.union(validate_table("tax_links", _tax_link_rules(tables)))
    return counts.union(validate_table("vendor_quotes", _quote_rules(tables)))


def _inventory_rules(
    tables: Tables, duplicate_keys: DataFrame, orphan_keys: DataFrame, as_of: date
) -> _Rules:
    flagged = (
        tables.inventory.transform(
            flag_keys_in, duplicate_keys, LISTING_KEY, "repeated"
        )
        .transform(flag_keys_in, tables.stores, ["store_id"], "known_store")
        .transform(flag_keys_in, orphan_keys, FAMILY_KEY, "dangling")
    )
    has_partial_family_key = col("family_pk").isNull() != col("family_cpk").isNull()
    failure_conditions = {
        "repeated_listing": col("repeated"),
        "blank_upc": is_blank("upc"),
        "unknown_store": ~col("known_store"),
        "unknown_family": has_partial_family_key | col("dangling"),
        "no_margin": margin("cost", "retail").isNull(),
        "future_sale": day_of("last_sold_at") > lit(as_of),
    }
    return _Rules(flagged, failure_conditions)


def _tax_link_rules(tables: Tables) -> _Rules:
    item_stores = tables.inventory.groupBy(*ITEM_KEY).agg(
        collect_set("store_id").alias("stocked_in")
    )
    flagged = flag_keys_in(
        tables.tax_links, tables.tax_labels, ["store_id", "tax_code"], "named"
    )
    failure_conditions = {
        "orphan_link": col("stocked_in").isNull(),
        "unstocked_link": ~array_contains("stocked_in", col("store_id")),
        "unlabelled_code": ~col("named"),
    }
    return _Rules(lookup(flagged, item_stores, ITEM_KEY), failure_conditions)


def _quote_rules(tables: Tables) -> _Rules:
    failure_conditions = {
        "quote_without_upc": is_blank("upc"),
        "quote_without_cost": col("new_cost").isNull() | (col("new_cost") <= 0),
    }
    return _Rules(tables.vendor_quotes, failure_conditions)


def _count_failures_by_rule(
    table: str, source: DataFrame, failures: DataFrame, rule_names: list[str]
) -> DataFrame:
    """Return source row and failure counts per rule, including rules with no failures.

    Source rows are unioned in with a null ``rule``, so one aggregation computes both counts.
    """
    rule = col("rule")
    combined = failures.select(rule).union(source.select(lit(None).cast("string")))
    rule_counts = [
        struct(
            lit(name).alias("rule"),
            lit(table).alias("source_table"),
            count_if(rule.isNull()).alias("n_rows"),
            count_if(rule == name).alias("n_failed"),
        )
        for name in rule_names
    ]
    return combined.agg(array(*rule_counts).alias("tallies")).select(inline("tallies"))
