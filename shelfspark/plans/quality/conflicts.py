"""Find conflicting inventory attributes. Strings are compared exactly, with null treated as ''."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, struct

from shelfspark.functions.text import format_id_list, empty_if_null
from shelfspark.operators.joins import lookup, with_keys_in
from shelfspark.sources.schemas import ITEM_KEY, LISTING_KEY

CHECKED_ATTRIBUTES = ("upc", "brand", "name", "size", "department", "sub_dept")


def _most_frequent(value_column: str, count_column: str) -> Column:
    """Aggregate to the value with the highest count, breaking ties by the lowest value."""
    return F.min(struct(-col(count_column), value_column))[value_column]


def find_attribute_conflicts(
    inventory: DataFrame, attributes: Sequence[str] = CHECKED_ATTRIBUTES
) -> DataFrame:
    """Return one row per item and attribute with conflicting values.

    Each row lists the stores that differ from the most frequent value.
    """
    df = inventory.select(*LISTING_KEY, *attributes).fillna("")
    # Most items are consistent across stores, so filter them out before unpivoting.
    variant_counts = df.drop("store_id").distinct().groupBy(*ITEM_KEY).count()
    inconsistent = with_keys_in(df, variant_counts.filter(col("count") > 1), ITEM_KEY)
    values = inconsistent.unpivot(
        list(LISTING_KEY), list(attributes), "attribute", "value"
    ).distinct()

    group_key = [*ITEM_KEY, "attribute"]
    conflicts = (
        values.groupBy(*group_key, "value")
        .agg(count("*").alias("n_stores"))
        .groupBy(*group_key)
        .agg(
            count("*").alias("n_values"),
            _most_frequent("value", "n_stores").alias("usual_value"),
        )
    )
    return (
        lookup(values, conflicts.filter(col("n_values") > 1), group_key, "inner")
        .filter(col("value") != col("usual_value"))
        .groupBy(*group_key, "n_values", "usual_value")
        .agg(format_id_list(collect_set("store_id")).alias("odd_stores"))
    )


def find_sub_dept_name_conflicts(inventory: DataFrame) -> DataFrame:
    """List each sub-department's conflicting names and flag the one used by the most items."""
    name_counts = (
        inventory.filter(col("sub_dept") != "")
        .groupBy("sub_dept", empty_if_null("sub_dept_name").alias("sub_dept_name"))
        .agg(count_distinct(*ITEM_KEY).alias("n_items"))
    )
    most_frequent_names = name_counts.groupBy("sub_dept").agg(
        count("*").alias("n_names"),
        _most_frequent("sub_dept_name", "n_items").alias("usual_name"),
    )
    conflicts = most_frequent_names.filter(col("n_names") > 1).drop("n_names")
    conflicting_names = lookup(name_counts, conflicts, ["sub_dept"], "inner")
    return conflicting_names.withColumn(
        "is_usual", col("sub_dept_name") == col("usual_name")
    )
