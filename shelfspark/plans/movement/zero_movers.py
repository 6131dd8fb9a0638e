"""Summaries of zero movers (items with no recent sales) by department, store and family line."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from shelfspark.functions.dates import sold_recently
from shelfspark.functions.text import empty_if_null
from shelfspark.operators.groups import aggregate_levels
from shelfspark.operators.joins import lookup
from shelfspark.operators.listings import get_last_sale_dates, get_listings
from shelfspark.sources.schemas import FAMILY_KEY, ITEM_KEY

ROLLUP_LEVELS = {
    "sub_dept": ("department", "sub_dept"),
    "department": ("department",),
    "total": (),
}
AGING_MONTHS = (3, 6, 12, 24)


def zero_mover_rollup(report: DataFrame) -> DataFrame:
    """Count zero movers and ``discontinued`` mismatches by sub-department, department and chain."""
    is_zero_mover = col("zero_mover") == "Yes"
    is_discontinued = col("discontinued").eqNullSafe(True)
    return aggregate_levels(
        report,
        ROLLUP_LEVELS,
        count("*").alias("n_rows"),
        count_if(is_zero_mover).alias("n_zero_movers"),
        count_if(col("last_sold").isNull()).alias("n_never_sold"),
        count_if(is_zero_mover & ~is_discontinued).alias("n_to_discontinue"),
        count_if(~is_zero_mover & is_discontinued).alias("n_discontinued_selling"),
        (count_if(is_zero_mover) / count("*")).alias("zero_mover_share"),
    )


def last_sold_aging(
    inventory: DataFrame, as_of: date, aging_months: Sequence[int] = AGING_MONTHS
) -> DataFrame:
    """Count listings unsold for each period in ``aging_months``, by store and department."""
    unsold_counts = [
        count_if(~sold_recently("last_sold_at", as_of, months)).alias(
            f"unsold_{months}m"
        )
        for months in aging_months
    ]
    return (
        get_listings(inventory, "department", "last_sold_at")
        .groupBy("store_id", empty_if_null("department").alias("department"))
        .agg(
            count("*").alias("n_listings"),
            count_if(col("last_sold_at").isNull()).alias("n_never_sold"),
            *unsold_counts,
        )
    )


def family_line_movement(
    inventory: DataFrame, family_lines: DataFrame, as_of: date
) -> DataFrame:
    """Assign each family line a ``status``: 'active', 'mixed', 'dead' or 'empty' (no items)."""
    family_items = inventory.select(*FAMILY_KEY, *ITEM_KEY).dropna().distinct()
    movement = (
        lookup(family_items, get_last_sale_dates(inventory), ITEM_KEY)
        .groupBy(*FAMILY_KEY)
        .agg(
            count("*").alias("n_items"),
            count_if(~sold_recently("last_sold", as_of)).alias("n_zero_movers"),
            F.max("last_sold").alias("last_sold"),
        )
    )
    status = (
        when(col("n_items") == 0, "empty")
        .when(col("n_zero_movers") == col("n_items"), "dead")
        .when(col("n_zero_movers") == 0, "active")
        .otherwise("mixed")
    )
    families = family_lines.join(movement, list(FAMILY_KEY), "left")
    return families.fillna(0, ["n_items", "n_zero_movers"]).withColumn("status", status)
