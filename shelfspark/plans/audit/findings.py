"""Audit analyses for buyers: vendor summaries, change lists, suggested prices and anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    try_divide,
    when,
)

from shelfspark.functions.money import (
    MONEY_PLACES,
    margin,
    margin_preserving_price,
    relative_change,
)
from shelfspark.functions.sizes import parse_size
from shelfspark.functions.text import true_condition_names, empty_if_null
from shelfspark.operators.audit import (
    AUDITED_ATTRIBUTES,
    NUMERIC_ATTRIBUTES,
    TEXT_ATTRIBUTES,
    any_change,
)
from shelfspark.operators.quantiles import exact_median
from shelfspark.sources.storage import checkpoint

# Conversions between ounces and grams are rounded, so ratios in this range count as the same size.
SAME_SIZE_RATIOS = (0.975, 1.025)


def summarize_by_vendor(audit: DataFrame) -> DataFrame:
    """Aggregate matched and changed line counts, cost changes and margins per vendor.

    Costs are compared only where both are positive. Margins are averaged over lines where both
    the current and new margin are non-null.
    """
    has_positive_costs = (col("curr_cost") > 0) & (col("new_cost") > 0)
    has_margins = col("curr_margin").isNotNull() & col("new_margin").isNotNull()
    lines = checkpoint(
        audit.select(
            empty_if_null("vendor").alias("vendor"),
            "matched",
            any_change().alias("changed"),
            when(has_positive_costs, relative_change("curr_cost", "new_cost")).alias(
                "cost_change"
            ),
            when(has_margins, col("curr_margin")).alias("curr_margin"),
            when(has_margins, col("new_margin")).alias("new_margin"),
        )
    )
    counts = {
        "n_lines": count("*"),
        "n_matched": count_if("matched"),
        "n_changed": count_if("changed"),
        "n_cost_up": count_if(col("cost_change") > 0),
        "n_cost_down": count_if(col("cost_change") < 0),
    }
    means = {
        "mean_curr_margin": avg("curr_margin"),
        "mean_new_margin": avg("new_margin"),
    }
    return (
        lines.groupBy("vendor")
        .agg(*(agg_expr.alias(name) for name, agg_expr in (counts | means).items()))
        .join(exact_median(lines, ["vendor"], "cost_change"), "vendor", "left")
        .select("vendor", *counts, "median_cost_change", *means)
    )


def build_change_list(audit_lines: DataFrame) -> DataFrame:
    """Unpivot the audit into one row per quote line and changed ``attribute``."""

    def attribute_value(prefix: str, attributes: tuple[str, ...]) -> Column:
        return coalesce(
            *(
                when(col("attribute") == name, col(f"{prefix}_{name}"))
                for name in attributes
            )
        )

    changed_attributes = true_condition_names(
        {name: col(f"{name}_changed") for name in AUDITED_ATTRIBUTES}
    )
    return audit_lines.withColumn("attribute", explode(changed_attributes)).select(
        "line_id",
        "attribute",
        "vendor",
        "upc_raw",
        attribute_value("curr", NUMERIC_ATTRIBUTES).alias("curr_number"),
        attribute_value("new", NUMERIC_ATTRIBUTES).alias("new_number"),
        attribute_value("curr", TEXT_ATTRIBUTES).alias("curr_text"),
        attribute_value("new", TEXT_ATTRIBUTES).alias("new_text"),
    )


def compute_margin_preserving_retail(audit: DataFrame) -> DataFrame:
    """Compute the lowest whole-cent retail that preserves the margin for each cost change."""
    money_columns = ("curr_cost", "curr_retail", "new_cost", "srp")
    curr_cost, curr_retail, new_cost, srp = map(col, money_columns)
    return (
        audit.select(
            "line_id",
            *(F.round(name, MONEY_PLACES).alias(name) for name in money_columns),
        )
        .filter(
            (curr_cost > 0)
            & (curr_retail > 0)
            & (new_cost > 0)
            & (new_cost != curr_cost)
        )
        .withColumn(
            "suggested_retail",
            margin_preserving_price(curr_cost, curr_retail, new_cost),
        )
        .withColumn("suggested_margin", margin(new_cost, "suggested_retail"))
        .withColumn("above_srp", col("suggested_retail") > srp)
    )


def find_case_cost_mismatches(audit: DataFrame) -> DataFrame:
    """Find lines where one cost appears to be per case and the other per unit.

    A line is flagged when its cost ratio is closer to the pack size than to 1 on a log scale.
    ``suspect`` indicates whether the case cost comes from the quote or the system.
    """
    pack, ratio = col("pack"), col("ratio")
    suspect = when(ratio * ratio > pack, "quote").when(
        ratio * ratio * pack < 1, "system"
    )

    def suspect_value(name: str) -> Column:
        is_quote_suspect = col("suspect") == "quote"
        return when(is_quote_suspect, col(f"new_{name}")).otherwise(col(f"curr_{name}"))

    unit_cost = suspect_value("cost") / pack
    return (
        audit.withColumn("pack", coalesce("new_case_pack", "curr_case_pack"))
        .filter((pack >= 2) & (col("curr_cost") > 0) & (col("new_cost") > 0))
        .withColumn("ratio", try_divide("new_cost", "curr_cost"))
        .withColumn("suspect", suspect)
        .filter(col("suspect").isNotNull())
        .select(
            "line_id",
            "pack",
            "curr_cost",
            "new_cost",
            "ratio",
            "suspect",
            unit_cost.alias("unit_cost"),
            margin(unit_cost, suspect_value("retail")).alias("unit_margin"),
        )
    )


def compare_sizes(audit: DataFrame) -> DataFrame:
    """Compare each matched line's quoted size with the system size to detect downsized products."""
    sizes = {"quoted": parse_size("size_uom"), "system": parse_size("system_size")}
    ratio = try_divide("quoted.amount", "system.amount")
    lower_bound, upper_bound = SAME_SIZE_RATIOS
    verdict = (
        when(ratio.isNull(), "unreadable")
        .when(col("quoted.unit") != col("system.unit"), "other_unit")
        .when(ratio < lower_bound, "smaller")
        .when(ratio > upper_bound, "larger")
        .otherwise("same")
    )
    size_columns = [
        col(side)[field].alias(f"{side}_{field}")
        for side in sizes
        for field in ("amount", "unit")
    ]
    parsed = audit.filter("matched").withColumns(sizes)
    return parsed.select(
        "line_id", "size_uom", "system_size", *size_columns, verdict.alias("verdict")
    )
