"""Gross margin analysis of listings: rollups, benchmarks, lowest margins and outliers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, try_divide, when

from shelfspark.functions.dates import sold_recently
from shelfspark.functions.money import margin
from shelfspark.operators import groups
from shelfspark.operators.joins import lookup
from shelfspark.operators.listings import get_listings
from shelfspark.operators.quantiles import exact_median, exact_quartiles
from shelfspark.sources.schemas import ITEM_KEY
from shelfspark.sources.storage import checkpoint

BENCHMARK_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _compute_margins(
    inventory: DataFrame, category_column: str, *columns: str
) -> DataFrame:
    listings = get_listings(inventory, category_column, *columns, "cost", "retail")
    return listings.fillna("", [category_column]).withColumn(
        "margin", margin("cost", "retail")
    )


def roll_up_margins(inventory: DataFrame) -> DataFrame:
    """Summarize margins by store, by department, by both and for the chain.

    Returns counts and the mean, exact median, minimum and maximum margin.
    """
    levels = groups.STORE_DEPARTMENT_LEVELS
    group_key = groups.level_columns(levels)
    # Prices repeat, so pre-aggregating equal margins leaves far fewer rows to expand per level.
    counts = (
        _compute_margins(inventory, "department")
        .groupBy("store_id", "department", "margin")
        .count()
    )
    weighted = groups.expand_grouping_levels(checkpoint(counts), levels)

    value, count = col("margin"), col("count")
    n_with_margin = F.sum(when(value.isNotNull(), count).otherwise(0))
    summary_aggs = {
        "n_listings": F.sum(count),
        "n_with_margin": n_with_margin,
        "n_negative": F.sum(when(value < 0, count).otherwise(0)),
        "mean_margin": try_divide(F.sum(value * count), n_with_margin),
    }
    min_max_aggs = {"min_margin": F.min(value), "max_margin": F.max(value)}
    summary = weighted.groupBy(*group_key).agg(
        *(expr.alias(name) for name, expr in (summary_aggs | min_max_aggs).items())
    )
    medians = exact_median(weighted, group_key, "margin", weight="count")
    joined = lookup(summary, medians, group_key, match_nulls=True)
    return joined.select(*group_key, *summary_aggs, "median_margin", *min_max_aggs)


def compute_margin_benchmarks(inventory: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute five approximate margin quantiles per sub-department and for the chain in one pass.

    Each is an observed margin, with a relative rank error of at most about 1/``accuracy``.
    """
    levels = {"sub_dept": ("sub_dept",), "total": ()}
    quantiles = percentile_approx(
        "margin", list(BENCHMARK_QUANTILES.values()), accuracy
    )
    return groups.aggregate_levels(
        _compute_margins(inventory, "sub_dept").filter(col("margin").isNotNull()),
        levels,
        F.count("*").alias("n_margins"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(BENCHMARK_QUANTILES)
        ),
    )


def find_lowest_margins(inventory: DataFrame, as_of: date, n: int = 10) -> DataFrame:
    """Find the ``n`` lowest margins per store and sub-department among recently sold listings."""
    group_key = ["store_id", "sub_dept"]
    active_listings = _compute_margins(
        inventory, "sub_dept", "upc", "name", "last_sold_at"
    ).filter(
        col("cost").isNotNull()
        & (col("retail") > 0)
        & sold_recently("last_sold_at", as_of)
    )
    lowest = groups.top_per_group(
        active_listings, group_key, ["margin", *ITEM_KEY], n, "place"
    )
    return lowest.select(
        *group_key, "place", *ITEM_KEY, "upc", "name", "cost", "retail", "margin"
    )


def find_margin_outliers(
    inventory: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find listings with margins over ``iqr_multiplier`` IQRs outside sub-department quartiles."""
    df = checkpoint(
        _compute_margins(inventory, "sub_dept").filter(col("margin").isNotNull())
    )
    value = col("margin")
    q1 = col("q1")
    q3 = col("q3")
    threshold = iqr_multiplier * (q3 - q1)
    side = when(value < q1 - threshold, "low").when(value > q3 + threshold, "high")
    with_quartiles = lookup(
        df, exact_quartiles(df, ["sub_dept"], "margin"), ["sub_dept"], "inner"
    )
    return with_quartiles.withColumn("side", side).filter(col("side").isNotNull())
