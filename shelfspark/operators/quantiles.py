"""Exact medians and quartiles for groups of any size.

Spark's built-in ``median`` and ``percentile`` hold a group's values in one task's memory. These
functions compute value counts first, then locate the target ranks with a distributed sort. Nulls
are ignored, and all-null groups are omitted from the output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from shelfspark.operators.ordering import (
    apply_window_scans,
    range_partition_and_sort,
    sum_preceding_rows,
    sum_other_rows,
)


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute ``median_<value_col>`` per group, averaging the middle two values for even counts.

    ``weight`` names a frequency column: the number of observations each row represents.
    """
    n = col("_n")
    median = (
        _value_at_rank(value_col, ceil(n / 2))
        + _value_at_rank(value_col, floor(n / 2) + 1)
    ) / 2
    return _rank_and_group(df, group_cols, value_col, weight).agg(
        median.alias(f"median_{value_col}")
    )


def exact_quartiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``q1`` and ``q3`` per group as the values at ranks ceil(n/4) and ceil(3n/4)."""
    n = col("_n")
    return _rank_and_group(df, group_cols, value_col, None).agg(
        _value_at_rank(value_col, ceil(n / 4)).alias("q1"),
        _value_at_rank(value_col, ceil(3 * n / 4)).alias("q3"),
    )


def _rank_and_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None
) -> GroupedData:
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg((F.sum(weight) if weight else count("*")).alias("_equal"))
    )
    ranked = apply_window_scans(
        range_partition_and_sort(value_counts, *group_cols, value_col),
        group_cols,
        _lower=sum_preceding_rows("_equal"),
        _others=sum_other_rows("_equal"),
    )
    return ranked.withColumn("_n", col("_equal") + col("_others")).groupBy(*group_cols)


def _value_at_rank(value_col: str, rank: Column) -> Column:
    contains_rank = rank.between(col("_lower") + 1, col("_lower") + col("_equal"))
    return F.max(when(contains_rank, col(value_col)))
