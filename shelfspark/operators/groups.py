"""Top-N selection per group and multi-level aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from shelfspark.functions.text import ColumnOrName

Levels = Mapping[str, Sequence[str]]

STORE_DEPARTMENT_LEVELS: Levels = {
    "store_department": ("store_id", "department"),
    "store": ("store_id",),
    "department": ("department",),
    "total": (),
}


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit both before and after the shuffle when ``n`` is below
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Each input partition then shuffles at most
    ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the entire first row of each group, never mixing values from different rows."""
    return top_per_group(df, group_cols, order_by, 1, "_place").drop("_place")


def level_columns(levels: Levels) -> list[str]:
    """Return ``level`` followed by the distinct grouping columns of all levels."""
    return [
        "level",
        *dict.fromkeys(name for names in levels.values() for name in names),
    ]


def expand_grouping_levels(df: DataFrame, levels: Levels) -> DataFrame:
    """Replicate each row per named ``level``, nulling the grouping columns it does not use."""

    def null_unless_grouped(column: str) -> Column:
        grouping_levels = [
            level for level, columns in levels.items() if column in columns
        ]
        return when(col("level").isin(grouping_levels), col(column))

    expanded = df.withColumn("level", explode(lit(list(levels))))
    return expanded.withColumns(
        {column: null_unless_grouped(column) for column in level_columns(levels)[1:]}
    )


def aggregate_levels(df: DataFrame, levels: Levels, *aggregates: Column) -> DataFrame:
    """Aggregate at all named levels in one pass. Empty input yields no rows, not even a total."""
    return (
        expand_grouping_levels(df, levels)
        .groupBy(*level_columns(levels))
        .agg(*aggregates)
    )
