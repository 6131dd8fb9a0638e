"""Helpers for inspecting Spark physical plans."""

import re

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output. After ``df`` is collected, this is the final adaptive plan.

    Calls the JVM directly because stdout cannot be captured per thread.
    """
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect ``df`` and return the total row count across its shuffle stages."""
    df.collect()
    plan = get_physical_plan(df, "formatted")
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)", plan
    )
    return round(sum(map(float, row_counts)))
