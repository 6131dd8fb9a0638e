"""Monthly snapshots, stored in partition directories like ``report_year=2024/report_month=1``.

Each month is replaced atomically; see ``runs``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format, lit

from shelfspark.sources import storage
from shelfspark.sources.csv_files import write_csv
from shelfspark.sources.runs import find_latest_run, new_run

MONTH_COLUMNS = ("report_year", "report_month")
PERIOD_COLUMNS = (*MONTH_COLUMNS, "report_period")


def add_period_columns(df: DataFrame, as_of: date) -> DataFrame:
    """Add the report year, month and a period label like '2024 January'."""
    return df.withColumns(
        {
            "report_year": lit(as_of.year),
            "report_month": lit(as_of.month),
            "report_period": date_format(lit(as_of), "yyyy MMMM"),
        }
    )


def month_folder(path: str, as_of: date) -> str:
    """Return the partition directory containing the runs for the month of ``as_of``."""
    return f"{path}/report_year={as_of.year}/report_month={as_of.month}"


def write_snapshot(
    df: DataFrame,
    path: str,
    as_of: date,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write the snapshot for the month of ``as_of``, replacing only that month.

    Parquet is the source of truth. CSV is a human-readable export that preserves the input columns
    and row order.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"A snapshot is 'parquet' or 'csv', not {fmt!r}")
    with new_run(df.sparkSession, month_folder(path, as_of)) as (run_dir,):
        if fmt == "csv":
            write_csv(df, run_dir, partition_by)
        else:
            add_period_columns(df, as_of).write.partitionBy(*partition_by).parquet(
                run_dir
            )


def month_is_saved(spark: SparkSession, path: str, as_of: date) -> bool:
    """Return whether a complete snapshot exists for the month of ``as_of``."""
    return find_latest_run(spark, month_folder(path, as_of)) is not None


def current_snapshot_folder(spark: SparkSession, path: str, as_of: date) -> str:
    """Return the directory of the latest complete run for the month of ``as_of``."""
    run_dir = find_latest_run(spark, month_folder(path, as_of))
    if run_dir is None:
        raise FileNotFoundError(f"{path} holds no complete snapshot for {as_of:%Y-%m}")
    return run_dir


def read_month(spark: SparkSession, path: str, as_of: date) -> DataFrame:
    """Read the Parquet snapshot for the month of ``as_of``, dropping the period columns."""
    return spark.read.parquet(current_snapshot_folder(spark, path, as_of)).drop(
        *PERIOD_COLUMNS
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read each month's latest complete Parquet snapshot, with the period columns last."""
    month_dirs = [
        f"{path}/{year}/{month}"
        for year in storage.list_names(spark, path)
        if year.startswith("report_year=")
        for month in storage.list_names(spark, f"{path}/{year}")
    ]
    run_dirs = [
        run_dir for month in month_dirs if (run_dir := find_latest_run(spark, month))
    ]
    if not run_dirs:
        raise FileNotFoundError(f"{path} holds no complete snapshot")
    df = spark.read.parquet(*run_dirs)
    return df.select(*df.drop(*PERIOD_COLUMNS).columns, *PERIOD_COLUMNS)
