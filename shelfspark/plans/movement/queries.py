"""Movement jobs, run on a directory of tables as of the snapshot date."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators.catalog import flag_zero_movers
from shelfspark.plans.movement import archive, assortment, zero_movers
from shelfspark.plans.report.items import build_barcode_rows
from shelfspark.settings import REPORTED_STORES, SNAPSHOT_DATE
from shelfspark.sources.storage import new_work_dir
from shelfspark.sources.tables import Tables


def zero_mover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the report's zero movers by sub-department, department and chain."""
    inventory = Tables(spark, data_dir).inventory
    report = build_barcode_rows(
        inventory, ("upc", "department", "sub_dept", "discontinued")
    )
    return zero_movers.zero_mover_rollup(flag_zero_movers(report, SNAPSHOT_DATE))


def last_sold_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings unsold for 3, 6, 12 and 24 months, by store and department."""
    return zero_movers.last_sold_aging(Tables(spark, data_dir).inventory, SNAPSHOT_DATE)


def family_line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify family lines by whether all, some or none of their items still sell."""
    tables = Tables(spark, data_dir)
    return zero_movers.family_line_movement(
        tables.inventory, tables.family_lines, SNAPSHOT_DATE
    )


def store_zero_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items unsold for a year in one store but selling in another."""
    return assortment.store_zero_movers(
        Tables(spark, data_dir).inventory, SNAPSHOT_DATE
    )


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that sell across the chain but are missing from a reported store."""
    store_ids = [store.store_id for store in REPORTED_STORES]
    return assortment.assortment_gaps(
        Tables(spark, data_dir).inventory, SNAPSHOT_DATE, store_ids
    )


def zero_mover_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive inactive items that no live item references, and count the rows written per item."""
    path = new_work_dir(spark, "archive")
    return archive.archive_dead_items(Tables(spark, data_dir), SNAPSHOT_DATE, path)
