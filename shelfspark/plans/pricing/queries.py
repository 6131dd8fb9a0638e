"""Pricing jobs, run on a directory of tables as of the snapshot date."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans.pricing import differences, margins, stores, suppliers
from shelfspark.settings import SNAPSHOT_DATE
from shelfspark.sources.tables import Tables


def margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gross margins by store, by department, by both and for the chain."""
    return margins.roll_up_margins(Tables(spark, data_dir).inventory)


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate margin quantiles for each sub-department and for the chain."""
    return margins.compute_margin_benchmarks(Tables(spark, data_dir).inventory)


def lowest_margin_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten lowest margins per store and sub-department among recently sold items."""
    return margins.find_lowest_margins(Tables(spark, data_dir).inventory, SNAPSHOT_DATE)


def margin_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find margin outliers in each sub-department, which suggest a mistyped cost or price."""
    return margins.find_margin_outliers(Tables(spark, data_dir).inventory)


def cross_store_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items priced differently across the chain."""
    return differences.find_price_spreads(Tables(spark, data_dir).inventory)


def cross_store_cost_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings where a store pays more for an item than another store does."""
    return differences.find_cost_gaps(Tables(spark, data_dir).inventory)


def family_price_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items priced differently from the rest of their family line in the same store."""
    tables = Tables(spark, data_dir)
    return differences.family_price_breaks(tables.inventory, tables.family_lines)


def store_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute assortment overlap and relative prices for every pair of open stores."""
    tables = Tables(spark, data_dir)
    return stores.compare_store_pairs(tables.inventory, tables.stores)


def store_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's overall price level, normalized to 1 for the home store."""
    return stores.fit_price_levels(Tables(spark, data_dir).inventory)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw supplier name by assortment, store coverage, unsold listings and margin."""
    return suppliers.supplier_scorecard(
        Tables(spark, data_dir).inventory, SNAPSHOT_DATE
    )
