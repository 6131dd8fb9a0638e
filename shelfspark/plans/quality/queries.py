"""Data quality queries that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators.tax import decode_tax
from shelfspark.plans.quality import barcodes, conflicts, taxes, validation
from shelfspark.settings import SNAPSHOT_DATE
from shelfspark.sources.storage import new_work_dir
from shelfspark.sources.tables import Tables


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine source rows that fail validation and return failure counts per rule."""
    quarantine_dir = new_work_dir(spark, "quarantine")
    return validation.validate_sources(
        Tables(spark, data_dir), SNAPSHOT_DATE, quarantine_dir
    )


def shared_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that share a barcode and identify which one the report keeps."""
    return barcodes.find_shared_barcodes(Tables(spark, data_dir).inventory)


def shadowed_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report rows that audits miss because a variant of the same barcode takes precedence."""
    return barcodes.find_shadowed_rows(Tables(spark, data_dir).inventory)


def barcode_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each barcode in the catalogue and validate its check digit."""
    return barcodes.validate_check_digits(Tables(spark, data_dir).inventory)


def item_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose barcode or description differs between stores."""
    return conflicts.find_attribute_conflicts(Tables(spark, data_dir).inventory)


def sub_dept_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sub-departments with more than one name."""
    return conflicts.find_sub_dept_name_conflicts(Tables(spark, data_dir).inventory)


def tax_status_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose tax status is an outlier within their store and sub-department."""
    tables = Tables(spark, data_dir)
    decoded_links = decode_tax(tables.tax_links, tables.tax_labels)
    return taxes.find_status_exceptions(tables.inventory, decoded_links)


def cross_store_tax_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items taxed inconsistently across stores subject to the same tax."""
    tables = Tables(spark, data_dir)
    return taxes.find_cross_store_conflicts(
        tables.inventory, tables.tax_links, tables.tax_labels
    )
