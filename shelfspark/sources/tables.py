"""Typed access to the source tables."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfspark.sources import schemas

DECLARED_SCHEMAS = {
    "inventory": schemas.INVENTORY,
    "tax_links": schemas.TAX_LINKS,
    "family_lines": schemas.FAMILY_LINES,
    "stores": schemas.STORES,
    "tax_labels": schemas.TAX_LABELS,
    "vendor_quotes": schemas.VENDOR_QUOTES,
    "price_sheets": schemas.PRICE_SHEETS,
    "inventory_changes": schemas.INVENTORY_CHANGES,
    "invoice_lines": schemas.INVOICE_LINES,
}
_OPTIONAL_COLUMNS = {"vendor_quotes": schemas.OPTIONAL_QUOTE_COLUMNS}


class Source(Protocol):
    """A data source for a table."""

    def load(self, spark: SparkSession) -> DataFrame:
        """Load the data with the source's own column names and types."""


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or directory."""

    path: str

    def load(self, spark: SparkSession) -> DataFrame:
        """Read with the files' own schema: imposing one would turn a missing column into nulls."""
        return spark.read.parquet(self.path)


def read_source(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    optional: Collection[str] = (),
) -> DataFrame:
    """Load a source and conform it to ``schema``, failing if a required column is missing."""
    return schemas.conform_to_schema(source.load(spark), schema, optional)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


class Tables:
    """Lazily loaded source tables.

    Each is read from ``<data_dir>/<name>.parquet``, unless a keyword argument overrides its source.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **sources: Source):
        unknown = sources.keys() - DECLARED_SCHEMAS.keys()
        if unknown:
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown))}")
        self.spark = spark
        self._sources = {
            name: ParquetSource(table_path(data_dir, name)) for name in DECLARED_SCHEMAS
        }
        self._sources.update(sources)

    def check(self, *names: str) -> None:
        """Validate the named tables' schemas, raising a single error that lists all mismatches."""
        mismatches = [
            f"{name}.{mismatch}"
            for name in names
            for mismatch in schemas.find_schema_mismatches(
                self._sources[name].load(self.spark).schema,
                DECLARED_SCHEMAS[name],
                _OPTIONAL_COLUMNS.get(name, ()),
            )
        ]
        if mismatches:
            raise schemas.SchemaError("; ".join(mismatches))

    def read(self, name: str) -> DataFrame:
        """Read the named table and conform it to its declared schema."""
        optional = _OPTIONAL_COLUMNS.get(name, ())
        return read_source(
            self.spark, self._sources[name], DECLARED_SCHEMAS[name], optional
        )

    @cached_property
    def inventory(self) -> DataFrame:
        """The item master. One row per item and store is expected, but not enforced."""
        return self.read("inventory")

    @cached_property
    def tax_links(self) -> DataFrame:
        """One row per item, store and applicable tax."""
        return self.read("tax_links")

    @cached_property
    def family_lines(self) -> DataFrame:
        """One row per product family, a group of items that usually share a price."""
        return self.read("family_lines")

    @cached_property
    def stores(self) -> DataFrame:
        """The open stores."""
        return self.read("stores")

    @cached_property
    def tax_labels(self) -> DataFrame:
        """Store-specific labels for tax codes."""
        return self.read("tax_labels")

    @cached_property
    def vendor_quotes(self) -> DataFrame:
        """Manually entered lines from vendor price lists."""
        return self.read("vendor_quotes")

    @cached_property
    def price_sheets(self) -> DataFrame:
        """Vendor price lists as raw text."""
        return self.read("price_sheets")

    @cached_property
    def inventory_changes(self) -> DataFrame:
        """Item master change events since the snapshot; they may be late or duplicated."""
        return self.read("inventory_changes")

    @cached_property
    def invoice_lines(self) -> DataFrame:
        """Manually entered lines from supplier invoices."""
        return self.read("invoice_lines")
