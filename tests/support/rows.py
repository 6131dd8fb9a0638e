"""Helpers for building small tables from only the values a test needs."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.sources.tables import DECLARED_SCHEMAS, table_path

at = datetime.fromisoformat


def make_listing(item_pk: int, store_id: int = 12, **fields) -> dict:
    """Build an inventory or tax link row."""
    return {"item_pk": item_pk, "item_cpk": 0, "store_id": store_id, **fields}


def make_change(
    change_id: int, time: str, item_pk: int, store_id: int = 12, **fields
) -> dict:
    """Build a change feed row."""
    metadata = {"change_id": change_id, "changed_at": at(time), "deleted": False}
    return metadata | make_listing(item_pk, store_id, **fields)


def make_quote(
    line_id: int, upc: str | None, time: str = "2024-02-01", **fields
) -> dict:
    """Build a vendor quote row."""
    return {"line_id": line_id, "upc": upc, "quoted_at": at(time), **fields}


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from ``rows``. Columns missing from a dict row are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        schema.names
    )
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from ``rows`` with the given schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(output_dir: Path, **rows_by_table: Iterable[dict | tuple]) -> str:
    """Write all source tables to ``output_dir`` and return its path. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in DECLARED_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, ())),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
