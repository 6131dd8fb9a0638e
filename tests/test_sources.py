from decimal import Decimal
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from shelfspark.sources import schemas, storage
from shelfspark.sources.tables import ParquetSource, Tables, read_source
from tests.support.rows import at, make_df, values


def test_source_is_cast_to_declared_schema(spark):
    raw_df = make_df(
        spark,
        "LINE_ID int, upc string, new_cost decimal(9,4), quoted_at string, note string",
        [(1, "07", Decimal("1.2500"), "2024-02-01 08:00:00", "dropped")],
    )
    conformed_df = schemas.conform_to_schema(
        raw_df, schemas.VENDOR_QUOTES, schemas.OPTIONAL_QUOTE_COLUMNS
    )
    assert conformed_df.schema.simpleString() == schemas.VENDOR_QUOTES.simpleString()
    assert values(conformed_df, "line_id", "new_cost", "quoted_at", "srp") == [
        (1, 1.25, at("2024-02-01 08:00"), None)
    ]


def test_invalid_cast_raises_even_without_ansi_mode(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    stores = make_df(
        spark, "store_id string, prefix string, title string", [("x1", "a", "A")]
    )
    with pytest.raises(Exception, match="Bad store_id: x1"):
        schemas.conform_to_schema(stores, schemas.STORES).collect()


def test_schema_error_reports_missing_columns_and_type_mismatches(
    spark, odd_dir, tmp_path
):
    path = str(tmp_path / "stores")
    make_df(spark, "store_id string, prefix string", []).write.parquet(path)
    tables = Tables(spark, odd_dir, stores=ParquetSource(path))
    with pytest.raises(schemas.SchemaError, match="Missing columns: title"):
        tables.read("stores")
    error_pattern = "^stores.store_id is string, not bigint; stores.title is missing$"
    with pytest.raises(schemas.SchemaError, match=error_pattern):
        tables.check("inventory", "stores")


def test_staged_data_is_written_to_checkpoint_dir_and_cleaned_up(spark):
    with storage.staged(spark, spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.is_relative_to(spark.conf.get(storage.CHECKPOINT_SETTING))
        assert staged_df.count() == 3
    assert not staging_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session = MagicMock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_checkpoint_dir(session)
