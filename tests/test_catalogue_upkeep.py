"""Tests for archiving inactive items and merging duplicates, using hand-computed cases."""

from datetime import date

from shelfspark.plans.matching.merging import merge_duplicates, merge_inventory
from shelfspark.plans.movement.archive import archive_dead_items
from shelfspark.settings import SNAPSHOT_DATE
from shelfspark.sources.runs import find_latest_run
from shelfspark.sources.tables import Tables, table_path
from tests.support.plans import count_shuffled_rows
from tests.support.rows import at, make_df, make_listing, values, write_tables


def test_archives_inactive_items_unless_reachable_from_active_item(spark, tmp_path):
    def make_discontinued(item_pk: int, **fields) -> dict:
        return make_listing(item_pk, discontinued=True, **fields)

    inventory = [
        make_listing(1, discontinued=None, linked_item=" 0020"),
        make_discontinued(1, store_id=9, linked_item="000"),
        make_discontinued(
            2, upc="20", linked_item="plu-3", last_sold_at=at("2023-01-31 23:59")
        ),
        make_discontinued(3, upc="PLU-3", linked_item="20"),
        make_discontinued(4, upc="000000000000", linked_item="50"),
        make_discontinued(5, upc="50"),
        make_discontinued(5, upc="50"),
        make_discontinued(6, last_sold_at=at("2023-02-01")),
    ]
    tax_links = [
        make_listing(item, tax_code=code)
        for item, code in [(2, 2), (5, 2), (5, None), (99, 2)]
    ]
    tables = Tables(
        spark, write_tables(tmp_path, inventory=inventory, tax_links=tax_links)
    )
    path = str(tmp_path / "archive")
    assert values(archive_dead_items(tables, SNAPSHOT_DATE, path).drop("item_cpk")) == [
        (1, "live", 2, 0, 0, 0),
        (2, "needed", 1, 0, 1, 0),
        (3, "needed", 1, 0, 0, 0),
        (4, "archived", 0, 1, 0, 0),
        (5, "archived", 0, 2, 0, 2),
        (6, "live", 1, 0, 0, 0),
    ]

    archive_dead_items(tables, date(2024, 2, 1), path)
    retained, archived = (
        Tables(spark, f"{find_latest_run(spark, path)}/{subdir}")
        for subdir in ("kept", "archived")
    )
    assert values(archived.inventory, "item_pk") == [(4,), (5,), (5,), (6,)]
    assert values(retained.tax_links, "item_pk") == [(2,), (99,)]


def test_merge_keeps_last_sold_listing_and_its_taxes_per_store(spark, tmp_path):
    inventory = [
        make_listing(1, 12, upc="7", cost=1.0, last_sold_at=at("2024-01-05 08:00")),
        make_listing(1, 12, upc="7", cost=0.5, last_sold_at=at("2024-01-06")),
        make_listing(2, 12, upc="07", cost=2.0, last_sold_at=at("2024-01-05 20:00")),
        make_listing(1, 9, upc="7", cost=3.0),
        make_listing(2, 9, upc="07", cost=4.0, last_sold_at=at("2024-01-20")),
        make_listing(3, 9, upc="8", cost=5.0),
    ]
    taxes = [
        (1, 12, 10),
        (1, 12, 2),
        (1, 12, 2),
        (1, 12, None),
        (2, 12, 5),
        (1, 9, 7),
        (3, 6, 2),
    ]
    tax_links = [
        make_listing(item, store_id, tax_code=code) for item, store_id, code in taxes
    ]
    tables = Tables(
        spark, write_tables(tmp_path, inventory=inventory, tax_links=tax_links)
    )
    merged_df = merge_duplicates(tables, str(tmp_path / "merged"))
    columns = (
        "item_pk",
        "store_id",
        "cost",
        "source_item_pk",
        "n_listings",
        "tax_codes",
    )
    assert values(merged_df, *columns) == [
        (2, 9, 4.0, 2, 2, ""),
        (2, 12, 1.0, 1, 2, "2+10"),
        (3, 9, 5.0, 3, 1, ""),
    ]
    run_dir = find_latest_run(spark, str(tmp_path / "merged"))
    assert values(Tables(spark, run_dir).tax_links) == [(2, 0, 12, 2), (2, 0, 12, 10)]
    item_keys_df = spark.read.parquet(table_path(run_dir, "item_keys"))
    assert values(item_keys_df, "item_pk", "keep_item_pk") == [(1, 2), (2, 2), (3, 3)]


def test_merge_does_not_shuffle_listings_without_duplicates(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inventory = [
        make_listing(item, store, cost=1.0)
        for item in range(200)
        for store in range(20)
    ]
    tables = Tables(
        spark, write_tables(tmp_path, inventory=[*inventory, make_listing(7, cost=2.0)])
    )
    item_keys_df = make_df(
        spark,
        "item_pk long, item_cpk long, keep_item_pk long, keep_item_cpk long",
        [(item, 0, max(item, 1), 0) for item in range(200)],
    )
    merged_df = merge_inventory(tables.inventory, item_keys_df)
    counts_df = merged_df.groupBy("n_listings", "cost").count()
    assert values(counts_df) == [(1, 1.0, 3959), (1, 2.0, 1), (2, 1.0, 20)]
    assert 0 < count_shuffled_rows(merged_df) < 1000
