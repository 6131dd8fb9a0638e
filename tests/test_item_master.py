from shelfspark.operators.changes import snapshot_as_changes
from shelfspark.plans.history.item_master import ItemMaster
from shelfspark.sources import stored_tables
from shelfspark.sources.schemas import INVENTORY, INVENTORY_CHANGES, LISTING_KEY
from tests.support.plans import count_shuffled_rows
from tests.support.rows import make_change, make_df, make_listing, values


def test_read_after_large_merge_does_not_shuffle_unchanged_rows(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(stored_tables, "_FEW_KEYS", 5, raising=False)
    master = ItemMaster(spark, str(tmp_path), bucket_rows=500)
    master.start(
        make_df(
            spark,
            INVENTORY,
            [make_listing(item, cost=1.0) for item in [1, *range(2000)]],
        )
    )
    changes = [
        make_change(n, "2024-02-01", 90 * n, cost=2.0, deleted=n < 5) for n in range(20)
    ]
    changes_df = make_df(spark, INVENTORY_CHANGES, changes)
    master.merge(changes_df, "edits")
    assert values(master.read().groupBy("cost").count()) == [(1.0, 1980), (2.0, 15)]
    assert 0 < count_shuffled_rows(master.read()) < 200
    assert 0 < count_shuffled_rows(master.table.read_keys(changes_df)) < 200


def test_master_bucketed_by_listing_key_ignores_late_changes(spark, tmp_path):
    def make_batch(changed_at: str, cost: float):
        return make_df(
            spark,
            INVENTORY_CHANGES,
            [make_change(n, changed_at, n, cost=cost) for n in range(16)],
        )

    table = stored_tables.KeyedTable(spark, str(tmp_path), LISTING_KEY, bucket_rows=1)
    table.start(snapshot_as_changes(make_df(spark, INVENTORY, [])))
    table.merge(make_batch("2024-03-01", 3.0), "newer")
    master = ItemMaster(spark, str(tmp_path))
    master.merge(make_batch("2024-02-01", 2.0).filter("item_pk < 2"), "late")
    assert values(master.read().groupBy("cost").count()) == [(3.0, 16)]
