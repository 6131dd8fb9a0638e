from datetime import date

from shelfspark.operators.changes import get_inventory_as_of
from shelfspark.sources.tables import Tables
from tests.support.plans import count_shuffled_rows
from tests.support.rows import make_change, make_listing, values, write_tables


def test_inventory_as_of_does_not_shuffle_unchanged_rows(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inventory = [make_listing(item // 2, cost=1.0) for item in range(2000)]
    changes = [
        make_change(n, f"2024-0{2 + n % 2}-01", 40 * n, cost=2.0) for n in range(20)
    ]
    tables = Tables(
        spark, write_tables(tmp_path, inventory=inventory, inventory_changes=changes)
    )
    snapshot_df = get_inventory_as_of(
        tables.inventory, tables.inventory_changes, date(2024, 2, 29)
    )
    assert values(snapshot_df.groupBy("cost").count()) == [(1.0, 1980), (2.0, 10)]
    assert 0 < count_shuffled_rows(snapshot_df) < 200
