from datetime import date

import pytest
from pyspark.sql.functions import col

from shelfspark.operators.changes import apply_changes
from shelfspark.plans.history import live_report, months, prices
from shelfspark.plans.history.item_master import ItemMaster
from shelfspark.plans.history.live_report import IncrementalReport
from shelfspark.plans.history.loads import get_high_watermark
from shelfspark.plans.report.items import unsorted_report
from shelfspark.settings import FEED_MONTH_ENDS, SNAPSHOT_DATE
from shelfspark.sources import storage, stored_tables
from shelfspark.sources.schemas import INVENTORY, INVENTORY_CHANGES
from shelfspark.sources.snapshots import read_snapshots
from shelfspark.sources.tables import Tables
from shelfspark.statements import render_statement
from tests.support.comparison import assert_same_rows, run_duckdb_query
from tests.support.faults import stopped_at_marker
from tests.support.plans import count_shuffled_rows
from tests.support.reads import files_read_under, count_rows_read, count_stages
from tests.support.rows import (
    at,
    make_change,
    make_df,
    make_listing,
    values,
    write_tables,
)


def test_late_changes_do_not_overwrite_newer_rows_or_undo_deletes(spark, tmp_path):
    master = ItemMaster(spark, str(tmp_path))
    master.start(
        make_df(
            spark, INVENTORY, [make_listing(1, cost=1.0), make_listing(2, cost=1.0)]
        )
    )
    newer = [
        make_change(1, "2024-03-01", 1, cost=3.0),
        make_change(2, "2024-03-01", 2, deleted=True),
    ]
    late = [
        make_change(3, "2024-02-01", 1, cost=2.0),
        make_change(4, "2024-02-01", 2, cost=2.0),
    ]
    for label, batch in {
        "newer": newer,
        "late": late,
        "redelivered": newer + late,
    }.items():
        master.merge(make_df(spark, INVENTORY_CHANGES, batch), label)
        assert values(master.read(), "item_pk", "cost", "change_id") == [(1, 3.0, 1)]


def test_item_master_resumes_after_failure_with_different_batch_boundaries(
    spark, odd, odd_dir, tmp_path
):
    master = ItemMaster(spark, str(tmp_path))
    master.start(odd.inventory)
    with stopped_at_marker(2):
        master.catch_up(odd.inventory_changes, n_loads=4)
    assert 0 < get_high_watermark(master.table) < 200

    resumed = ItemMaster(spark, str(tmp_path))
    for _ in range(2):
        resumed.catch_up(odd.inventory_changes)
    assert len(resumed.table.labels()) == 3
    assert_same_rows(
        resumed.read(),
        run_duckdb_query(render_statement("inventory_change_merge"), odd_dir),
    )


@pytest.mark.parametrize("marker", [3, 4])
def test_incremental_report_resumes_after_failure_between_table_commits(
    odd, odd_dir, tmp_path, marker
):
    report = IncrementalReport(odd, str(tmp_path))
    report.start(SNAPSHOT_DATE)
    with stopped_at_marker(marker):
        report.catch_up(odd.inventory_changes, FEED_MONTH_ENDS[-1])

    resumed = IncrementalReport(odd, str(tmp_path))
    resumed.catch_up(odd.inventory_changes, FEED_MONTH_ENDS[-1], n_loads=2)
    replayed_df = odd.inventory_changes.filter(col("change_id") < 50)
    resumed.refresh(replayed_df, "replayed", FEED_MONTH_ENDS[-1])
    assert_same_rows(
        resumed.read(),
        run_duckdb_query(render_statement("report_incremental_refresh"), odd_dir),
    )


def test_small_batch_prunes_stored_files_and_skips_source_tables(spark, tmp_path):
    inventory = [make_listing(item, upc=f"{item}", cost=1.0) for item in range(1000)]
    changes = [
        make_change(n, "2024-02-01", 90 * n, upc=f"{90 * n}", cost=2.0)
        for n in range(10)
    ]
    tables = Tables(spark, write_tables(tmp_path / "tables", inventory=inventory))
    master = ItemMaster(spark, str(tmp_path / "master"), bucket_rows=12)
    report = IncrementalReport(tables, str(tmp_path / "live"), bucket_rows=12)
    master.start(tables.inventory)
    report.start(SNAPSHOT_DATE)
    n_stored_files = len(list(tmp_path.rglob("part-*.parquet")))

    with files_read_under(tmp_path) as files:
        master.merge(make_df(spark, INVENTORY_CHANGES, changes), "ten")
        report.refresh(make_df(spark, INVENTORY_CHANGES, changes), "ten", SNAPSHOT_DATE)
    assert 0 < len(files) < n_stored_files / 10
    assert not [file for file in files if "/tables/" in file]
    assert values(master.read().groupBy("cost").count()) == [(1.0, 990), (2.0, 10)]
    assert values(report.read().groupBy("ab_cost").count()) == [(1.0, 990), (2.0, 10)]


def test_batch_spanning_all_buckets_shuffles_only_changed_items(
    spark, tmp_path, configure, monkeypatch
):
    inventory = [make_listing(item, upc=f"{item}", cost=1.0) for item in range(4000)]
    changes = [
        make_change(n, "2024-02-01", 90 * n, upc=f"{90 * n}", cost=2.0)
        for n in range(20)
    ]
    report = IncrementalReport(
        Tables(spark, write_tables(tmp_path / "tables", inventory=inventory)),
        str(tmp_path / "live"),
        bucket_rows=2000,
    )
    report.start(SNAPSHOT_DATE)
    shuffled_row_counts = []
    original_staged = storage.staged

    def staged_spy(session, df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_staged(session, df)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(stored_tables, "_FEW_KEYS", 5, raising=False)
    monkeypatch.setattr(live_report, "staged", staged_spy)
    monkeypatch.setattr(storage, "staged", staged_spy)
    report.refresh(make_df(spark, INVENTORY_CHANGES, changes), "twenty", SNAPSHOT_DATE)
    assert 0 < sum(shuffled_row_counts) < 1000
    assert values(report.read().groupBy("ab_cost").count()) == [(1.0, 3980), (2.0, 20)]


def test_incremental_report_limits_scans_and_matches_full_rebuild_on_edge_cases(
    spark, tmp_path
):
    sold_at = at("2023-06-01")
    as_of = FEED_MONTH_ENDS[0]
    inventory = [
        *(
            make_listing(item, store, upc=f"{item}")
            for item in range(20)
            for store in range(500)
        ),
        *[make_listing(20, upc=None, name="no code, twice", last_sold_at=sold_at)] * 2,
        make_listing(21, upc="", name="blank heir, never sold"),
        make_listing(22, upc="1", name="keeps its code", last_sold_at=sold_at),
        make_listing(23, upc="2", name="heir"),
        make_listing(24, upc="2", name="recoded", last_sold_at=sold_at),
    ]
    changes = [
        *(
            make_change(item, "2024-02-01", item, upc=f"{item}", cost=2.0)
            for item in range(20)
        ),
        *[make_change(20, "2024-02-02", 20, deleted=True)] * 2,
        make_change(21, "2024-02-03", 24, upc="new"),
        make_change(22, "2024-02-03", 99, deleted=True),
    ]
    data_dir = write_tables(
        tmp_path / "tables", inventory=inventory, inventory_changes=changes
    )
    tables = Tables(spark, data_dir)
    report = IncrementalReport(tables, str(tmp_path / "live"))
    changes_df = tables.inventory_changes
    assert 0 < count_rows_read(spark, lambda: report.start(as_of)) < 5 * len(inventory)
    assert (
        0
        < count_rows_read(spark, lambda: report.refresh(changes_df, "all", as_of))
        < 7 * len(inventory)
    )
    snapshot_df = apply_changes(tables.inventory, changes_df)
    rebuilt_df = unsorted_report(
        snapshot_df, tables.tax_links, tables.family_lines, tables.tax_labels, as_of
    )
    assert values(report.read()) == values(rebuilt_df)


def test_refresh_limits_stages_and_leaves_successors_other_barcodes_unchanged(
    spark, tmp_path
):
    sold_at = at("2023-06-01")
    as_of = FEED_MONTH_ENDS[0]
    inventory = [
        *[make_listing(1, upc=None, name="no code, twice", last_sold_at=sold_at)] * 2,
        make_listing(2, upc="", name="heir, never sold", cost=1.0),
        make_listing(2, 9, upc="B", name="outsold under its other code", cost=2.0),
        make_listing(3, upc="B", name="untouched", last_sold_at=sold_at),
        make_listing(4, upc="C", name="deleted"),
        make_listing(5, upc="D", name="repriced", cost=9.0),
    ]
    changes = [
        *[make_change(1, "2024-02-01", 1, deleted=True)] * 2,
        make_change(2, "2024-02-01", 4, deleted=True),
        make_change(3, "2024-02-01", 5, upc="D", name="repriced", cost=3.0),
    ]
    data_dir = write_tables(
        tmp_path / "tables", inventory=inventory, inventory_changes=changes
    )
    tables = Tables(spark, data_dir)
    report = IncrementalReport(tables, str(tmp_path / "live"))
    changes_df = tables.inventory_changes
    report.start(as_of)
    n_stages = count_stages(spark, lambda: report.refresh(changes_df, "all", as_of))
    assert values(report.read(), "upc_raw", "name", "ab_cost", "vic_cost") == [
        ("", "heir, never sold", 1.0, 2.0),
        ("B", "untouched", None, None),
        ("D", "repriced", 3.0, None),
    ]
    assert 0 < n_stages < 36


def test_released_barcode_is_reassigned_to_next_item_or_dropped(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        inventory=[
            make_listing(1, upc="A", name="recoded", last_sold_at=at("2024-01-05")),
            make_listing(2, upc="A", name="heir"),
            make_listing(3, upc="B", name="deleted"),
            make_listing(4, upc="C", name="untouched", last_sold_at=at("2023-03-01")),
        ],
        inventory_changes=[
            make_change(
                1,
                "2024-02-01",
                1,
                upc="D",
                name="recoded",
                last_sold_at=at("2024-01-05"),
            ),
            make_change(2, "2024-02-01", 3, deleted=True),
        ],
    )
    tables = Tables(spark, data_dir)
    report = IncrementalReport(tables, str(tmp_path / "live"))
    report.start(SNAPSHOT_DATE)
    report.catch_up(tables.inventory_changes, date(2024, 3, 1))
    assert values(report.read(), "upc", "name", "zero_mover") == [
        ("A", "heir", "Yes"),
        ("C", "untouched", "Yes"),
        ("D", "recoded", "No"),
    ]


def test_backfill_skips_completed_months_and_writes_missing_ones(
    spark, odd, odd_dir, tmp_path
):
    report_dates = [SNAPSHOT_DATE, *FEED_MONTH_ENDS]
    path = str(tmp_path)
    with stopped_at_marker(3):
        months.backfill_reports(odd, report_dates, path)
    assert months.backfill_reports(odd, report_dates, path) == report_dates[2:]
    assert months.backfill_reports(odd, report_dates, path) == []
    trend_df = months.compute_department_trend(read_snapshots(spark, path))
    assert_same_rows(
        trend_df, run_duckdb_query(render_statement("report_backfill"), odd_dir)
    )
    with pytest.raises(ValueError, match="one day in each month"):
        months.backfill_reports(odd, [date(2024, 5, 1), date(2024, 5, 2)], path)


def test_price_history_closes_periods_on_delete_and_ignores_non_price_changes(
    spark, many_partitions
):
    changes = [
        make_change(1, "2024-02-01", 1, cost=1.0, name="renamed"),
        make_change(2, "2024-02-02", 1, cost=9.0),
        make_change(3, "2024-02-02", 1, cost=2.0),
        make_change(6, "2024-02-03", 1, deleted=True),
        make_change(5, "2024-02-04", 1, deleted=True),
        make_change(4, "2024-02-05", 1, cost=2.0),
    ]
    history_df = prices.build_price_history(
        make_df(spark, INVENTORY, [make_listing(1, cost=1.0)]),
        make_df(spark, INVENTORY_CHANGES, changes * 2),
    )
    assert values(history_df, "version", "valid_from", "valid_to", "cost") == [
        (1, None, at("2024-02-02"), 1.0),
        (2, at("2024-02-02"), at("2024-02-03"), 2.0),
        (3, at("2024-02-05"), None, 2.0),
    ]
