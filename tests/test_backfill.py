import pytest

from shelfspark.operators import catalog
from shelfspark.operators.changes import get_inventory_as_of
from shelfspark.plans.history import months, queries
from shelfspark.plans.report.items import unsorted_report
from shelfspark.settings import FEED_MONTH_ENDS, SNAPSHOT_DATE
from shelfspark.sources.snapshots import read_month
from shelfspark.sources.tables import Tables
from tests.support.reads import count_rows_read
from tests.support.rows import at, make_change, make_listing, values, write_tables


def test_later_months_are_built_incrementally_and_match_full_rebuild(
    spark, tmp_path, monkeypatch
):
    sold_at = at("2023-02-15")
    inventory = [
        *(
            make_listing(item, upc=f"{item}", cost=1.0, last_sold_at=sold_at)
            for item in range(1000)
        ),
        make_listing(1000, upc="1", name="heir"),
        make_listing(1000, 9, upc="other", cost=4.0),
        make_listing(3, 9, upc="second code"),
        make_listing(1001, upc=None, name="no code"),
    ]
    changes = [
        make_change(1, "2024-02-01", 1, upc="recoded"),
        make_change(2, "2024-02-29 23:59", 2, deleted=True),
        make_change(3, "2024-03-01", 3, 9, upc="second code", cost=7.0),
        make_change(4, "2024-03-02", 1, upc="4", last_sold_at=at("2024-03-01")),
        make_change(5, "2024-02-10", 1002, upc="", name="new", last_sold_at=sold_at),
    ]
    tax_links = [make_listing(item, tax_code=2) for item in (1, 5, 1000)]
    data_dir = write_tables(
        tmp_path, inventory=inventory, inventory_changes=changes, tax_links=tax_links
    )
    tables = Tables(spark, data_dir)
    path = str(tmp_path / "reports")
    row_counts = []

    def report_spy(inventory_df, *args):
        row_counts.append(inventory_df.count())
        return unsorted_report(inventory_df, *args)

    monkeypatch.setattr(months, "unsorted_report", report_spy)
    report_dates = [SNAPSHOT_DATE, FEED_MONTH_ENDS[1], FEED_MONTH_ENDS[0]]
    assert months.backfill_reports(tables, report_dates, path) == report_dates
    assert row_counts[0] == len(inventory) and max(row_counts[1:]) < 100
    for as_of in report_dates[1:]:
        inventory_df = get_inventory_as_of(
            tables.inventory, tables.inventory_changes, as_of
        )
        expected_df = unsorted_report(
            inventory_df,
            tables.tax_links,
            tables.family_lines,
            tables.tax_labels,
            as_of,
        )
        assert values(read_month(spark, path, as_of)) == values(expected_df)


@pytest.mark.parametrize(
    ("first", "passes"), [(SNAPSHOT_DATE, 6), (FEED_MONTH_ENDS[0], 10)]
)
def test_backfill_limits_scans_and_matches_full_rebuild_on_edge_cases(
    spark, tmp_path, first, passes
):
    sold_at = at("2023-06-01")
    inventory = [
        *(
            make_listing(item, store, upc=f"{item}")
            for item in range(200)
            for store in range(50)
        ),
        *[make_listing(200, upc=None, name="no code, twice", last_sold_at=sold_at)] * 2,
        make_listing(201, upc="", name="blank heir, never sold"),
        make_listing(202, upc="1", name="its sale is taken back", last_sold_at=sold_at),
    ]
    changes = [
        *[make_change(1, "2024-02-02", 200, deleted=True)] * 2,
        make_change(2, "2024-02-03", 202, upc="1"),
        make_change(
            3,
            "2024-03-04",
            2,
            upc="2",
            name="sells later",
            last_sold_at=at("2024-03-04"),
        ),
        make_change(4, "2024-03-05", 999, deleted=True),
    ]
    tables = Tables(
        spark, write_tables(tmp_path, inventory=inventory, inventory_changes=changes)
    )
    report_dates = [first, FEED_MONTH_ENDS[1]]
    path = str(tmp_path / "reports")
    n_rows_read = count_rows_read(
        spark, lambda: months.backfill_reports(tables, report_dates, path)
    )
    assert 0 < n_rows_read < passes * len(inventory)
    for as_of in report_dates:
        inventory_df = get_inventory_as_of(
            tables.inventory, tables.inventory_changes, as_of
        )
        expected_df = unsorted_report(
            inventory_df,
            tables.tax_links,
            tables.family_lines,
            tables.tax_labels,
            as_of,
        )
        assert values(read_month(spark, path, as_of)) == values(expected_df)


def test_each_incremental_month_scans_inventory_once_and_preserves_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    sold_at = at("2023-06-01")
    inventory = [
        *(
            make_listing(item, store, upc=f"{item}")
            for item in range(100)
            for store in range(200)
        ),
        *[
            make_listing(
                200, upc=None, name="no code, twice", cost=1.0, last_sold_at=sold_at
            )
        ]
        * 2,
        make_listing(201, upc="", name="heir, never sold", cost=2.0),
        make_listing(201, 9, upc="", name="heir, never sold", cost=3.0),
    ]
    changes = [
        *[make_change(1, "2024-03-02", 200, deleted=True)] * 2,
        make_change(2, "2024-04-03", 201, upc=None, name="edited last", cost=4.0),
        make_change(3, "2024-02-04", 201, 9, upc="", name="edited first", cost=5.0),
    ]
    tables = Tables(
        spark, write_tables(tmp_path, inventory=inventory, inventory_changes=changes)
    )
    report_dates = [SNAPSHOT_DATE, *FEED_MONTH_ENDS]
    path = str(tmp_path / "reports")
    monkeypatch.setattr(catalog, "_FEW_ROWS", 0)
    n_rows_read = count_rows_read(
        spark, lambda: months.backfill_reports(tables, report_dates, path)
    )
    blank_upc_dfs = [
        read_month(spark, path, as_of).filter("upc_raw = ''") for as_of in report_dates
    ]
    assert [values(df, "name", "ab_cost", "vic_cost") for df in blank_upc_dfs] == [
        [("no code, twice", 1.0, None)],
        [("no code, twice", 1.0, None)],
        [("edited first", 2.0, 5.0)],
        [("edited first", 4.0, 5.0)],
    ]
    assert 0 < n_rows_read < 8 * len(inventory)


def test_month_diff_is_incremental_and_detects_all_changes(
    spark, tmp_path, monkeypatch
):
    inventory = [
        *(make_listing(item, upc=f"{item}", cost=1.0) for item in range(1000)),
        make_listing(1000, upc="1", name="heir", cost=1.0),
        make_listing(1001, upc="aging", last_sold_at=at("2023-02-15")),
    ]
    changes = [
        make_change(1, "2024-02-01", 1, upc="recoded"),
        make_change(2, "2024-02-29 23:59", 2, deleted=True),
        make_change(
            3, "2024-01-15", 3, upc="3", name="edited before the snapshot", cost=1.0
        ),
        make_change(4, "2024-03-01", 4, upc="4", name="edited too late"),
    ]
    data_dir = write_tables(tmp_path, inventory=inventory, inventory_changes=changes)
    row_counts = []

    def report_spy(inventory_df, *args):
        row_counts.append(inventory_df.count())
        return unsorted_report(inventory_df, *args)

    monkeypatch.setattr(months, "unsorted_report", report_spy)
    diff_df = queries.report_month_diff(spark, data_dir)
    assert values(diff_df, "upc_raw", "status", "changed_columns") == [
        ("1", "changed", "name"),
        ("2", "removed", None),
        ("3", "changed", "name"),
        ("aging", "changed", "zero_mover"),
        ("recoded", "added", None),
    ]
    assert max(row_counts) < 100
