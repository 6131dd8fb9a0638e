"""Tests for monthly snapshot writes and CSV publishing."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, lit

from shelfspark.operators.export import get_store_titles
from shelfspark.plans.audit.lines import build_price_audit
from shelfspark.plans.quality.validation import validate_sources
from shelfspark.plans.report import monthly, publishing, steps
from shelfspark.settings import AB, PTC, REPORTED_STORES, VIC
from shelfspark.sources import snapshots
from shelfspark.sources.schemas import STORES
from shelfspark.sources.tables import Tables
from tests.support.comparison import assert_same_rows
from tests.support.faults import stopped_at_marker
from tests.support.rows import (
    at,
    make_df,
    make_listing,
    make_quote,
    values,
    write_tables,
)

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)


def read_csv_rows(directory: Path) -> list[dict]:
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_rerun_overwrites_only_target_month_even_when_empty(spark, tmp_path):
    path = str(tmp_path)
    snapshots.write_snapshot(spark.range(1), path, JANUARY)
    snapshots.write_snapshot(spark.range(10, 20), path, date(2024, 2, 10))
    snapshots.write_snapshot(spark.range(2, 3), path, FEBRUARY)
    january = (0, 2024, 1, "2024 January")
    assert values(snapshots.read_snapshots(spark, path)) == [
        january,
        (2, 2024, 2, "2024 February"),
    ]
    snapshots.write_snapshot(spark.range(0), path, FEBRUARY)
    assert values(snapshots.read_snapshots(spark, path)) == [january]


def test_failed_write_preserves_existing_snapshot(spark, tmp_path):
    snapshots.write_snapshot(spark.range(1), str(tmp_path), JANUARY)
    failing_df = spark.range(0, 100, 1, 4).filter(
        assert_true(col("id") < 99, "broken").isNull()
    )
    with pytest.raises(Exception, match="broken"):
        snapshots.write_snapshot(failing_df, str(tmp_path), JANUARY)
    assert values(snapshots.read_month(spark, str(tmp_path), JANUARY)) == [(0,)]


def test_uncommitted_snapshot_is_not_read(spark, tmp_path):
    snapshots.write_snapshot(spark.range(1), str(tmp_path), JANUARY)
    with stopped_at_marker(1):
        snapshots.write_snapshot(spark.range(5), str(tmp_path), FEBRUARY)
    assert snapshots.read_snapshots(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileNotFoundError, match="2024-02"):
        snapshots.read_month(spark, str(tmp_path), FEBRUARY)


def test_audit_has_each_line_once_per_month_after_restart(spark, odd, tmp_path):
    output_dir = str(tmp_path)
    monthly.run_month(odd, JANUARY, output_dir)
    with stopped_at_marker(2):
        monthly.run_month(odd, FEBRUARY, output_dir)
    monthly.run_month(odd, FEBRUARY, output_dir)
    audit_df = snapshots.read_snapshots(spark, monthly.audit_path(output_dir))
    expected = build_price_audit(
        odd.vendor_quotes, monthly.build_report_from_tables(odd, JANUARY)
    ).toArrow()
    for month in (1, 2):
        month_df = audit_df.filter(col("report_month") == month).drop(
            *snapshots.PERIOD_COLUMNS
        )
        assert_same_rows(month_df, expected)


def test_interrupted_rerun_commits_report_and_audit_atomically(spark, tmp_path):
    output_dir = str(tmp_path / "output")

    def run_with_cost(cost: float) -> None:
        rows = {
            "inventory": [make_listing(1, upc="7", cost=cost)],
            "vendor_quotes": [make_quote(1, "7")],
        }
        monthly.run_month(
            Tables(spark, write_tables(tmp_path / f"{cost}", **rows)),
            JANUARY,
            output_dir,
        )

    def read_saved_costs() -> list[tuple]:
        report = snapshots.read_month(spark, monthly.report_path(output_dir), JANUARY)
        audit = snapshots.read_month(spark, monthly.audit_path(output_dir), JANUARY)
        return values(report, "ab_cost") + values(audit, "curr_cost")

    run_with_cost(1.0)
    for marker, after_creating, expected in [
        (1, False, 1),
        (1, True, 1),
        (2, False, 1),
        (2, True, 2),
    ]:
        with stopped_at_marker(marker, after_creating):
            run_with_cost(2.0)
        assert read_saved_costs() == [(expected,)] * 2


def test_failed_csv_rerun_preserves_published_files(spark, tmp_path):
    snapshots.write_snapshot(spark.range(1), str(tmp_path), JANUARY, "csv")
    failing_df = spark.range(9).filter(assert_true(col("id") < 8, "broken").isNull())
    with pytest.raises(Exception, match="broken"):
        snapshots.write_snapshot(failing_df, str(tmp_path), JANUARY, "csv")
    assert read_csv_rows(
        Path(snapshots.current_snapshot_folder(spark, str(tmp_path), JANUARY))
    ) == [{"id": "0"}]


def test_report_files_have_display_headers_and_published_order(
    odd, tmp_path, many_partitions
):
    report = monthly.build_report_from_tables(odd, JANUARY).checkpoint()
    titles = get_store_titles(odd.stores, REPORTED_STORES)
    for as_of in (JANUARY, FEBRUARY, FEBRUARY):
        publishing.publish_report(report, titles, str(tmp_path), as_of)

    expected = values(report, "sub_dept", "upc_raw", "name", "linked_item")
    for as_of in (JANUARY, FEBRUARY):
        snapshot_dir = Path(
            snapshots.current_snapshot_folder(odd.spark, str(tmp_path), as_of)
        )
        rows = read_csv_rows(snapshot_dir)
        assert len(list(snapshot_dir.glob("*.csv"))) > 1
        assert [(row["Name"], row["Linked Item"]) for row in rows] == [
            row[2:] for row in expected
        ]
        assert len(rows[0]) == 33
        assert {"UPC", "Disco", "Ash Order Code", "Vale Code", "St. Pier Unit"} < rows[
            0
        ].keys()


def test_audit_sheets_are_partitioned_by_exact_vendor_name_and_sorted(
    odd, tmp_path, many_partitions
):
    audit = build_price_audit(
        odd.vendor_quotes, monthly.build_report_from_tables(odd, JANUARY)
    ).checkpoint()
    previous_audit = audit.withColumn("vendor", lit("A vendor with a long name " * 20))
    for lines in (previous_audit, audit):
        publishing.publish_audit_sheets(lines, str(tmp_path), JANUARY)

    expected: dict[str | None, list[int]] = {}
    for vendor, line_id in values(audit, "vendor", "line_id"):
        expected.setdefault(vendor, []).append(line_id)
    snapshot_dir = Path(
        snapshots.current_snapshot_folder(odd.spark, str(tmp_path), JANUARY)
    )
    sheets = [
        read_csv_rows(partition_dir)
        for partition_dir in snapshot_dir.glob("vendor_sheet=*")
    ]
    assert sorted([int(row["line_id"]) for row in rows] for rows in sheets) == sorted(
        expected.values()
    )
    assert list(sheets[0][0])[:3] == ["line_id", "vendor", "UPC/PLU#"]


def test_display_headers_preserve_values(spark, odd_dir):
    report = steps.report_layout(spark, odd_dir).drop("upc_raw")
    assert_same_rows(steps.export_headers(spark, odd_dir).toDF(*report.columns), report)


def test_duplicate_or_missing_store_titles_are_disambiguated(spark):
    stores = make_df(spark, STORES, [(12, "ab", "Main"), (9, "vic", "MAIN")])
    titles = get_store_titles(stores, REPORTED_STORES)
    assert titles == {AB: "Main (ab)", VIC: "MAIN (vic)", PTC: "ptc"}


def test_validation_quarantines_row_once_per_failed_rule(spark, odd, tmp_path):
    failure_counts = validate_sources(odd, JANUARY, str(tmp_path)).filter(
        col("n_failed") > 0
    )
    for table in ("inventory", "tax_links", "vendor_quotes"):
        quarantined_df = snapshots.read_month(spark, f"{tmp_path}/{table}", JANUARY)
        table_counts = failure_counts.filter(col("source_table") == table)
        assert values(quarantined_df.groupBy("rule").count()) == values(
            table_counts, "rule", "n_failed"
        )
        assert set(values(quarantined_df.drop("rule"))) <= set(values(odd.read(table)))
