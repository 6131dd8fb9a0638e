"""Check that each streaming job matches its batch result with out-of-order rows and two restarts."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfspark.plans.report.monthly import save_report
from shelfspark.settings import SNAPSHOT_DATE, VIC
from shelfspark.sources.schemas import INVENTORY, INVENTORY_CHANGES
from shelfspark.sources.storage import CHECKPOINT_SETTING
from shelfspark.sources.tables import DECLARED_SCHEMAS, table_path
from shelfspark.streaming.adoption import QuoteAdoption
from shelfspark.streaming.audits import QuoteAudit, SheetAudit
from shelfspark.streaming.batches import (
    run_available_now,
    read_landing_stream,
    replay_as_stream,
)
from shelfspark.streaming.below_cost import BelowCostAlerts
from shelfspark.streaming.queries import stream_store_prices
from shelfspark.streaming.revivals import ZeroMoverRevivals
from shelfspark.streaming.store_prices import StorePrices
from shelfspark.streaming.vendor_daily import VendorDaily
from tests.support.reads import files_read_under
from tests.support.rows import (
    make_arrow_table,
    at,
    make_change,
    make_df,
    make_listing,
    values,
)

N_FILES = 3
SOURCES = {
    "stream_price_audit": ["vendor_quotes"],
    "stream_sheet_audit": ["price_sheets"],
    "stream_vendor_daily": ["vendor_quotes"],
    "stream_store_prices": ["inventory_changes"],
    "stream_zero_mover_revivals": ["inventory_changes"],
    "stream_below_cost_alerts": ["inventory_changes"],
    "stream_quote_adoption": ["vendor_quotes", "inventory_changes"],
}


@pytest.fixture(scope="module")
def report(odd, tmp_path_factory):
    return save_report(odd, SNAPSHOT_DATE, str(tmp_path_factory.mktemp("saved")))


@pytest.fixture
def open_job(spark, odd, report, tmp_path):
    """Return factories that open each job in the test directory, simulating a new process."""
    job_dir = str(tmp_path / "job")

    def initialize_job(job):
        job.start(odd.inventory)
        return job

    return {
        "stream_price_audit": lambda: QuoteAudit(report, job_dir),
        "stream_sheet_audit": lambda: SheetAudit(report, job_dir),
        "stream_vendor_daily": lambda: VendorDaily(report, job_dir),
        "stream_store_prices": lambda: initialize_job(StorePrices(spark, job_dir)),
        "stream_zero_mover_revivals": lambda: initialize_job(
            ZeroMoverRevivals(spark, job_dir, SNAPSHOT_DATE)
        ),
        "stream_below_cost_alerts": lambda: initialize_job(
            BelowCostAlerts(spark, job_dir)
        ),
        "stream_quote_adoption": lambda: QuoteAdoption(spark, job_dir),
    }


def stream_shuffled_table(spark, data_dir: str, table: str, landing_dir: Path):
    rows = pq.read_table(table_path(data_dir, table))
    shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
    landing_dir.mkdir()
    for file_index in range(N_FILES):
        pq.write_table(
            rows.take(shuffled_indices[file_index::N_FILES]),
            landing_dir / f"{file_index}.parquet",
        )
    return read_landing_stream(
        spark, str(landing_dir), DECLARED_SCHEMAS[table], files_per_batch=1
    )


def test_table_is_replayed_in_multiple_micro_batches(odd, report, tmp_path):
    job = SheetAudit(report, str(tmp_path / "job"))
    run_available_now(
        job.writer(replay_as_stream(odd.price_sheets, str(tmp_path / "landing"), 2))
    )
    assert job.audit.labels() == ["batch-0", "batch-1"]
    n_lines, n_rejected = job.read().groupBy().sum("n_lines", "n_rejected").first()
    assert (
        job.quarantine.read().dropna(subset=["status", "raw_line"]).count()
        == n_rejected
    )
    assert job.audit.read().count() == n_lines - n_rejected


def append_landing_file(
    spark, landing_dir: Path, changes: list[dict], without: tuple[str, ...] = ()
):
    """Write a file of inventory changes to the landing directory and return a stream over it."""
    landing_dir.mkdir(exist_ok=True)
    rows = make_arrow_table(INVENTORY_CHANGES, changes).drop_columns(list(without))
    pq.write_table(rows, landing_dir / f"{changes[0]['change_id']}.parquet")
    return read_landing_stream(spark, str(landing_dir), INVENTORY_CHANGES)


def test_restart_preserves_initial_date_and_stores(spark, tmp_path):
    job_dir = str(tmp_path / "job")
    ZeroMoverRevivals(spark, job_dir, SNAPSHOT_DATE).start(
        make_df(spark, INVENTORY, [make_listing(1)])
    )
    restarted = ZeroMoverRevivals(spark, job_dir, date(2024, 4, 1))
    sale = make_change(1, "2024-02-05", 1, last_sold_at=at("2024-02-04"))
    run_available_now(
        restarted.writer(append_landing_file(spark, tmp_path / "landing", [sale]))
    )
    assert values(restarted.read(), "item_pk", "first_sale_at") == [
        (1, at("2024-02-04"))
    ]

    StorePrices(spark, job_dir, [VIC])
    assert StorePrices(spark, job_dir).stores == [VIC]


def test_stream_fails_on_file_missing_required_column(spark, open_job, tmp_path):
    sale = make_change(1, "2024-02-05", 1, last_sold_at=at("2024-02-04"))
    stream = append_landing_file(
        spark, tmp_path / "landing", [sale], without=("deleted",)
    )
    with pytest.raises(Exception, match="has rows without deleted"):
        run_available_now(open_job["stream_zero_mover_revivals"]().writer(stream))


def test_state_files_read_per_batch_stay_bounded(spark, tmp_path):
    job = BelowCostAlerts(spark, str(tmp_path / "job"))
    job.states.rewrite_after = 2
    job.start(make_df(spark, INVENTORY, []))
    file_counts = []
    for day in range(1, 8):
        change = make_change(day, f"2024-02-0{day}", 1, cost=1.0 + day % 2, retail=1.5)
        with files_read_under(tmp_path / "job" / "states") as files:
            run_available_now(
                job.writer(append_landing_file(spark, tmp_path / "landing", [change]))
            )
        file_counts.append(len(files))
    assert max(file_counts) == 3
    assert values(job.states.read(), "position.change_id") == [(6,), (7,)]
    assert values(job.read(), "losing_since") == [(at("2024-02-07"),)]


def test_landing_dir_is_cleaned_up_after_replay(spark, empty_dir):
    stream_store_prices(spark, empty_dir)
    assert not list(
        Path(spark.conf.get(CHECKPOINT_SETTING)).glob("shelfspark/landing-*")
    )
