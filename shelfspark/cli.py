"""Run shelfspark's jobs from the command line."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.operators.export import get_store_titles
from shelfspark.plans.audit.price_table import PriceTable
from shelfspark.plans.audit.sheets import PriceSheetLoader
from shelfspark.plans.history.item_master import ItemMaster
from shelfspark.plans.history.live_report import IncrementalReport
from shelfspark.plans.history.months import backfill_reports
from shelfspark.plans.matching.merging import merge_duplicates
from shelfspark.plans.movement.archive import archive_dead_items
from shelfspark.plans.quality.validation import validate_sources
from shelfspark.plans.report.monthly import audit_path, report_path, run_month
from shelfspark.plans.report.publishing import publish_audit_sheets, publish_report
from shelfspark.registry import QUERIES
from shelfspark.session import build_session
from shelfspark.settings import REPORTED_STORES, Store
from shelfspark.sources.database import Database, JdbcSource, land_tables
from shelfspark.sources.job_settings import get_or_init_date, get_or_init_stores
from shelfspark.sources.snapshots import read_month
from shelfspark.sources.storage import exists
from shelfspark.sources.tables import DECLARED_SCHEMAS, Tables
from shelfspark.streaming.adoption import QuoteAdoption
from shelfspark.streaming.audits import QuoteAudit, SheetAudit
from shelfspark.streaming.batches import run_available_now, read_landing_stream
from shelfspark.streaming.below_cost import BelowCostAlerts
from shelfspark.streaming.revivals import ZeroMoverRevivals
from shelfspark.streaming.store_prices import StorePrices
from shelfspark.streaming.vendor_daily import VendorDaily

Options = argparse.Namespace

_AUDIT_STREAMS = {
    "quote_audit": (QuoteAudit, "vendor_quotes"),
    "sheet_audit": (SheetAudit, "price_sheets"),
    "vendor_daily": (VendorDaily, "vendor_quotes"),
}
_STREAMS = (*_AUDIT_STREAMS, "adoption", "store_prices", "revivals", "below_cost")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfspark").setLevel(logging.INFO)
    options.run(options)


def _open_tables(options: Options) -> Tables:
    return Tables(build_session(), options.tables)


def _land(options: Options) -> None:
    """Copy source relations out of a SQL database into a new folder of tables."""
    described = json.loads(options.database.read_text(encoding="utf-8"))
    database = Database(described["url"], described.get("properties", {}))
    sources = {
        name: JdbcSource(database, **how) for name, how in described["tables"].items()
    }
    land_tables(build_session(), sources, options.tables)


def _validate(options: Options) -> None:
    """Check the sources, quarantine the rows that break a rule, and print the counts."""
    counts = validate_sources(
        _open_tables(options), options.as_of, f"{options.output}/quarantine"
    )
    counts.show(truncate=False)


def _monthly(options: Options) -> None:
    """Save the month's item report and price audit."""
    run_month(
        _open_tables(options),
        options.as_of,
        options.output,
        options.stores,
        options.stores[0],
    )


def _publish(options: Options) -> None:
    """Write a saved month's report and vendor sheets as CSV."""
    tables = _open_tables(options)
    output = options.output
    as_of = options.as_of
    report = read_month(tables.spark, report_path(output), as_of)
    audit = read_month(tables.spark, audit_path(output), as_of)
    titles = get_store_titles(tables.stores, options.stores)
    publish_report(report, titles, f"{output}/report_csv", as_of)
    publish_audit_sheets(audit, f"{output}/audit_sheets", as_of)


def _backfill(options: Options) -> None:
    """Save the reports of past days from the change feed, skipping months already saved."""
    backfill_reports(
        _open_tables(options), options.days, report_path(options.output), options.stores
    )


def _refresh(options: Options) -> None:
    """Bring the stored item master and live report up to date from the change feed."""
    tables = _open_tables(options)
    master = ItemMaster(tables.spark, f"{options.output}/item_master")
    master.start(tables.inventory)
    master.catch_up(tables.inventory_changes)
    report = IncrementalReport(tables, f"{options.output}/live_report", options.stores)
    report.start(options.as_of)
    report.catch_up(tables.inventory_changes, options.as_of)


def _intake(options: Options) -> None:
    """Read new price sheets into quote lines, setting bad lines aside."""
    tables = _open_tables(options)
    PriceSheetLoader(tables.spark, f"{options.output}/sheet_intake").load(
        tables.price_sheets
    )


def _apply(options: Options) -> None:
    """Merge the quotes into the audited store's price table."""
    tables = _open_tables(options)
    prices = PriceTable(tables.spark, f"{options.output}/price_table")
    prices.start(tables.inventory, options.stores[0])
    prices.apply(tables.vendor_quotes, tables.inventory)


def _archive(options: Options) -> None:
    """Split the catalogue into what stays and the dead items that nothing links to."""
    summary = archive_dead_items(
        _open_tables(options), options.as_of, f"{options.output}/archive"
    )
    summary.groupBy("status").count().show()


def _merge(options: Options) -> None:
    """Write a catalogue in which items entered more than once are one item."""
    merge_duplicates(_open_tables(options), f"{options.output}/merged_catalogue")


def _stream(options: Options) -> None:
    """Run a streaming job on the files in a landing folder."""
    writer = _build_stream_writer(options)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _build_stream_writer(options: Options) -> DataStreamWriter:
    tables = _open_tables(options)
    folder = f"{options.output}/{options.job}"
    spark = tables.spark

    def landed(name: str) -> DataFrame:
        return read_landing_stream(
            spark, f"{options.landing}/{name}", DECLARED_SCHEMAS[name]
        )

    if options.job in _AUDIT_STREAMS:
        job_class, source = _AUDIT_STREAMS[options.job]
        has_run = exists(spark, f"{folder}/progress")
        as_of = (
            get_or_init_date(spark, folder, options.as_of) if has_run else options.as_of
        )
        report = read_month(spark, report_path(options.output), as_of)
        # Kept only now, so that a date without a saved report can still be put right.
        get_or_init_date(spark, folder, as_of)
        store = get_or_init_stores(spark, folder, options.stores)[0]
        return job_class(report, folder, store).writer(landed(source))
    changes = landed("inventory_changes")
    if options.job == "adoption":
        return QuoteAdoption(spark, folder).writer(landed("vendor_quotes"), changes)
    if options.job == "store_prices":
        job = StorePrices(spark, folder, options.stores)
    elif options.job == "revivals":
        job = ZeroMoverRevivals(spark, folder, options.as_of)
    else:
        job = BelowCostAlerts(spark, folder)
    job.start(tables.inventory)
    return job.writer(changes)


def _query(options: Options) -> None:
    """Run a ready-made query, and print its first rows or save it to a new folder."""
    result = QUERIES[options.name](build_session(), options.tables)
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show()


def _list(options: Options) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:28}{query.__doc__}")


def _store_list(text: str) -> list[Store]:
    pairs = [entry.partition("=") for entry in text.split(",")]
    stores = [Store(int(store_id), prefix) for prefix, _, store_id in pairs]
    if len(
        {store.prefix.lower() for store in stores if store.prefix.isidentifier()}
    ) < len(stores):
        raise argparse.ArgumentTypeError(
            "each store needs its own prefix of letters and digits"
        )
    return stores


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfspark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "--tables": dict(required=True, help="the folder of source tables"),
        "--output": dict(required=True, help="the folder under which results are kept"),
        "--as-of": dict(
            type=date.fromisoformat, default=date.today(), help="default: today"
        ),
        "--stores": dict(
            type=_store_list,
            default=REPORTED_STORES,
            help="the stores to report, the audited one first: 'north=1,south=3'",
        ),
    }

    def command(run: Callable[[Options], None], *flags: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for flag in flags:
            added.add_argument(flag, **shared[flag])
        return added

    land = command(_land, "--tables")
    land.add_argument(
        "database", type=Path, help="a JSON file with url, properties and tables"
    )
    for run in (_validate, _archive):
        command(run, "--tables", "--output", "--as-of")
    for run in (_monthly, _publish, _refresh):
        command(run, *shared)
    for run in (_intake, _merge):
        command(run, "--tables", "--output")
    command(_apply, "--tables", "--output", "--stores")
    backfill = command(_backfill, "--tables", "--output", "--stores")
    backfill.add_argument("days", nargs="+", type=date.fromisoformat)
    stream = command(_stream, *shared)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--landing", required=True, help="holds a folder of Parquet per source"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch this often: '5 minutes'"
    )
    query = command(_query, "--tables")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--save-to")
    command(_list)
    return parser
