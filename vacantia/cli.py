"""Command-line interface: run ``python -m vacantia <command>``, or use spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vacantia import rules, schema
from vacantia.jobs.current_postings import merge_postings, read_current_postings
from vacantia.jobs.findings import landing_to_findings
from vacantia.jobs.history import build_posting_history, build_quarterly_report
from vacantia.jobs.landing import land_extraction_runs, profile_landing_folder
from vacantia.jobs.market_report import publish_market_report
from vacantia.jobs.publishing import publish
from vacantia.jobs.raw_load import reconcile_table, run_load
from vacantia.jobs.staging import build_dashboard, build_staging
from vacantia.plans import all_plans
from vacantia.session import build_session
from vacantia.sources import pages
from vacantia.sources.archive import archive_raw_pages
from vacantia.sources.catalogue import read_category_catalogue
from vacantia.sources.landing import scan_raw_pages
from vacantia.sources.raw_table import LoadRefused, read_current_load
from vacantia.sources.tables import VersionedTable
from vacantia.streaming import dedupe, monitors, spells
from vacantia.streaming.ingest import incremental_ingest
from vacantia.streaming.runner import stream_postings

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], DataFrame | None]

# Maps each streaming job to its (start query, read result) functions.
STREAMS = {
    "dedupe": (dedupe.start_dedupe, dedupe.read_deduped),
    "weekly-counts": (monitors.start_weekly_counts, monitors.read_totals),
    "run-monitor": (monitors.start_run_monitor, monitors.read_totals),
    "listing-spells": (spells.start_listing_spells, spells.read_listing_spells),
}

ARGUMENTS = {
    "analysis": {
        "choices": list(all_plans()),
        "metavar": "analysis",
        "help": "see 'list'",
    },
    "job": {"choices": list(STREAMS)},
    "data_dir": {"help": "folder of input tables, each stored as <name>.parquet"},
    "responses": {"help": "Parquet log of the provider's answers"},
    "landing": {"help": "landing folder of page files"},
    "postings": {
        "help": "location of a raw table, or any Parquet files with its columns"
    },
    "table": {"help": "name of the raw table in the catalog"},
    "location": {"help": "folder in which the raw table is stored"},
    "output": {"help": "folder for the job's tables"},
    "--output": {"help": "also publish the result as a table in this folder"},
    "--prefix": {
        "default": rules.FILE_PREFIX,
        "help": "first part of the files' names",
    },
    "--strict": {"action": "store_true", "help": "load nothing if anything is faulty"},
    "--replace": {
        "action": "store_true",
        "help": "replace the rows that the table holds",
    },
    "--reconcile": {
        "action": "store_true",
        "help": "compare files and table afterwards",
    },
    "--quarter": {
        "type": date.fromisoformat,
        "help": "rewrite only the quarter of this day",
    },
    "--interval": {
        "help": "keep running and look for input this often, such as '5 minutes'"
    },
}


def run(spark: SparkSession, args: Args) -> DataFrame:
    """Run a named analysis on a data folder."""
    result = all_plans()[args.analysis](spark, args.data_dir)
    return publish(result, args.output, args.analysis) if args.output else result


def land(spark: SparkSession, args: Args) -> DataFrame:
    """Write accepted provider responses as page files."""
    responses = spark.read.schema(schema.PAGE_RESPONSES_SCHEMA).parquet(args.responses)
    return land_extraction_runs(responses, args.landing, args.output, args.prefix)


def archive(spark: SparkSession, args: Args) -> None:
    """Add a landing folder's page files to the archive."""
    files = scan_raw_pages(spark, args.landing)
    archive_raw_pages(pages.filter_page_files(files, args.prefix), args.output)


def catalogue(spark: SparkSession, args: Args) -> DataFrame:
    """Show the category catalogues saved in a landing folder."""
    return read_category_catalogue(spark, args.landing, args.prefix)


def profile(spark: SparkSession, args: Args) -> DataFrame:
    """Profile the raw JSON of a landing folder."""
    return profile_landing_folder(spark, args.landing, args.output, args.prefix)


def validate(spark: SparkSession, args: Args) -> DataFrame:
    """List the validation errors that would fail a strict load of a landing folder."""
    return pages.get_rejects(
        pages.validate_files(scan_raw_pages(spark, args.landing), args.prefix)
    )


def load(spark: SparkSession, args: Args) -> DataFrame | None:
    """Load a landing folder into the raw table."""
    run_load(
        spark,
        args.landing,
        args.table,
        args.location,
        args.strict,
        args.replace,
        args.prefix,
    )
    return (
        reconcile_table(spark, args.landing, args.table, args.prefix)
        if args.reconcile
        else None
    )


def ingest(spark: SparkSession, args: Args) -> None:
    """Append the newly landed files to a raw table."""
    incremental_ingest(
        spark, args.landing, args.table, args.location, prefix=args.prefix
    )


def findings(spark: SparkSession, args: Args) -> DataFrame:
    """Build salary findings from a landing folder."""
    return landing_to_findings(spark, args.landing, args.output, args.prefix)


def stage(spark: SparkSession, args: Args) -> None:
    """Build the cleaned staging table."""
    build_staging(_postings(spark, args), args.output)


def dashboard(spark: SparkSession, args: Args) -> DataFrame:
    """Publish cleaned postings aggregated by category, month and city, with all subtotals."""
    return build_dashboard(_postings(spark, args), args.output)


def merge(spark: SparkSession, args: Args) -> DataFrame:
    """Upsert postings into the current-state table."""
    merge_postings(_postings(spark, args), args.output)
    return read_current_postings(spark, args.output)


def history(spark: SparkSession, args: Args) -> None:
    """Build the posting version history table."""
    build_posting_history(_postings(spark, args), args.output)


def market(spark: SparkSession, args: Args) -> DataFrame:
    """Publish the market report."""
    return publish_market_report(_postings(spark, args), args.output)


def quarters(spark: SparkSession, args: Args) -> DataFrame:
    """Publish the quarterly report."""
    return build_quarterly_report(_postings(spark, args), args.output, args.quarter)


def stream(spark: SparkSession, args: Args) -> DataFrame:
    """Run a streaming job on a folder of incoming postings."""
    start, read = STREAMS[args.job]
    start(
        stream_postings(spark, args.postings), args.output, args.interval
    ).awaitTermination()
    return read(spark, args.output)


COMMANDS: dict[Command, str] = {
    run: "analysis data_dir --output",
    land: "responses landing output --prefix",
    archive: "landing output --prefix",
    catalogue: "landing --prefix",
    profile: "landing output --prefix",
    validate: "landing --prefix",
    load: "landing table location --strict --replace --reconcile --prefix",
    ingest: "landing table location --prefix",
    findings: "landing output --prefix",
    stage: "postings output",
    dashboard: "postings output",
    merge: "postings output",
    history: "postings output",
    market: "postings output",
    quarters: "postings output --quarter",
    stream: "job postings output --interval",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load is rejected or the input is missing."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, plan in all_plans().items():
            print(f"{name:<27}{inspect.getdoc(plan)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vacantia").setLevel(logging.INFO)
    try:
        result = args.command(build_session(args.master), args)
    except (LoadRefused, FileNotFoundError) as exc:
        logging.getLogger(__name__).error("%s", exc)
        return 1
    if result is not None:
        result.show(args.rows, truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vacantia")
    parser.add_argument("--master", help="Spark master, such as 'local[8]'")
    parser.add_argument(
        "--rows", type=int, default=40, help="rows of the result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named analyses.").set_defaults(
        command=None
    )
    for command, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=inspect.getdoc(command)
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _postings(spark: SparkSession, args: Args) -> DataFrame:
    raw_table = VersionedTable(spark, args.postings)
    if raw_table.current_version():
        return pages.get_valid_postings(read_current_load(raw_table))
    postings = spark.read.schema(schema.POSTINGS_SCHEMA).parquet(args.postings)
    # Fail on empty input so that a mistyped path cannot overwrite results with empty tables.
    if postings.isEmpty():
        raise FileNotFoundError(f"There are no postings at {args.postings}.")
    return postings
