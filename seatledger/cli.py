"""The jobs as commands. Exit status 1 means that some input was refused, 2 that nothing ran."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from seatledger import __version__
from seatledger.jobs.api_pulls import summarize_source_outcomes
from seatledger.jobs.dashboard import publish_dashboard
from seatledger.jobs.export import export_kpis
from seatledger.jobs.fact_batches import load_batches, preview_batches
from seatledger.jobs.identities import backfill_identities, load_mapping
from seatledger.jobs.ingest import ingest
from seatledger.jobs.initialize import initialize
from seatledger.jobs.problems import PROBLEMS
from seatledger.jobs.rebuild import rebuild_if_changed
from seatledger.jobs.report import MonthlyReport
from seatledger.jobs.running import logger
from seatledger.kpis import Kpis
from seatledger.operators.api_pages import LOOKBACK_DAYS
from seatledger.operators.registry import measurement_catalog
from seatledger.schemas import API_PAGES, FACT_BATCHES, FACTS
from seatledger.session import build_session
from seatledger.sources.configuration import ConfigurationError, read_configuration
from seatledger.sources.csv_files import WrapLimits
from seatledger.sources.scratch import Scratch
from seatledger.sources.warehouse import Warehouse
from seatledger.streaming.activity import track_seat_use, track_weekly_users
from seatledger.streaming.ingest import (
    FILES_PER_BATCH,
    stream_batches,
    stream_pulls,
    watch_drop_folder,
)
from seatledger.streaming.micro_batches import read_landed

INPUT_REFUSED = 1
BAD_CONFIGURATION = 2

_TRACKERS = {"weekly-users": track_weekly_users, "seat-use": track_seat_use}


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return args.run(Warehouse(build_session(), args.warehouse), args) or 0
    except ConfigurationError as error:
        logger.error("%s", error)
        return BAD_CONFIGURATION


def _init(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create the warehouse, or update it from its configuration."""
    initialize(warehouse, read_configuration(warehouse.spark, args.config))
    kpis = Kpis.of_warehouse(warehouse)
    kpis.register()
    _show(args, "Tools", measurement_catalog(kpis.tools).orderBy("tool_id"))


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Load the drop folder and the landed API pages."""
    spark = warehouse.spark
    pages = None
    if args.api_pages and not args.skip_apis:
        pages = spark.read.schema(API_PAGES.ddl).parquet(args.api_pages)
    archive_dir = (
        None if args.no_archive else args.archive_dir or f"{args.drop_dir}/_archive"
    )
    report = ingest(
        warehouse,
        read_configuration(spark, args.config),
        args.drop_dir,
        archive_dir,
        pages,
        args.days,
        resolve_identities=args.resolve_identities,
        limits=WrapLimits(*args.wrap_limits),
        reload_pulls=args.reload_pulls,
    )

    _show(args, "Files", report.files.orderBy("file_name"))
    if report.pulls is not None:
        _show(args, "API pulls", report.pulls.orderBy("pull_id"))
        _show(args, "APIs", summarize_source_outcomes(report.pulls))
    return INPUT_REFUSED if report.refused_anything() else 0


def _upsert(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge batches of shaped facts into the fact table."""
    batches = warehouse.spark.read.schema(FACT_BATCHES.ddl).parquet(args.batches)
    if args.preview:
        impact = preview_batches(
            warehouse.read(FACTS), batches, Scratch(warehouse.spark)
        )
        _show(
            args,
            "What the load would change",
            impact.orderBy("month", "tool_id", "metric"),
        )
    else:
        load_batches(warehouse, batches)


def _watch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load CSV files, API pages or fact batches as they arrive in a folder."""
    landed = partial(read_landed, warehouse.spark, files_per_batch=FILES_PER_BATCH)
    if args.drop_dir:
        job, arrivals = watch_drop_folder, args.drop_dir
    elif args.api_pages:
        job = partial(stream_pulls, landing_dir=args.api_pages)
        arrivals = landed(args.api_pages, API_PAGES)
    else:
        job = stream_batches
        arrivals = landed(args.batches, FACT_BATCHES)
    job(warehouse, arrivals, args.progress_dir, args.every).awaitTermination()


def _track(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Keep weekly users, or the use of each seat, current as facts land in a folder."""
    facts = read_landed(warehouse.spark, args.facts, FACTS, FILES_PER_BATCH)
    _TRACKERS[args.figure](
        warehouse, facts, args.progress_dir, args.every
    ).awaitTermination()


def _rebuild(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild the warehouse from a folder if the files or the configuration changed."""
    configuration = read_configuration(warehouse.spark, args.config)
    print(
        rebuild_if_changed(warehouse, configuration, args.source_dir, args.fallback_dir)
    )


def _identities(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the mapping from account ids and former addresses to people."""
    spark = warehouse.spark
    if args.seed.endswith(".csv"):
        seed = spark.read.csv(args.seed, header=True, escape='"')
    else:
        seed = spark.read.parquet(args.seed)
    pages = (
        spark.read.schema(API_PAGES.ddl).parquet(args.api_pages)
        if args.api_pages
        else None
    )
    load_mapping(warehouse, seed, pages)
    if args.backfill:
        backfill_identities(warehouse)


def _problems(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show what loads have refused or warned about, newest first."""
    problems = warehouse.read(PROBLEMS).orderBy(
        "reported_at", "kind", "subject", ascending=False
    )
    _write_or_show(args, "Problems", problems)


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show one month's adoption and return."""
    report = MonthlyReport(Kpis.of_warehouse(warehouse), args.month)
    if report.month is None:
        print("The warehouse has no usage yet.")
        return
    _show(
        args,
        f"Adoption in {report.month:%B %Y}",
        report.adoption().drop("month", "tool_id"),
    )
    _show(args, "Hours saved and return", report.roi().drop("month", "tool_id"))
    _show(args, "What respondents report", report.responses())
    _show(args, "Freshness of the sources", report.freshness())


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the KPI tables as CSV for a BI tool."""
    written = export_kpis(Kpis.of_warehouse(warehouse), args.out)
    _show(args, f"Written to {args.out}", written.drop("header"))


def _dashboard(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the tables of every dashboard page as CSV."""
    headline = publish_dashboard(
        Kpis.of_warehouse(warehouse), args.out, **_provided_options(args)
    )
    _show(args, f"Written to {args.out}", headline)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Answer SQL over the tables and KPI views."""
    _show(
        args,
        "Result",
        Kpis.of_warehouse(warehouse).sql(args.statement, args.parameters),
    )


def _query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run one of the named analyses."""
    choices = _provided_options(args)
    if unknown := choices.keys() - inspect.signature(args.query).parameters.keys():
        raise ConfigurationError(
            f"{args.query.__name__} takes no {', '.join(sorted(unknown))}"
        )
    _write_or_show(
        args, args.query.__doc__, args.query(warehouse.spark, warehouse.root, **choices)
    )


def _provided_options(args: argparse.Namespace) -> dict:
    given = {
        name: vars(args).get(name) for name in ("month", "tool_id", "as_of", "inputs")
    }
    return {name: value for name, value in given.items() if value is not None}


def _write_or_show(args: argparse.Namespace, title: str, rows: DataFrame) -> None:
    if args.out:
        rows.write.parquet(args.out)
    else:
        _show(args, title, rows)


def _show(args: argparse.Namespace, title: str, rows: DataFrame) -> None:
    print(title)
    rows.show(args.rows, truncate=False)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text[:7]}-01")


def _named_query(name: str) -> Callable:
    try:
        module, function = name.split(".")
        return pkgutil.resolve_name(f"seatledger.plans.{module}:{function}")
    except (AttributeError, ImportError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"seatledger.plans has no query {name}"
        ) from error


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seatledger", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    commands = parser.add_subparsers(metavar="command", required=True)

    def command(run: Callable, configured: bool = False) -> argparse.ArgumentParser:
        options = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        options.set_defaults(run=run)
        options.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        options.add_argument(
            "--rows", type=int, default=200, help="rows to print of each table"
        )
        if configured:
            options.add_argument(
                "--config", required=True, help="folder of the configuration"
            )
        return options

    command(_init, configured=True)

    option = command(_ingest, configured=True).add_argument
    option("--drop-dir", required=True, help="folder of the CSV files")
    option(
        "--archive-dir",
        help="where loaded files go (default: _archive/ in the drop folder)",
    )
    option("--no-archive", action="store_true", help="do not move loaded files")
    option("--api-pages", help="Parquet table of landed API pages")
    option("--skip-apis", action="store_true", help="ignore --api-pages in this run")
    option("--reload-pulls", action="store_true", help="load known pulls again")
    option("--days", type=int, default=LOOKBACK_DAYS, help="days of each pull to load")
    option(
        "--wrap-limits",
        type=int,
        nargs=3,
        default=(),
        metavar=("LINES", "BYTES", "LOOKALIKES"),
        help="the most that a record with line breaks may hold before its file is refused",
    )
    resolving = "keep stored and future facts under people's present addresses"
    option("--resolve-identities", action="store_true", help=resolving)

    option = command(_upsert).add_argument
    option("--batches", required=True, help="Parquet table of fact batches")
    option("--preview", action="store_true", help="only show what would change")

    watch, track = command(_watch), command(_track)
    for option in (watch.add_argument, track.add_argument):
        option(
            "--progress-dir", required=True, help="where the stream saves its progress"
        )
        option("--every", help='keep running, at an interval such as "5 minutes"')
    track.add_argument("figure", choices=_TRACKERS)
    track.add_argument(
        "--facts", required=True, help="folder in which Parquet files of facts land"
    )
    option = watch.add_mutually_exclusive_group(required=True).add_argument
    option("--drop-dir", help="folder in which CSV files arrive")
    option("--api-pages", help="folder in which Parquet files of API pages land")
    option("--batches", help="folder in which Parquet files of fact batches land")

    option = command(_rebuild, configured=True).add_argument
    option("--source-dir", required=True, help="folder of all CSV files")
    option(
        "--fallback-dir", help="sample files to use while the source folder has none"
    )

    option = command(_identities).add_argument
    option(
        "--seed",
        required=True,
        help="CSV or Parquet with source, native_id and user_id",
    )
    option(
        "--api-pages", help="Parquet table of landed API pages, for the user directory"
    )
    option("--backfill", action="store_true", help=resolving)

    to_parquet = (
        "a new folder to write all rows to as Parquet, instead of printing some"
    )
    command(_problems).add_argument("--out", help=to_parquet)

    option = command(_report).add_argument
    option(
        "--month", type=_month, help="as yyyy-MM (default: the latest with any usage)"
    )

    option = command(_export).add_argument
    option("--out", required=True, help="folder for the CSV tables")

    option = command(_sql).add_argument
    option("statement")
    option("parameters", nargs="*", help="values for the statement's ? markers")

    dashboard = command(_dashboard).add_argument
    query = command(_query).add_argument
    dashboard("--out", required=True, help="folder for the CSV tables")
    query(
        "query",
        type=_named_query,
        help="its name in seatledger.plans, as value.payback_period",
    )
    query("--inputs", help="folder of the further tables that the analysis reads")
    query("--out", help=to_parquet)
    for option in (dashboard, query):
        option("--month", type=_month, help="as yyyy-MM")
        option("--tool", dest="tool_id", help="the tool to look at in detail")
        option("--as-of", type=datetime.fromisoformat, help="a day or a moment in UTC")
    return parser
