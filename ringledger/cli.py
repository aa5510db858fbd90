"""The command line. Run ``python -m ringledger --help`` for the commands."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from ringledger.catalog import all_plans
from ringledger.days import DayRange
from ringledger.jobs import rebuild
from ringledger.jobs.collection import (
    CentralLogs,
    Collector,
    SiteQueries,
    SiteTables,
    Timeouts,
    Visit,
    admitted,
)
from ringledger.jobs.fan_in import ingest_site_logs
from ringledger.jobs.nightly import NightlyLoad, audit_table
from ringledger.operators.sites import EXCLUSIONS, Site
from ringledger.schemas import LOG_TIMESTAMP_COLUMNS
from ringledger.session import build_session
from ringledger.sinks.database import DatabaseTable
from ringledger.sinks.published import list_obsolete_folders
from ringledger.sources import tables
from ringledger.sources.database import Database, SiteDatabase
from ringledger.sources.registry import LABEL_TO_COLUMN, read_registry_export
from ringledger.sources.site_folders import SiteFolder
from ringledger.streaming.drop_alerts import DropAlerts
from ringledger.streaming.landing import CallLanding
from ringledger.streaming.live_report import LiveReport
from ringledger.streaming.matching import CallEventMatch
from ringledger.streaming.runner import read_inbox_stream
from ringledger.streaming.sessions import CallingSessions
from ringledger.streaming.wallboard import Wallboard

Command = Callable[[SparkSession, argparse.Namespace], None]

_STREAMS = {
    "report": LiveReport,
    "landing": CallLanding,
    "alerts": DropAlerts,
    "sessions": CallingSessions,
    "matches": CallEventMatch,
    "wallboard": Wallboard,
}
_VALUE_PARSERS = {date: date.fromisoformat, int: int, float: float, str: str}


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a day's report for every active site to the central table."""
    _raise_if_all_sites_failed(_build_nightly_load(spark, args).load(args.date))


def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a day's report for the active sites that have none yet."""
    _raise_if_all_sites_failed(_build_nightly_load(spark, args).resume(args.date))


def reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load some days again, replacing the rows of every site that can be read."""
    _raise_if_all_sites_failed(
        _build_nightly_load(spark, args).replace(args.first, args.last)
    )


def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the figures that the gathered logs give into the central table."""
    dialer = tables.read_dialer(spark, args.data, DayRange(args.first, args.last))
    rebuild.upsert(dialer, tables.open_central_table(spark, args.data))


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a separate report table, by day and site, from the gathered logs."""
    days = DayRange(args.first, args.last)
    dialer = tables.read_dialer(spark, args.data, days)
    rebuild.backfill(
        dialer, _read_registry(spark, args), rebuild.report_table(spark, args.out), days
    )


def deduplicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the central table of the copies that repeated runs appended."""
    tables.open_central_table(spark, args.data).deduplicate()


def gather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Gather the log files of the active sites into the data folder."""
    ingest_site_logs(_read_registry(spark, args), args.site_folders, args.data)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge each day of a stored table into one piece. Run it only while no job writes there."""
    if args.job:
        stored = _STREAMS[args.job](spark, f"{args.data}/{args.table}").tables
    elif args.table in LOG_TIMESTAMP_COLUMNS:
        stored = [tables.open_log_table(spark, args.data, args.table)]
    elif args.table == "report_history":
        stored = [tables.open_central_table(spark, args.data)]
    elif args.table == "load_audit":
        stored = [audit_table(spark, f"{args.data}/load_audit")]
    else:
        raise SystemExit(f"say with --job which streaming job keeps {args.table}")
    for table in stored:
        table.compact()


def obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a table no longer uses. Run it only while no job writes there."""
    for folder in list_obsolete_folders(spark, f"{args.data}/{args.table}"):
        print(folder)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table up to date from the log files that arrive in an inbox."""

    def log(name: str) -> DataFrame:
        return read_inbox_stream(spark, f"{args.inbox}/{name}", name)

    match args.job:
        case "report":
            users = tables.read_table(spark, args.data, "dialer_users")
            flags = tables.read_flags(spark, args.data)
            inputs = [log("call_log"), log("agent_log"), users, flags]
        case "landing" | "sessions":
            inputs = [log("call_log")]
        case "alerts":
            inputs = [log("call_log"), tables.read_system_flags(spark, args.data)]
        case "matches":
            inputs = [log("call_log"), log("agent_log")]
        case "wallboard":
            inputs = [log("agent_log"), tables.read_flags(spark, args.data)]
    _STREAMS[args.job](spark, args.out).start(
        *inputs, every=args.every
    ).awaitTermination()


def plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made plan or model, and show or write its result."""
    function = all_plans()[args.name]
    result = function(spark, args.data, **_parse_plan_arguments(function, args.set))
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


def _raise_if_all_sites_failed(visits: Sequence[Visit]) -> None:
    """A few skipped sites are routine and audited. All of them point to a fault at this end."""
    if visits and not admitted(visits):
        raise SystemExit(f"none of {len(visits)} sites could be read; see load_audit")


def _parse_plan_arguments(
    function: Callable, settings: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Convert ``--set`` values by the annotated types of the plan's optional parameters.

    A parameter that takes a sequence is set once for each of its values.
    """
    parameters = list(inspect.signature(function).parameters.values())[2:]
    lists = {p.name for p in parameters if get_origin(p.annotation) is Sequence}
    parsers = {
        parameter.name: _VALUE_PARSERS[kind]
        for parameter in parameters
        for kind in get_args(parameter.annotation) or [parameter.annotation]
        if kind in _VALUE_PARSERS
    }
    if unknown := [name for name, _ in settings if name not in parsers]:
        raise SystemExit(
            f"{function.__name__} has no setting {unknown[0]}, only {list(parsers)}"
        )
    values = {
        name: [parsers[n](text) for n, text in settings if n == name]
        for name, _ in settings
    }
    return {
        name: given if name in lists else given[-1] for name, given in values.items()
    }


def _read_registry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.registry:
        labels = {**LABEL_TO_COLUMN, **dict(args.label)}
        return read_registry_export(spark, args.registry, labels, args.worksheet)
    return tables.read_table(spark, args.data, "site_registry")


def _build_database(url: str, role: str, query_timeout_sec: int = 0) -> Database:
    """Logins come from the environment, which keeps them out of command lines and job listings."""
    names = {
        setting: f"RINGLEDGER_{role}_{setting.upper()}"
        for setting in ("user", "password")
    }
    login = {
        setting: os.environ[name]
        for setting, name in names.items()
        if name in os.environ
    }
    return Database(url, login, query_timeout_sec)


def _build_collector(spark: SparkSession, args: argparse.Namespace) -> Collector:
    def open_database(site: Site) -> SiteDatabase:
        url = args.site_url.format(server_ip=site.server_ip)
        database = _build_database(url, "SITE", args.query_timeout)
        return SiteDatabase(spark, database, dict(args.site_table), args.agent_column)

    def open_folder(site: Site) -> SiteFolder:
        return SiteFolder(spark, args.site_folders, site.call_center)

    timeouts = Timeouts(args.connect_timeout, args.query_timeout)
    if args.site_url:
        collector = SiteQueries if args.at_source else SiteTables
        return collector(spark, open_database, timeouts=timeouts)
    if args.at_source:
        raise SystemExit("--at-source needs --site-url")
    if args.site_folders:
        return SiteTables(spark, open_folder, timeouts=timeouts)
    return CentralLogs(spark, args.data, args.outages_at)


def _build_nightly_load(spark: SparkSession, args: argparse.Namespace) -> NightlyLoad:
    if args.central_url:
        central = DatabaseTable(
            spark, _build_database(args.central_url, "CENTRAL"), args.central_table
        )
    else:
        central = tables.open_central_table(spark, args.data)
    audit = audit_table(spark, f"{args.data}/load_audit")
    registry = _read_registry(spark, args)
    collector = _build_collector(spark, args)
    return NightlyLoad(registry, collector, central, audit, args.exclude or EXCLUSIONS)


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, purpose: str
) -> None:
    parser.add_argument(
        flag,
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=purpose,
    )


def _add_date_range_options(parser: argparse.ArgumentParser, required: bool) -> None:
    for end in ("first", "last"):
        parser.add_argument(
            f"--{end}",
            type=date.fromisoformat,
            required=required,
            help=f"the {end} day, included",
        )


def _add_registry_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--registry", help="CSV export of the site sheet (default: site_registry)"
    )
    tab = parser.add_mutually_exclusive_group()
    tab.add_argument(
        "--worksheet", help="the export is a workbook; read the tab with this title"
    )
    tab.add_argument(
        "--worksheet-index", dest="worksheet", type=int, help="or at this position"
    )
    _add_key_value_option(
        parser,
        "--label",
        "a header label of the export, and the column that it stands for",
    )


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    _add_registry_options(parser)
    _add_key_value_option(
        parser,
        "--exclude",
        "a cell that switches a site off; replaces the default rules",
    )
    source = parser.add_mutually_exclusive_group()
    source.add_argument(
        "--site-folders", help="read each site's CSV folder below this one"
    )
    source.add_argument(
        "--site-url", help="read each site's database; {server_ip} is filled in"
    )
    source.add_argument(
        "--outages-at",
        type=datetime.fromisoformat,
        help="read the gathered logs, as by default, but skip the sites that are down at this time",
    )
    for step, default in (
        ("connect", Timeouts.connect_sec),
        ("query", Timeouts.query_sec),
    ):
        purpose = f"seconds after which a site's {step} step fails (default: {default})"
        parser.add_argument(
            f"--{step}-timeout", type=int, default=default, help=purpose
        )
    parser.add_argument(
        "--at-source", action="store_true", help="let site databases aggregate"
    )
    parser.add_argument(
        "--agent-column", default="agent_id", help="site databases' login column"
    )
    _add_key_value_option(
        parser, "--site-table", "what site databases call one of the five dialer tables"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ringledger", description="Call-center reporting"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Command) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        command.add_argument("--data", required=True, help="the folder of tables")
        return command

    for command in (add(load), add(resume)):
        command.add_argument(
            "--date", type=date.fromisoformat, help="the day (default: yesterday)"
        )
        command.add_argument(
            "--central-url", help="append to a table in this database instead"
        )
        command.add_argument(
            "--central-table", default="agent_performance", help="its table"
        )
        _add_load_options(command)

    command = add(reload)
    command.set_defaults(central_url=None)
    _add_date_range_options(command, required=True)
    _add_load_options(command)

    _add_date_range_options(add(upsert), required=False)
    add(deduplicate)

    command = add(backfill)
    command.add_argument("--out", required=True, help="the report table")
    _add_date_range_options(command, required=False)
    _add_registry_options(command)

    command = add(gather)
    command.add_argument(
        "--site-folders", required=True, help="the folder of the sites' folders"
    )
    _add_registry_options(command)

    command = add(compact)
    command.add_argument("table", help="a table below the data folder")
    command.add_argument(
        "--job", choices=_STREAMS, help="the streaming job that keeps it, if any"
    )

    add(obsolete).add_argument("table", help="a table below the data folder")

    command = add(stream)
    command.add_argument("job", choices=_STREAMS)
    command.add_argument(
        "--inbox", required=True, help="holds the folders call_log and agent_log"
    )
    command.add_argument("--out", required=True, help="the job's tables and checkpoint")
    command.add_argument(
        "--every", help="such as '1 minute' (default: catch up and end)"
    )

    command = add(plan)
    command.add_argument(
        "name", choices=sorted(all_plans()), metavar="NAME", help="%(choices)s"
    )
    command.add_argument("--out", help="a new folder for the result as Parquet")
    _add_key_value_option(
        command, "--set", "a parameter of the plan, such as report_date=2024-03-01"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ringledger").setLevel(logging.INFO)
    args.run(build_session(), args)
